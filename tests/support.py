"""Helpers for comparing Spark results with DuckDB, pandas and plain lists."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.sources.schemas import SCHEMAS


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in `folder` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def read_pandas(folder: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table_name}.parquet")


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a relative tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"columns {actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    sortable = [field for field in actual.schema if not pa.types.is_nested(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        assert (
            pa.types.is_nested(left.type) or left.type == right.type
        ), f"{name} is {left.type}, not {right.type}"
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"{name} has other nulls"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                tolerance,
                tolerance / 10,
                err_msg=name,
            )
        elif not left.equals(right):
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[0]}"


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of shuffle records written by its own physical plan."""

    def count_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records(node.plan())
        num_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return num_written + sum(
            count_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


def write_table(folder: Path, name: str, records: list[dict]) -> str:
    """Write records to Parquet using the input table's declared schema. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")
    return str(folder)


def run_concurrently(
    func: Callable[[Hashable], object], items: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Run small Spark jobs concurrently. Return futures so a failure is raised only in tests that use that result."""
    with ThreadPoolExecutor(6) as pool:
        return {item: pool.submit(func, item) for item in items}


_UNIQUE_COLUMNS = {
    "row_id",
    "object_id",
    "rider_id",
    "file_id",
    "doc_id",
    "vec_id",
    "p_partkey",
    "c_custkey",
    "o_orderkey",
}
_NON_NULL_COLUMNS = {
    "metric",
    "region_id",
    "sheet",
    "line_no",
    "feed",
    "subject",
    "saved_at",
    "l_orderkey",
}
_LOOKUP_TABLES = {"mortgage_rates", "county_taxes", "state_insurance"}


def copy_with_skew_and_nulls(source: str, target: Path) -> str:
    """Copy a data directory, setting about a third of each eligible column to one hot value and about 5% to null."""
    rng = np.random.default_rng(0)
    for path in sorted(Path(source).glob("*.parquet")):
        original = pq.read_table(path)
        num_rows, columns = original.num_rows, {}
        hot_fraction = 0.03 if path.stem == "region_metrics" else 1 / 6
        duplicate_mask = rng.random(num_rows) < hot_fraction
        for name in original.column_names:
            indices = np.where(
                duplicate_mask | (rng.random(num_rows) < hot_fraction),
                0,
                np.arange(num_rows),
            )
            masked_indices = pa.array(
                indices,
                mask=(rng.random(num_rows) < 0.05) & (name not in _NON_NULL_COLUMNS),
            )
            keep_original = name in _UNIQUE_COLUMNS or path.stem in _LOOKUP_TABLES
            columns[name] = (
                original[name] if keep_original else original[name].take(masked_indices)
            )
        pq.write_table(pa.table(columns), target / path.name)
    return str(target)


def copy_schema_only(source: str, target: Path) -> str:
    """Copy a data directory as empty tables with the same schemas."""
    for path in Path(source).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), target / path.name)
    return str(target)
