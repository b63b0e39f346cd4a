"""Reshape DataFrames between wide, long and nested formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, is_true, quoted
from statloom.operators.joins import total
from statloom.workspace import collect_at_most, materialize

MAX_ITEMS = 10_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def stack_labelled(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Union tables, prepending a column that identifies each row's source table."""
    return union_all(
        df.select(F.lit(label).alias(name), "*") for label, df in tables.items()
    )


def wide_to_long(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name: str = "column_name",
    value: str = "value",
    value_type: str = "double",
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot columns into (name, value) rows. Null values are dropped unless `keep_nulls` is set."""
    typed_df = df.selectExpr(
        *map(quoted, ids),
        *[f"cast({quoted(c)} as {value_type}) as {quoted(c)}" for c in columns],
    )
    long_df = typed_df.unpivot(
        [quoted(c) for c in ids], [quoted(c) for c in columns], name, value
    )
    return long_df if keep_nulls else long_df.filter(all_present(value))


def pivot_mean(
    df: DataFrame, index: Sequence[str], column: str, labels: Sequence[str], value: str
) -> DataFrame:
    """Pivot to one column per label, averaging the values in each cell."""
    return df.groupBy(*index).pivot(column, list(labels)).agg(F.avg(value))


def pivot_unique(
    df: DataFrame, index: Sequence[str], column: str, labels: Sequence[str], value: str
) -> DataFrame:
    """Pivot values of any type to one column per label. The job fails if multiple rows map to the same cell."""
    grouped = df.filter(F.col(column).isin(*labels)).groupBy(*index, column)
    unique_value = F.when(F.count("*") == 1, F.first(value)).otherwise(
        F.raise_error(f"Two rows share a cell of {column}.")
    )
    return (
        grouped.agg(unique_value.alias(value))
        .groupBy(*index)
        .pivot(column, list(labels))
        .agg(F.first(value))
    )


def sequence_to_wide(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    values: Mapping[str, str],
    length: int,
    **extra_aggs: Column,
) -> DataFrame:
    """Pivot events 1 to `length` into `<prefix>_<position>` columns, with one row per key.

    `values` maps each prefix to a source column, `position_col` must be unique within a key, and `extra_aggs` are
    additional per-key aggregates.
    """
    event = F.when(
        F.col(position_col) <= length,
        F.struct(position_col, F.struct(*values.values())),
    )
    event_map = F.map_from_entries(F.collect_list(event)).alias("_events")
    aggregated_df = df.groupBy(*keys).agg(
        event_map, *[aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    )
    pivot_exprs = [
        f"_events[{position}].{quoted(column)} as {quoted(f'{prefix}_{position}')}"
        for prefix, column in values.items()
        for position in range(1, length + 1)
    ]
    return aggregated_df.selectExpr(*map(quoted, [*keys, *extra_aggs]), *pivot_exprs)


def crosstab(
    df: DataFrame,
    row: str,
    column: str,
    labels: Mapping[str, object],
    other: str | None = None,
) -> DataFrame:
    """Count rows per non-null `row` value and labelled `column` value, with row totals and their percentage of `df`.

    `labels` maps output columns to values; `other` names a column for all remaining values and nulls.
    """
    count_aggs = [
        F.count_if(F.col(column) == value).alias(name) for name, value in labels.items()
    ]
    if other:
        count_aggs.append(
            F.count_if(~is_true(F.col(column).isin(*labels.values()))).alias(other)
        )
    counts_df = (
        df.filter(all_present(row))
        .groupBy(row)
        .agg(*count_aggs, F.count("*").alias("total"))
    )
    return counts_df.withColumn(
        "pct_of_total", F.col("total") * 100.0 / total(df, F.count("*"))
    )


def indicator_matrix(
    pairs_df: DataFrame, entity: str, item: str
) -> tuple[DataFrame, list]:
    """Return one row per entity with a multi-hot `indicators` array, and the sorted list of items it encodes.

    The array is dense, so the number of distinct items is checked before collecting items per entity. For an unbounded
    number of items, use `sparse.matrix.build_sparse_indicators`.
    """
    distinct_df = materialize(
        pairs_df.filter(all_present(entity, item)).select(entity, item).distinct()
    )
    items = sorted(
        value
        for (value,) in collect_at_most(
            distinct_df.select(item).distinct(), MAX_ITEMS, f"values of {item}"
        )
    )
    item_sets_df = distinct_df.groupBy(entity).agg(F.collect_list(item).alias("_items"))
    vocabulary = F.lit(items).cast(
        item_sets_df.schema["_items"].dataType.simpleString()
    )
    indicators = F.transform(
        vocabulary, lambda value: F.array_contains("_items", value).cast("int")
    )
    return item_sets_df.select(entity, indicators.alias("indicators")), items


def unnest(
    df: DataFrame,
    array: Column | str,
    keep_cols: Sequence[Column | str],
    position_col: str,
    name: str,
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position and the parent row's `keep_cols`."""
    # Spark adds an empty-array filter before a non-outer explode, which would evaluate an expensive array twice more.
    exploded_df = df.select(
        *keep_cols, F.posexplode_outer(array).alias(position_col, name)
    ).filter(all_present(position_col))
    return exploded_df.withColumn(position_col, F.col(position_col) + 1)
