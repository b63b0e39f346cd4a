"""Data profiling: summary statistics, null counts, correlations and safe type downcasting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, clip, quoted
from statloom.operators.moments import is_constant
from statloom.operators.quantiles import QUARTILES, distribution, quantile
from statloom.operators.reshape import stack_labelled, wide_to_long
from statloom.workspace import create_local_df

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
NUMBER_TYPES = (*INTEGER_BITS, "float", "double")


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns that have one of the given SQL types."""
    return [name for name, dtype in df.dtypes if dtype in types]


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, sum, mean, sample standard deviation, min, max and exact quartiles in one scan."""
    distribution_df = distribution(
        wide_to_long(df, [], columns), "value", ["column_name"]
    )
    value = F.col("value")
    frequency = F.col("copies")
    constant = is_constant("value")
    sum_squares = F.when(constant, 0.0).otherwise(
        F.sum(frequency * F.pow(value - F.col("mean"), 2))
    )
    summary_df = distribution_df.groupBy("column_name").agg(
        F.max("n").alias("n"),
        F.sum(frequency * value).alias("total"),
        F.when(constant, F.min(value)).otherwise(F.max("mean")).alias("mean"),
        F.sqrt(F.try_divide(sum_squares, F.sum(frequency) - 1)).alias("sd"),
        F.min(value).alias("min_value"),
        *[quantile(p).alias(name) for name, p in QUARTILES.items()],
        F.max(value).alias("max_value"),
    )
    columns_df = create_local_df(df.sparkSession, zip(columns), "column_name string")
    return columns_df.join(summary_df, "column_name", "left").fillna(0, ["n"])


def null_counts(df: DataFrame) -> DataFrame:
    """Return (column_name, n_rows, n_null) for every column using a single aggregation."""
    counts_df = df.selectExpr(
        "count(*) as _rows",
        *[f"count_if({c} is null) as {c}" for c in map(quoted, df.columns)],
    )
    long_df = wide_to_long(
        counts_df, ["_rows"], df.columns, value="n_null", value_type="bigint"
    )
    return long_df.select("column_name", F.col("_rows").alias("n_rows"), "n_null")


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and exact distinct values (including null) for every column, scanning each table once."""
    keys = ["table_name", "column_name"]
    long_dfs = {
        n: wide_to_long(df, [], df.columns, "_column", "_value", "string", True)
        for n, df in tables.items()
    }
    value_counts_df = (
        stack_labelled(long_dfs, "_table")
        .toDF(*keys, "value")
        .groupBy(*keys, "value")
        .count()
    )
    counts_df = value_counts_df.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("n_null"),
        F.count("*").alias("n_distinct"),
    )
    metadata = [
        (table, name, ordinal)
        for table, df in tables.items()
        for ordinal, name in enumerate(df.columns, 1)
    ]
    columns_df = create_local_df(
        counts_df.sparkSession,
        metadata,
        "table_name string, column_name string, ordinal int",
    )
    null_share = F.try_divide("n_null", "n_rows").alias("null_share")
    return (
        columns_df.join(counts_df, keys, "left")
        .fillna(0)
        .select(*columns_df.columns, "n_rows", "n_null", null_share, "n_distinct")
    )


def narrow_types(
    df: DataFrame, float_tolerance: float = 0.0005, max_distinct_ratio: float = 0.5
) -> dict[str, str]:
    """Infer the smallest type that can hold every value of each integer, double and string column.

    A double is downcast to float if no value changes by more than `float_tolerance`. A string column is a 'category'
    if its ratio of distinct values to rows is below `max_distinct_ratio`.
    """
    integer_cols = columns_of_type(df, *INTEGER_BITS)
    double_cols = columns_of_type(df, "double")
    string_cols = columns_of_type(df, "string")
    type_exprs = {}
    for name in integer_cols:
        min_sql, max_sql = (
            f"coalesce(min({quoted(name)}), 0)",
            f"coalesce(max({quoted(name)}), 0)",
        )
        cases = [
            f"when {min_sql} >= {-(2 ** (bits - 1))} and {max_sql} <= {2 ** (bits - 1) - 1} then '{dtype}'"
            for dtype, bits in INTEGER_BITS.items()
        ]
        type_exprs[name] = F.expr(f"case {' '.join(cases)} end")
    for name in double_cols:
        value = F.col(quoted(name))
        max_error = F.max(
            F.nanvl(F.abs(value.cast("float").cast("double") - value), F.lit(0.0))
        )
        type_exprs[name] = F.when(max_error > float_tolerance, "double").otherwise(
            "float"
        )
    types = (
        dict(zip(type_exprs, df.agg(*type_exprs.values()).first()))
        if type_exprs
        else {}
    )
    if string_cols:
        for row in null_profile(
            {"texts": df.select(*map(quoted, string_cols))}
        ).collect():
            types[row.column_name] = (
                "category"
                if row.n_distinct < max_distinct_ratio * row.n_rows
                else "string"
            )
    return {name: types[name] for name in df.columns if name in types}


def cast_to_narrow(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast to the types from `narrow_types`. Categories stay strings, as Parquet dictionary-encodes them anyway."""
    numeric_types = {
        name: dtype for name, dtype in types.items() if dtype in NUMBER_TYPES
    }
    return df.withColumns(
        {name: F.col(quoted(name)).cast(dtype) for name, dtype in numeric_types.items()}
    )


def column_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return (pair, x, y) for each row and listed column pair where both values are non-null."""
    stack_args = ", ".join(
        f"{pair_id}, {quoted(x)}, {quoted(y)}" for pair_id, (x, y) in enumerate(pairs)
    )
    return df.selectExpr(f"stack({len(pairs)}, {stack_args}) as (pair, x, y)").filter(
        all_present("x", "y")
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, using the rows where both are non-null."""
    pairs = list(combinations_with_replacement(columns, 2))
    numeric_df = df.select(*[F.col(quoted(name)).cast("double") for name in columns])
    # Spark's corr() raises on a constant column under ANSI mode.
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    has_variance = ~is_constant("x") & ~is_constant("y")
    stats_df = (
        column_pairs(numeric_df, pairs)
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            F.when(has_variance, clip(pearson, -1.0, 1.0)).alias("correlation"),
        )
    )
    ordered_pairs = sorted(
        {
            (pair_id, *names)
            for pair_id, pair in enumerate(pairs)
            for names in (pair, pair[::-1])
        }
    )
    pairs_df = create_local_df(
        df.sparkSession, ordered_pairs, "pair int, column_a string, column_b string"
    )
    is_valid_diagonal = (F.col("column_a") == F.col("column_b")) & all_present(
        "correlation"
    )
    correlation = (
        F.when(is_valid_diagonal, 1.0)
        .otherwise(F.col("correlation"))
        .alias("correlation")
    )
    return (
        pairs_df.join(stats_df, "pair", "left")
        .select("column_a", "column_b", "n", correlation)
        .fillna(0, ["n"])
    )
