"""Top-k selection, deduplication by key, value counts and trimmed rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, quoted
from statloom.operators.joins import total
from statloom.operators.ordered import Order, number_rows


def top_k(df: DataFrame, k: int, order: Order, name: str = "place") -> DataFrame:
    """Return the first k rows in the given order, numbered from 1. Each task emits only its local top k."""
    # With a single partition, monotonically_increasing_id() is consecutive from 0.
    top_df = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    return top_df.withColumn(name, (F.monotonically_increasing_id() + 1).cast("int"))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], k: int, order: Order, name: str = "place"
) -> DataFrame:
    """Return the first k rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most k rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= k)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    last: bool = False,
) -> DataFrame:
    """Keep the entire first (or last) row per key in ascending order. Duplicates are reduced before the shuffle."""
    non_key_sql = ", ".join(quoted(name) for name in df.columns if name not in keys)
    agg_func = F.max_by if last else F.min_by
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(F.expr(f"struct({non_key_sql})"), F.struct(*order)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by the smallest value."""
    return F.min_by(
        value_col,
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col)),
    )


def value_counts(df: DataFrame, column: str, out_of: Column | None = None) -> DataFrame:
    """Return (column, n, share) per non-null value. The denominator `out_of` defaults to the total row count."""
    counts_df = (
        df.filter(all_present(column)).groupBy(column).agg(F.count("*").alias("n"))
    )
    return counts_df.withColumn(
        "share", F.col("n") / (total(df, F.count("*")) if out_of is None else out_of)
    )


def trim_ends(
    df: DataFrame, order: Order, drop_first: int, drop_last: int, name: str = "place"
) -> DataFrame:
    """Number rows from 1 in the given order, then remove the first `drop_first` and last `drop_last` rows."""
    ranked_df = number_rows(df, order, name)
    return ranked_df.filter(
        (F.col(name) > drop_first)
        & (F.col(name) <= total(ranked_df, F.count("*")) - drop_last)
    )
