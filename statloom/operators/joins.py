"""Join patterns that `DataFrame.join` does not provide directly.

No table is broadcast without a size check. Where this module does not check, adaptive query execution broadcasts a
side that turns out to be small at runtime, and otherwise splits skewed partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.workspace import fits_broadcast, materialize

GROUPS_PER_BLOCK = 256
MAX_BLOCKS = 256
HOT_KEYS = 500_000


def total(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of `df` as a scalar subquery, usable in any expression without a join."""
    return df.agg(aggregate).scalar()


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialise a lookup table and hint a broadcast join if it is small enough, or a sort-merge join otherwise.

    Choosing the strategy before the join is planned lets a broadcast avoid shuffling the large side. It also overrides
    Spark's size estimates, which are unreliable after an explode.
    """
    table = materialize(df)
    return table.hint("broadcast" if fits_broadcast(table) else "merge")


def join_skewed_lookup(
    df: DataFrame, table: DataFrame, keys: list[str], frequency_col: str, how: str
) -> DataFrame:
    """Inner or left join to a materialised table on heavily skewed keys; `frequency_col` holds each key's frequency.

    If the table is too large to broadcast, only its hot keys are broadcast. Only rows with the remaining keys are
    shuffled, which avoids skew.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), keys, how)
    # At most HOT_KEYS keys can each exceed 1 / HOT_KEYS of the total frequency.
    is_hot = (
        F.col(frequency_col) > table.agg(F.sum(frequency_col)).first()[0] / HOT_KEYS
    )
    hot_lookup = prepare_lookup(table.filter(is_hot))
    cold_lookup = table.filter(~is_hot).hint("merge")
    return df.join(hot_lookup, keys).unionByName(
        df.join(hot_lookup, keys, "left_anti").join(cold_lookup, keys, how)
    )


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Return all rows where `column` equals its maximum."""
    return df.filter(F.col(column) == total(df, F.max(column)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in which null keys match each other. Each key column appears once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def with_group_aggregates(
    df: DataFrame, by: Sequence[str] = (), measure: bool = False, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to every row, or global aggregates if `by` is empty.

    Unlike a window function, this never moves a whole group into one task. For a large `df`, set `measure` to eagerly
    materialise the aggregates as a lookup table, so the rows are not shuffled if it is small enough to broadcast.
    """
    agg_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if not by:
        return (
            df.withColumn("_totals", total(df, F.struct(*agg_cols)))
            .select("*", "_totals.*")
            .drop("_totals")
        )
    groups = df.groupBy(*by).agg(*agg_cols)
    return join_null_safe(df, prepare_lookup(groups) if measure else groups, by, "left")


def join_many(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join `tables` in a single shuffle. Each table must have at most one distinct row per key."""
    sides, packed_tables = [], []
    for index, table in enumerate(tables):
        if value_cols := [name for name in table.columns if name not in keys]:
            sides.append(f"_side{index}")
            table = table.select(*keys, F.struct(*value_cols).alias(sides[-1]))
        packed_tables.append(table)
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        packed_tables,
    )
    merged = unioned.groupBy(*keys).agg(
        *[F.first(side, ignorenulls=True).alias(side) for side in sides]
    )
    return merged.select(*keys, *[f"{side}.*" for side in sides])


def flag_membership(
    df: DataFrame, members: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a 0/1 column indicating whether the row's key exists in `members`."""
    flagged_keys = members.select(*keys).distinct().withColumn(name, F.lit(1))
    return df.join(flagged_keys, list(keys), "left").withColumn(
        name, F.coalesce(name, F.lit(0))
    )


def pair_summaries(summaries: DataFrame, key: str) -> DataFrame:
    """Self-join group summaries into all pairs, suffixing the smaller key's columns with `_a` and the other's with `_b`.

    Intended for comparisons that return one row per pair of groups; the input must already be aggregated. Groups are
    hashed into blocks and each pair of blocks is one join key, which distributes the work evenly without a broadcast.
    """
    summaries = materialize(summaries)
    n_blocks = min(MAX_BLOCKS, max(1, math.ceil(summaries.count() / GROUPS_PER_BLOCK)))
    block_id = F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def build_side(suffix: str, block_col: str, other_block_col: str) -> DataFrame:
        renamed_cols = [F.col(name).alias(name + suffix) for name in summaries.columns]
        replicated = summaries.select(
            *renamed_cols,
            block_id.alias(block_col),
            all_block_ids.alias(other_block_col),
        )
        return replicated.repartition(n_blocks * n_blocks, "_row", "_column")

    pairs = build_side("_a", "_row", "_column").join(
        build_side("_b", "_column", "_row").hint("shuffle_hash"), ["_row", "_column"]
    )
    return pairs.filter(F.col(f"{key}_a") < F.col(f"{key}_b")).drop("_row", "_column")
