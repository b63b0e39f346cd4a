"""Row numbers, running sums and forward fills over a whole table, or over groups of any size.

A standard window sends an entire group to one task. Here the rows are range-partitioned by both the group and sort
keys, which splits a large group across partitions that are scanned independently. Each partition carries a single
value over to the next, so only one row per partition is ever collected or broadcast.

The sort order should end in a unique column: rows that tie on all sort keys stay in one partition, in arbitrary order.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.columns import as_column
from statloom.operators.joins import with_group_aggregates
from statloom.workspace import materialize, create_local_df

Order = Sequence[Column | str]
Combine = Callable[[object, object], object]

# monotonically_increasing_id() stores the partition ID in the upper bits and the local row index in the lower 33.
_INDEX_BITS = 33


def _sort_into_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition, sort and materialize the rows. `_seq` increases in sort order; `_slice` is the partition ID."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized_df = materialize(
        sorted_df.withColumn("_seq", F.monotonically_increasing_id())
    )
    return materialized_df.withColumn(
        "_slice", F.shiftright("_seq", _INDEX_BITS).cast("int")
    )


def number_rows(df: DataFrame, order: Order, name: str = "place") -> DataFrame:
    """Add a global 1-based row number in the given order."""
    sorted_df = _sort_into_partitions(df, order)
    local_index = F.col("_seq").bitwiseAND(2**_INDEX_BITS - 1)
    row_counts = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[F.col("_slice")]
    return sorted_df.withColumn(name, partition_offset + local_index).drop(
        "_seq", "_slice"
    )


def number_rows_by(
    df: DataFrame, by: Sequence[str], order: Order, name: str = "place", size: str = "n"
) -> DataFrame:
    """Add a 1-based row number within each group in the given order, along with the group size."""
    numbered_df = number_rows(df, [*by, *order], name)
    with_stats_df = with_group_aggregates(
        numbered_df, by, measure=True, **{"_first": F.min(name), size: F.count("*")}
    )
    return with_stats_df.withColumn(name, F.col(name) - F.col("_first") + 1).drop(
        "_first"
    )


def _partition_prefixes(
    df: DataFrame, aggregate: Column, combine: Combine
) -> DataFrame:
    """Return (_slice, _group, _before): the previous partition's last group and its cumulative aggregate so far."""
    partials_df = df.groupBy("_slice", "_group").agg(
        aggregate.alias("_before"), F.max("_seq").alias("_last")
    )
    last_partial = F.max_by(F.struct("_group", "_before"), "_last")
    tails_df = (
        partials_df.groupBy("_slice")
        .agg(last_partial.alias("tail"))
        .select("_slice", "tail.*")
    )
    tails = sorted(tails_df.toArrow().to_pylist(), key=lambda tail: tail["_slice"])
    prefixes, group, acc = [], None, None
    for tail, next_tail in pairwise(tails):
        if tail["_group"] != group or acc is None:
            group, acc = tail["_group"], tail["_before"]
        elif tail["_before"] is not None:
            acc = combine(acc, tail["_before"])
        prefixes.append((next_tail["_slice"], group, acc))
    return create_local_df(df.sparkSession, prefixes, tails_df.schema)


def _prefix_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    aggregate: Column,
    combine: Combine,
    group_aggs: Mapping[str, Column],
) -> DataFrame:
    """Add each group's running aggregate in this partition (`_within`) and aggregate over earlier ones (`_before`)."""
    sorted_df = _sort_into_partitions(df, [*by, *order])
    num_partitions = sorted_df.rdd.getNumPartitions()
    sorted_df = sorted_df.withColumn("_group", F.struct(*by) if by else F.lit(0))
    input_df = (
        with_group_aggregates(sorted_df, by, measure=num_partitions > 1, **group_aggs)
        if group_aggs
        else sorted_df
    )
    window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Hash partitioning on the partition ID would send several partitions to some tasks and leave others empty.
    scanned_df = input_df.repartitionById(max(num_partitions, 1), "_slice").withColumn(
        "_within", aggregate.over(window)
    )
    if num_partitions > 1:
        scanned_df = scanned_df.join(
            F.broadcast(_partition_prefixes(sorted_df, aggregate, combine)),
            ["_slice", "_group"],
            "left",
        )
    else:
        scanned_df = scanned_df.withColumn("_before", F.lit(None))
    return scanned_df.drop("_slice", "_group")


def _add_exactly(left, right):
    with decimal.localcontext(decimal.Context(prec=76)):
        return left + right


def running_sum(
    df: DataFrame,
    value: Column | str,
    order: Order,
    name: str,
    by: Sequence[str] = (),
    **group_aggs: Column,
) -> DataFrame:
    """Add the cumulative sum of non-null values through the current row, or null if that row's value is null.

    `group_aggs` are additional aggregates computed over the whole group.
    """
    scanned_df = _prefix_scan(df, by, order, F.sum(value), _add_exactly, group_aggs)
    dtype = scanned_df.schema["_within"].dataType
    cumsum = F.coalesce(
        F.col("_within") + F.col("_before").cast(dtype), "_within"
    ).cast(dtype)
    return scanned_df.withColumn(
        name, F.when(as_column(value).isNotNull(), cumsum)
    ).drop("_seq", "_within", "_before")


def fill_gaps(
    df: DataFrame,
    column: str,
    order: Order,
    name: str,
    by: Sequence[str] = (),
    backward: bool = False,
) -> DataFrame:
    """Add a copy of the column with nulls forward-filled within each group.

    If `backward` is set, also backfill leading nulls with the group's first non-null value.
    """
    non_null_seq = F.when(F.col(column).isNotNull(), F.col("_seq"))
    backfill_aggs = {"_earliest": F.min_by(column, non_null_seq)} if backward else {}
    scanned_df = _prefix_scan(
        df,
        by,
        order,
        F.max_by(column, non_null_seq),
        lambda _, latest: latest,
        backfill_aggs,
    )
    fill_cols = "_within", "_before", *backfill_aggs
    return scanned_df.withColumn(name, F.coalesce(*fill_cols)).drop("_seq", *fill_cols)
