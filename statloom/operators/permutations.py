"""Permutation test for a difference in means, for groups of any size.

Each group's sorted values are split into blocks. The number of values per block that a permutation assigns to the first
arm is found by recursively bisecting the group with seeded hypergeometric draws, which every block reproduces
independently. Each block then samples that many of its values and returns one sum per permutation, so rows are never
replicated per permutation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, finite
from statloom.operators import moments
from statloom.operators.joins import prepare_lookup, join_skewed_lookup
from statloom.operators.ordered import running_sum
from statloom.workspace import materialize, get_shuffle_partitions

BLOCK_ROWS = 2048
# Tolerances for a tie with the observed difference: absolute, and relative to the magnitude of the values.
_TIE, _RELATIVE_TIE = 1e-9, 1e-14


def sample_hypergeometric(
    rng: np.random.Generator, left_size: int, right_size: int, draws: np.ndarray
) -> np.ndarray:
    """Sample `draws` rows without replacement from two populations of any size and return the count from the left one.

    Each iteration takes a Bernoulli sample using the rows' inclusion probability. If the sample is too large, sampling
    continues within it; otherwise it is accepted and sampling continues on the remaining rows. Every step treats rows
    equally, so the result is exactly hypergeometric, and the size error shrinks to about its square root each time.
    """
    pool_sizes = np.repeat([[left_size], [right_size]], len(draws), axis=1)
    left_counts = np.zeros_like(draws)
    while draws.any():
        sampled = rng.binomial(
            pool_sizes, draws / np.maximum(pool_sizes.sum(axis=0), 1)
        )
        accepted = sampled.sum(axis=0) <= draws
        left_counts = left_counts + accepted * sampled[0]
        draws = draws - accepted * sampled.sum(axis=0)
        pool_sizes = np.where(accepted, pool_sizes - sampled, sampled)
    return left_counts


def _block_sums(replicates: int, block_rows: int, values: pa.Table) -> pa.Table:
    """Sum the block's values assigned to the first arm in each permutation."""
    group, block, n, n_a = (
        values[name][0].as_py() for name in ("group", "block", "n", "n_a")
    )
    draws = np.full(replicates, n_a)
    low = 0
    high = math.ceil(n / block_rows)
    while high - low > 1:
        mid = (low + high) // 2
        sizes = (mid - low) * block_rows, min(high * block_rows, n) - mid * block_rows
        left_draws = sample_hypergeometric(
            np.random.default_rng([group % 2**64, low, high]), *sizes, draws
        )
        draws, low, high = (
            (left_draws, low, mid) if block < mid else (draws - left_draws, mid, high)
        )
    rng, values = np.random.default_rng([group % 2**64, low, high]), values.sort_by(
        "value"
    )
    sums = np.zeros(replicates)
    remaining = sum(values["copies"].to_pylist())
    for value, count in zip(values["value"].to_pylist(), values["copies"].to_pylist()):
        remaining -= count
        sampled = rng.hypergeometric(count, remaining, draws)
        sums = sums + sampled * value
        draws = draws - sampled
    return pa.table({"group": [group], "sums": [sums]})


def _split_into_blocks(
    df: DataFrame, stats_df: DataFrame, block_rows: int
) -> DataFrame:
    """Return each group's distinct mean-centred values with counts per block. Frequent values span multiple blocks."""
    counts_df = df.groupBy("group", "value").agg(F.count("*").alias("copies"))
    ranges_df = running_sum(
        counts_df, "copies", ["value"], "upto", ["group"]
    ).withColumn("start", F.expr("upto - copies"))
    block_id = F.expr(
        f"explode(sequence(start div {block_rows}, (upto - 1) div {block_rows}))"
    )
    return (
        join_skewed_lookup(ranges_df, stats_df, ["group"], "n", "inner")
        .withColumn("block", block_id)
        .selectExpr(
            "group",
            "block",
            "n",
            "n_a",
            f"least(upto, (block + 1) * {block_rows}) - greatest(start, block * {block_rows}) as copies",
            "value - (mean_a * n_a + mean_b * n_b) / n as value",
        )
    )


def mean_permutation_test(
    df: DataFrame,
    column: str,
    arm_col: str,
    arms: Sequence,
    by: Sequence[str] = (),
    replicates: int = 10_000,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return arm sizes, means, the `observed` absolute difference and its p-value for each group with both `arms`.

    The p-value is the fraction of random permutations, preserving arm sizes, that give a larger difference. Ties are
    not counted. Null and non-finite values are excluded.
    """
    value = F.col(column).cast("double")
    valid_df = df.filter(
        all_present(finite(value), *by) & F.col(arm_col).isin(*arms)
    ).select(
        *by,
        F.xxhash64(F.lit(seed), *by).alias("group"),
        value.alias("value"),
        (F.col(arm_col) == arms[0]).alias("in_a"),
    )
    arm_values = {
        "a": F.when(F.col("in_a"), F.col("value")),
        "b": F.when(~F.col("in_a"), F.col("value")),
    }
    aggs = [F.count(values).alias(f"n_{arm}") for arm, values in arm_values.items()]
    aggs += [
        moments.mean(values).alias(f"mean_{arm}") for arm, values in arm_values.items()
    ]
    stats_df = valid_df.groupBy(*by, "group").agg(
        *aggs, F.count("*").alias("n"), F.max(F.abs("value")).alias("largest")
    )
    stats_df = materialize(
        stats_df.filter("n_a > 0 and n_b > 0").withColumn(
            "observed", F.expr("abs(mean_a - mean_b)")
        )
    )

    blocks_df = _split_into_blocks(valid_df, stats_df, block_rows)
    sample_block_sums = partial(_block_sums, replicates, block_rows)
    sums_df = (
        blocks_df.repartition(get_shuffle_partitions(df.sparkSession), "group", "block")
        .groupBy("group", "block")
        .applyInArrow(
            lambda values: sample_block_sums(values), "group bigint, sums array<double>"
        )
    )
    # Values are centred on the group mean, so the second arm's sum is the negative of the first arm's.
    excess_df = (
        sums_df.select("group", F.posexplode("sums"))
        .groupBy("group", "pos")
        .agg(F.abs(F.sum("col")).alias("excess"))
    )
    exceeds_observed = F.expr(
        f"excess / n_a + excess / n_b - observed > greatest({_TIE}, {_RELATIVE_TIE} * largest)"
    )
    grouped = excess_df.join(prepare_lookup(stats_df), "group").groupBy(
        *by, "n_a", "n_b", "mean_a", "mean_b", "observed"
    )
    return grouped.agg(
        F.lit(replicates).alias("replicates"),
        (F.count_if(exceeds_observed) / replicates).alias("p_value"),
    )
