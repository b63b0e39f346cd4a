"""Hypothesis tests. Each takes `by` keys and returns one row per test, so one job can run millions of them.

Rows are aggregated to counts and moments before any shuffle. An undefined statistic is null and never rejects the
null hypothesis. P-values below 1e-12 are reported as 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, finite, is_true, zero_if_tiny
from statloom.functions.distributions import Z_95, normal_two_sided, t_two_sided
from statloom.operators import moments
from statloom.operators.joins import (
    GROUPS_PER_BLOCK,
    pair_summaries,
    total,
    with_group_aggregates,
)
from statloom.operators.ordered import number_rows
from statloom.workspace import materialize, get_shuffle_partitions

# The normal tail probability beyond this is about 1e-15, so there is no need to compute it.
_Z_TAIL_CUTOFF = 8
# When z is within this margin of the critical value, only the p-value determines rejection.
_MARGIN = 1e-6


def _add_test_decision(tests: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    decision_cols = {
        "p_value": zero_if_tiny("p_value"),
        "rejected": is_true(F.col("p_value") < alpha),
    }
    return tests.withColumn("p_value", p_value).withColumns(decision_cols)


def _add_z_test_decision(tests: DataFrame, alpha: float) -> DataFrame:
    return _add_test_decision(
        tests,
        F.when(F.abs("z") > _Z_TAIL_CUTOFF, 0.0).otherwise(normal_two_sided("z")),
        alpha,
    )


def one_sample_z(
    df: DataFrame,
    column: str,
    null_mean: float,
    by: Sequence[str] = (),
    alpha: float = 0.05,
    num_sd: float = 1.96,
) -> DataFrame:
    """Test each group's mean against `null_mean` and count values over `num_sd` standard deviations from the mean."""
    values = df.where(all_present(column, *by)).select(*by, F.col(column).alias("_x"))
    aggregates = {
        "n": F.count("*"),
        "mean": moments.mean("_x"),
        "sd": moments.deviation("_x"),
    }
    rows = with_group_aggregates(values, by, measure=True, **aggregates)
    low = F.col("mean") - num_sd * F.col("sd")
    high = F.col("mean") + num_sd * F.col("sd")
    groups = rows.groupBy(*by, "n", "mean", "sd").agg(
        F.count_if(~F.col("_x").between(low, high)).alias("abnormal")
    )
    z = F.try_divide(F.col("mean") - null_mean, F.col("sd") / F.sqrt("n"))
    tests = _add_z_test_decision(
        groups.withColumns({"z": z, "normal_low": low, "normal_high": high}), alpha
    )
    return tests.select(
        *by,
        "n",
        "mean",
        "sd",
        "z",
        "p_value",
        "rejected",
        "normal_low",
        "normal_high",
        "abnormal",
    )


def _aggregate_by_arm(
    df: DataFrame, value: Column, arm: str, arms: Sequence, by: Sequence[str], **agg_fns
) -> DataFrame:
    """Apply each aggregate function to the values of both arms, as `<name>_a` and `<name>_b`."""
    sides = {
        side: F.when(F.col(arm) == label, value)
        for side, label in zip("ab", arms, strict=True)
    }
    groups = df.where(all_present(value, *by) & F.col(arm).isin(*arms)).groupBy(*by)
    return groups.agg(
        *[
            fn(sides[side]).alias(f"{name}_{side}")
            for name, fn in agg_fns.items()
            for side in sides
        ]
    )


def two_sample_t(
    df: DataFrame,
    column: str,
    arm: str,
    arms: Sequence,
    by: Sequence[str] = (),
    alpha: float = 0.05,
    welch: bool = False,
) -> DataFrame:
    """Run a two-sided t-test on the means of the two `arms`, with an unpooled standard error.

    Uses n_a + n_b - 2 degrees of freedom, or the smaller Welch-Satterthwaite estimate if `welch` is set.
    """
    groups = _aggregate_by_arm(
        df,
        F.col(column),
        arm,
        arms,
        by,
        n=F.count,
        mean=moments.mean,
        variance=moments.variance,
    )
    n_a, n_b = F.col("n_a"), F.col("n_b")
    se_sq_a = F.try_divide("variance_a", n_a)
    se_sq_b = F.try_divide("variance_b", n_b)
    dof = n_a + n_b - 2
    if welch:
        denominator = F.try_divide(se_sq_a**2, n_a - 1) + F.try_divide(
            se_sq_b**2, n_b - 1
        )
        dof = F.try_divide((se_sq_a + se_sq_b) ** 2, denominator)
    tests = groups.withColumn(
        "t", F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(se_sq_a + se_sq_b))
    )
    return _add_test_decision(tests, t_two_sided("t", dof), alpha).drop(
        "variance_a", "variance_b"
    )


def _outcome_counts(
    df: DataFrame, outcome: str, arm: str, arms: Sequence, by: Sequence[str]
) -> DataFrame:
    value = F.col(outcome).cast("double")
    is_success = F.when(
        ~value.isin(0, 1), F.raise_error(f"{outcome} must be boolean, 0 or 1.")
    ).otherwise(value == 1)
    counts = _aggregate_by_arm(df, is_success, arm, arms, by, n=F.count, yes=F.count_if)
    rates = {f"rate_{side}": F.try_divide(f"yes_{side}", f"n_{side}") for side in "ab"}
    return counts.where("n_a > 0 and n_b > 0").withColumns(rates)


def two_proportion_z(
    df: DataFrame,
    outcome: str,
    arm: str,
    arms: Sequence,
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Compare the rate of a binary outcome in groups that have both arms, with an unpooled 95% confidence interval."""
    std_error = F.expr(
        "sqrt(rate_a * (1 - rate_a) / n_a + rate_b * (1 - rate_b) / n_b)"
    )
    diff = F.col("rate_a") - F.col("rate_b")
    margin = std_error * Z_95
    tests = _outcome_counts(df, outcome, arm, arms, by).withColumns(
        {"diff": diff, "z": F.try_divide(diff, std_error)}
    )
    interval_cols = {
        "margin": margin,
        "ci_low": diff - margin,
        "ci_high": diff + margin,
    }
    return (
        _add_z_test_decision(tests, alpha)
        .withColumns(interval_cols)
        .drop("yes_a", "yes_b")
    )


def _permutation_p_value(
    n_a: int, n_b: int, pos_a: int, pos_b: int, seed: int, replicates: int, ties: bool
) -> float:
    """Return the fraction of random permutations whose absolute difference in rates exceeds the observed one.

    The difference depends only on the number of positive outcomes assigned to arm a, which is hypergeometric.
    """
    n, n_pos = n_a + n_b, pos_a + pos_b
    half_width = 40 + 5 * math.isqrt(min(n_a, n_b, n_pos, n - n_pos))
    low = max(0, n_pos - n_b, n_a * n_pos // n - half_width)
    high = min(n_a, n_pos, n_a * n_pos // n + half_width)
    support = np.arange(low, high, dtype=float)
    log_ratios = np.log(
        (n_pos - support)
        / (support + 1)
        * (n_a - support)
        / (n_b - n_pos + support + 1)
    )
    log_mass = np.concatenate([[0.0], np.cumsum(log_ratios)])
    mass = np.exp(log_mass - log_mass.max())
    draws = low + np.random.default_rng(seed % 2**64).choice(
        len(mass), replicates, p=mass / mass.sum()
    )
    # The difference is proportional to |draw * n - n_a * n_pos|; the bounds use exact integer arithmetic.
    observed = abs(pos_a * n - n_a * n_pos) - ties
    within_bounds = (draws >= -((observed - n_a * n_pos) // n)) & (
        draws <= (n_a * n_pos + observed) // n
    )
    return np.count_nonzero(~within_bounds) / replicates


def permutation_test(
    df: DataFrame,
    outcome: str,
    arm: str,
    arms: Sequence,
    by: Sequence[str] = (),
    replicates: int = 10_000,
    seed: int = 0,
    count_ties: bool = False,
) -> DataFrame:
    """Test a difference in rates by randomly reassigning outcomes to the two arms, preserving the arm sizes.

    Rows are aggregated to counts once and never duplicated per replicate.
    """

    @F.pandas_udf("double")
    def p_value_udf(counts: pd.DataFrame) -> pd.Series:
        p_values = [
            _permutation_p_value(*map(int, row), replicates, count_ties)
            for row in counts.itertuples(index=False)
        ]
        return pd.Series(p_values, dtype=float)

    counts = F.struct(
        "n_a", "n_b", "yes_a", "yes_b", F.xxhash64(F.lit(seed), *by).alias("seed")
    )
    return _outcome_counts(df, outcome, arm, arms, by).select(
        *by,
        "n_a",
        "n_b",
        F.abs(F.col("rate_a") - F.col("rate_b")).alias("observed"),
        F.lit(replicates).alias("replicates"),
        p_value_udf(counts).alias("p_value"),
    )


def _mean_differences(pairs: DataFrame, fixed_n: int | None = None) -> DataFrame:
    se_sq_a, se_sq_b = (
        F.col(f"sd_{side}") ** 2 / (fixed_n or F.col(f"n_{side}")) for side in "ab"
    )
    diff_cols = {
        "mean_diff": F.col("mean_a") - F.col("mean_b"),
        "std_error": F.sqrt(se_sq_a + se_sq_b),
    }
    return pairs.withColumns(diff_cols).withColumn(
        "z", F.expr("nanvl(try_divide(mean_diff, std_error), null)")
    )


def pairwise_z(
    groups: DataFrame, key: str, alpha: float = 0.01, fixed_n: int | None = None
) -> DataFrame:
    """Test every pair of `group_moments` rows for equal means. `fixed_n` overrides the group sizes."""
    return _add_z_test_decision(
        _mean_differences(pair_summaries(groups, key), fixed_n), alpha
    )


def _find_candidate_tiles(banded: DataFrame, critical_z: float) -> DataFrame:
    """Return band pairs where |z| may exceed `critical_z`, with their `pairs` count and whether all `must` do so."""
    se_sq = F.col("sd") ** 2 / F.col("n")
    aggregates = F.min("mean"), F.max("mean"), F.min(se_sq), F.max(se_sq), F.count("*")
    bands = (
        banded.groupBy("band")
        .agg(*aggregates)
        .toDF("band", "low", "high", "least", "most", "n")
    )
    self_pairs = bands.select(
        *[
            F.col(name).alias(f"{name}_{side}")
            for side in "ab"
            for name in bands.columns
        ]
    )
    may_reject = F.expr("high_b - low_a") > (critical_z - _MARGIN) * F.expr(
        "sqrt(least_a + least_b)"
    )
    must_reject = F.expr("low_b - high_a") > (critical_z + _MARGIN) * F.expr(
        "sqrt(most_a + most_b)"
    )
    cols = (must_reject & F.expr("least_a + least_b > 0")).alias("must"), F.expr(
        "n_a * n_b as pairs"
    )
    return (
        pair_summaries(bands, "band")
        .unionByName(self_pairs)
        .where(may_reject)
        .select("band_a", "band_b", *cols)
    )


def _expand_tiles_to_pairs(tiles: DataFrame, banded: DataFrame, key: str) -> DataFrame:
    """Expand the given band pairs into all of their group pairs, using the output schema of `pair_summaries`."""
    columns = banded.drop("band").columns
    keys = ["band_a", "band_b"]

    def build_side(side: str) -> DataFrame:
        groups = banded.select(
            F.col("band").alias(f"band_{side}"), F.struct(*columns).alias(side)
        )
        replicated = tiles.select(*keys).join(groups, f"band_{side}")
        return replicated.repartition(get_shuffle_partitions(tiles.sparkSession), *keys)

    in_order = F.col("a")[key] < F.col("b")[key]
    pairs = (
        build_side("a")
        .join(build_side("b").hint("shuffle_hash"), keys)
        .where(in_order | F.expr("band_a != band_b"))
    )
    sides = {"a": in_order, "b": ~in_order}
    ordered_cols = [
        F.when(use_a, F.col("a")[name])
        .otherwise(F.col("b")[name])
        .alias(f"{name}_{side}")
        for side, use_a in sides.items()
        for name in columns
    ]
    return pairs.select(*ordered_cols)


def significant_pairs(
    groups: DataFrame, key: str, alpha: float = 0.01, band_size: int = GROUPS_PER_BLOCK
) -> DataFrame:
    """Return the rejected rows of `pairwise_z`, with their fraction of all pairs as `significant_share`.

    Groups are sorted by mean and split into bands. The ranges of means and standard errors in two bands bound every
    z-score between them. Band pairs with no possible rejection are pruned. Those where every test must reject are
    counted by multiplying the band sizes, so the fraction only requires generating pairs near the critical value.
    """
    groups = materialize(groups)
    critical_z = NormalDist().inv_cdf(1 - alpha / 2)
    ranked = number_rows(
        groups.where(all_present(key, finite("mean"), finite("sd"))),
        ["mean", key],
        "band",
    )
    banded = ranked.withColumn("band", F.expr(f"(band - 1) div {band_size}"))
    tiles = materialize(_find_candidate_tiles(banded, critical_z))

    def get_rejected_pairs(subset: DataFrame) -> DataFrame:
        pairs = _mean_differences(_expand_tiles_to_pairs(subset, banded, key)).where(
            F.abs("z") > critical_z - _MARGIN
        )
        return _add_z_test_decision(pairs, alpha).where("rejected")

    n_rejected_by_bounds = total(tiles, F.expr("sum(if(must, pairs, 0))"))
    n_rejected = n_rejected_by_bounds + total(
        get_rejected_pairs(tiles.where("not must")), F.count("*")
    )
    n_pairs = total(groups, F.count("*") * (F.count("*") - 1.0) / 2)
    return get_rejected_pairs(tiles).withColumn(
        "significant_share", F.try_divide(n_rejected, n_pairs)
    )


def rejection_summary(tests: DataFrame) -> DataFrame:
    """Return one row with the test count, rejection count and rejection rate."""
    counts = tests.agg(
        F.count("*").alias("tests"), F.count_if("rejected").alias("rejected")
    )
    return counts.withColumn("rejected_share", F.try_divide("rejected", "tests"))
