"""The Shapiro-Wilk test for groups of any size, based on Royston (1995), "Remark AS R94"."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, clip
from statloom.functions.distributions import normal_cdf, normal_quantile
from statloom.operators.moments import variance
from statloom.operators.ordered import number_rows_by

MAX_ROWS_FOR_P_VALUE = 5000

# Royston's polynomial coefficients, constant term first.
# Corrections to the outermost and second outermost weights, as polynomials in 1 / sqrt(n):
_OUTER_CORRECTION = (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)
_INNER_CORRECTION = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
# Shift, mean and log standard deviation of the transformed statistic for 4 <= n <= 11, as polynomials in n:
_SMALL_SHIFT = (-2.273, 0.459)
_SMALL_MEAN = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_LOG_SD = (1.3822, -0.77857, 0.062767, -0.0020322)
# Mean and log standard deviation for n >= 12, as polynomials in ln(n):
_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_LOG_SD = (-0.4803, -0.082676, 0.0030302)


def _polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coef: acc * x + coef,
        reversed(coefficients[:-1]),
        F.lit(coefficients[-1]),
    )


def _order_sums(values: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Aggregate each group's order statistics into the sums needed for the W statistic.

    Weights are proportional to the normal scores except for the two at each end, which are aggregated separately.
    """
    ranked = number_rows_by(values, by, ["x", key])
    x = F.col("x")
    score = F.col("score")
    rank = F.col("place")
    n = F.col("n")
    scored = ranked.withColumn("level", (rank - 0.375) / (n + 0.25)).withColumn(
        "score", normal_quantile("level")
    )
    depth = F.least(rank, n + 1 - rank)
    ends = {"outer": depth == 1, "inner": (depth == 2) & (n > 5)}
    is_middle = ~ends["outer"] & ~ends["inner"]
    return scored.groupBy(*by, "n").agg(
        (variance(x, sample=False) * n).alias("squares"),
        F.sqrt(F.sum(score * score)).alias("score_norm"),
        F.sqrt(F.sum(F.when(is_middle, score * score))).alias("middle_norm"),
        F.sum(F.when(is_middle, score * x)).alias("middle_sum"),
        *[
            F.max(F.when(cond, score)).alias(f"{end}_score")
            for end, cond in ends.items()
        ],
        *[
            F.sum(F.when(cond, F.signum(score) * x).otherwise(0.0)).alias(
                f"{end}_range"
            )
            for end, cond in ends.items()
        ],
    )


def _w_statistic() -> Column:
    n = F.col("n")
    outer_weight, inner_weight = (
        F.coalesce(
            F.try_divide(f"{end}_score", "score_norm")
            + _polynomial(correction, 1 / F.sqrt(n)),
            F.lit(0.0),
        )
        for end, correction in (
            ("outer", _OUTER_CORRECTION),
            ("inner", _INNER_CORRECTION),
        )
    )
    middle_term = F.sqrt(
        1 - 2 * outer_weight**2 - 2 * inner_weight**2
    ) * F.try_divide("middle_sum", "middle_norm")
    weighted_sum = (
        outer_weight * F.col("outer_range")
        + inner_weight * F.col("inner_range")
        + middle_term
    )
    weighted_sum = F.when(n == 3, F.col("outer_range") * math.sqrt(0.5)).when(
        n > 3, weighted_sum
    )
    return F.try_divide(weighted_sum**2, "squares")


def _p_value() -> Column:
    n, w = F.col("n"), F.col("w")
    log_one_minus_w = F.log1p(-w)
    centred_small_n = -F.log(
        _polynomial(_SMALL_SHIFT, n) - log_one_minus_w
    ) - _polynomial(_SMALL_MEAN, n)
    centred_large_n = log_one_minus_w - _polynomial(_LARGE_MEAN, F.log(n))
    z = F.when(
        n <= 11, centred_small_n / F.exp(_polynomial(_SMALL_LOG_SD, n))
    ).otherwise(centred_large_n / F.exp(_polynomial(_LARGE_LOG_SD, F.log(n))))
    exact_p_value_n3 = clip((F.asin(F.sqrt(w)) - math.pi / 3) * (6 / math.pi), 0.0, 1.0)
    p_value = (
        F.when(w == 1, 1.0).when(n == 3, exact_p_value_n3).otherwise(normal_cdf(-z))
    )
    return F.when(n <= MAX_ROWS_FOR_P_VALUE, p_value)


def shapiro_wilk(
    df: DataFrame, column: str, key: str, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Return (by, n, w, p_value, looks_normal) over all values of each group. `key` must be a unique column.

    W is null for groups that are constant or have fewer than three values. The p-value is also null above 5,000
    values, where the approximation does not hold.
    """
    values = df.filter(all_present(column, *by)).select(
        *by, key, F.col(column).cast("double").alias("x")
    )
    statistics = _order_sums(values, by, key).select(
        *by, "n", _w_statistic().alias("w")
    )
    groups = statistics.withColumn("w", clip("w", upper=1.0))
    return groups.withColumn("p_value", _p_value()).withColumn(
        "looks_normal", F.col("p_value") > alpha
    )
