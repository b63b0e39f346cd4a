"""Means and variances that are exact for constant data.

Merging partial aggregates can leave a variance of 1e-32 when all values are equal, which would produce a huge test
statistic. These aggregates detect that case by comparing the minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present
from statloom.operators.joins import with_group_aggregates


def is_constant(value: Column | str) -> Column:
    return F.min(value) == F.max(value)


def mean(value: Column | str) -> Column:
    return F.when(is_constant(value), F.min(value).cast("double")).otherwise(
        F.avg(value)
    )


def variance(value: Column | str, sample: bool = True) -> Column:
    """Return the sample variance (null for fewer than two values), or the population variance if `sample` is False."""
    raw_variance = F.var_samp(value) if sample else F.var_pop(value)
    return F.when(is_constant(value), raw_variance * 0).otherwise(raw_variance)


def deviation(value: Column | str, sample: bool = True) -> Column:
    return F.sqrt(variance(value, sample))


def group_moments(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return (by, n, mean, sd) over the non-null values of each group. Rows with a null key are excluded."""
    groups = df.filter(all_present(column, *by)).groupBy(*by)
    return groups.agg(
        F.count("*").alias("n"),
        mean(column).alias("mean"),
        deviation(column).alias("sd"),
    )


def pool_moments(subgroups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up (n, mean, sd) rows into the `group_moments` of coarser groups without rescanning the raw data."""
    pooled_mean = F.when(is_constant("mean"), F.min("mean")).otherwise(
        F.expr("sum(n * mean) / sum(n)")
    )
    with_pooled_mean = with_group_aggregates(
        subgroups.filter(all_present(*by)), by, pooled_mean=pooled_mean
    )
    sum_of_squares = F.expr(
        "sum(coalesce((n - 1) * sd * sd, 0) + n * pow(mean - pooled_mean, 2))"
    )
    pooled = with_pooled_mean.groupBy(*by, "pooled_mean").agg(
        F.sum("n").alias("n"), sum_of_squares.alias("squares")
    )
    return pooled.select(
        *by,
        "n",
        F.col("pooled_mean").alias("mean"),
        F.expr("sqrt(try_divide(squares, n - 1)) as sd"),
    )
