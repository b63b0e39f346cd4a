"""Aggregates for histograms, scatter matrices and density plots that stay small enough to plot at any input size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, quoted, zero_if_tiny
from statloom.functions.distributions import normal_cdf, normal_density
from statloom.operators.features import build_code_table, with_codes
from statloom.operators.joins import prepare_lookup
from statloom.operators.profile import column_pairs
from statloom.operators.reshape import wide_to_long
from statloom.workspace import map_concurrently, create_local_df

# Keeps a value on a bin's lower edge in that bin despite floating-point rounding.
_BIN_EDGE_TOLERANCE = 1e-9


class _Axis(NamedTuple):
    """Equal-width bins over one column's range. The last bin includes the maximum."""

    column: str
    low: float
    high: float
    values: int
    bins: int

    def edge(self, index: int) -> float:
        return self.low + index * (self.high - self.low) / self.bins

    def bin_no(self) -> Column:
        value = F.col(quoted(self.column))
        index = F.floor(
            (value - self.low) * self.bins / (self.high - self.low)
            + _BIN_EDGE_TOLERANCE
        )
        return (
            F.when(value.isNotNull(), F.least(index, F.lit(self.bins - 1)))
            .cast("int")
            .alias(self.column)
        )


def _build_axes(df: DataFrame, columns: Sequence[str], bins: int | None) -> list[_Axis]:
    stat_exprs = [
        f"struct(double(min({c})), double(max({c})), count({c}))"
        for c in map(quoted, columns)
    ]
    axes = []
    for column, (low, high, n_values) in zip(
        columns, df.selectExpr(*stat_exprs).first()
    ):
        if low == high:
            low = (low or 0.0) - 0.5
            high = (high or 0.0) + 0.5
        axes.append(
            _Axis(column, low, high, n_values, bins or max(1, math.isqrt(n_values)))
        )
    return axes


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int | None = 10
) -> DataFrame:
    """Return the edges, centre, count and percentage of each column's bins, including empty bins.

    With `bins=None`, the number of bins is the square root of the column's non-null count.
    """
    axes = _build_axes(df, columns, bins)
    binned = wide_to_long(
        df.select(*[axis.bin_no() for axis in axes]),
        [],
        columns,
        value="bin_no",
        value_type="int",
    )
    counts = binned.groupBy("column_name", "bin_no").agg(F.count("*").alias("n"))
    edges = [
        (a.column, i, a.edge(i), a.edge(i + 1), a.values)
        for a in axes
        if a.values
        for i in range(a.bins)
    ]
    schema = (
        "column_name string, bin_no int, bin_low double, bin_high double, size bigint"
    )
    all_bins = (
        create_local_df(df.sparkSession, edges, schema)
        .join(counts, ["column_name", "bin_no"], "left")
        .fillna(0, ["n"])
    )
    centre = (F.col("bin_low") + F.col("bin_high")) / 2
    pct = F.col("n") * 100.0 / F.col("size")
    bin_stats = all_bins.withColumns({"bin_centre": centre, "pct": pct})
    return bin_stats.select(
        "column_name", "bin_no", "bin_low", "bin_high", "bin_centre", "n", "pct"
    )


def binned_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for each pair of numeric columns. Return each non-empty cell's lower edges, row count
    and percentage of the rows where both values are non-null. Pairing a column with itself gives its 1D histogram.
    """
    axes = {
        axis.column: axis
        for axis in _build_axes(
            df, sorted({name for pair in pairs for name in pair}), bins
        )
    }
    binned = df.select(*[axis.bin_no() for axis in axes.values()])
    cells = column_pairs(binned, pairs).groupBy(
        "pair", F.col("x").alias("bin_a"), F.col("y").alias("bin_b")
    )
    labels, edges = [], []
    for side, names in zip("ab", zip(*pairs)):
        low, high = (
            F.lit([getattr(axes[name], bound) for name in names])[F.col("pair")]
            for bound in ("low", "high")
        )
        labels.append(F.lit(list(names))[F.col("pair")].alias(f"column_{side}"))
        edges.append(
            (low + F.col(f"bin_{side}") * (high - low) / bins).alias(f"low_{side}")
        )
    pct = 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy("pair"))
    return cells.agg(F.count("*").alias("n")).select(
        *labels, "bin_a", "bin_b", *edges, "n", pct.alias("pct")
    )


def pair_density(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Count the rows in each non-empty cell of a bins-by-bins grid for every pair of columns.

    String columns are ordinal-encoded by their sorted distinct values, with null encoded as -1.
    """
    string_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    code_tables = map_concurrently(
        df.sparkSession,
        lambda name: build_code_table(df, name, "_code"),
        string_columns,
    )
    encoded = df
    for name, codes in zip(string_columns, code_tables):
        encoded = with_codes(encoded, codes).drop(name).withColumnRenamed("_code", name)
    return binned_pairs(encoded, list(combinations(sorted(columns), 2)), bins).drop(
        "low_a", "low_b", "pct"
    )


def density_curves(
    df: DataFrame, column: str, by: Sequence[str], points: int = 100
) -> DataFrame:
    """Evaluate a Gaussian KDE (Scott's bandwidth) and a fitted normal curve over each non-constant group's range.

    Duplicate values are aggregated first, so the kernel is evaluated once per distinct value and grid point.
    """
    values = df.filter(all_present(column, *by)).select(
        *by, F.col(column).cast("double").alias("value")
    )
    group_stats = values.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    value_counts = (
        values.groupBy(*by, "value")
        .count()
        .join(prepare_lookup(group_stats.filter("low < high")), list(by))
    )
    grid = value_counts.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    ).withColumn(
        "x",
        F.col("low")
        + (F.col("high") - F.col("low")) * F.col("point_no") / (points - 1),
    )
    kernel = (
        normal_density("x", "value", F.col("sd") * F.pow("n", -0.2))
        * F.col("count")
        / F.col("n")
    )
    curves = grid.groupBy(*by, "point_no", "x", "mean", "sd").agg(
        F.sum(kernel).alias("kernel_density")
    )
    return curves.select(
        *by,
        "point_no",
        "x",
        zero_if_tiny("kernel_density").alias("kernel_density"),
        zero_if_tiny(normal_density("x", "mean", "sd")).alias("normal_density"),
        zero_if_tiny(normal_cdf(F.try_divide(F.col("x") - F.col("mean"), "sd"))).alias(
            "normal_cdf"
        ),
    )
