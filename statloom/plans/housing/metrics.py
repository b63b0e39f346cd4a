"""Transform wide-format housing metrics: one record per metric and region, with a column per month.

A redelivered record has a higher `row_id` and fully replaces the earlier version.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, quoted, replace_all
from statloom.operators.quantiles import approximate_quantiles
from statloom.operators.ranking import deduplicate_by_key
from statloom.operators.reshape import pivot_mean
from statloom.operators.series import Series
from statloom.sources.delimited import read_named_files
from statloom.workspace import create_local_df, repartition_small_scan

# First month with rent data.
FIRST_MONTH = date(2011, 10, 1)
FILLED_METRICS = ("home_value", "rent", "price_to_rent")
PANEL_METRICS = (*FILLED_METRICS, "value_per_sqft", "rent_per_sqft")
REGION_LABELS = ("region_name", "city", "state_code", "county_name")

# Snapshot month for each market indicator.
INDICATOR_MONTHS = {
    "sale_count": date(2018, 12, 1),
    "days_on_market": date(2019, 5, 1),
    "price_cut_pct": date(2019, 5, 1),
}

# Punctuation replacements used to normalise metro names.
METRO_NAME_REPLACEMENTS = {"/": "_", "-": "_", ".": ""}

_MONTH_COLUMN = re.compile(r"m?(\d{4})[-_](\d{2})")
_INTEGER_COLUMNS = ("row_id", "region_id", "size_rank")


def _column_type(name: str) -> str:
    return (
        "double"
        if _MONTH_COLUMN.fullmatch(name)
        else "bigint" if name in _INTEGER_COLUMNS else "string"
    )


def read_metric_files(
    spark: SparkSession, csv_dir: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read all CSV files in a directory, taking the metric from the file name and the months from the header."""
    wide_df = read_named_files(spark, csv_dir, "metric", _column_type, encoding)
    if wide_df is not None:
        return wide_df
    columns = ("row_id", "metric", "region_id", "metro", *REGION_LABELS)
    return create_local_df(
        spark, [], ", ".join(f"{name} {_column_type(name)}" for name in columns)
    )


def get_month_columns(wide_df: DataFrame, since: date = date.min) -> dict[date, str]:
    """Map month start dates to columns named like m2011_10 or 2011-10, in chronological order."""
    matches = filter(None, map(_MONTH_COLUMN.fullmatch, wide_df.columns))
    month_cols = sorted(
        (date(int(match[1]), int(match[2]), 1), match[0]) for match in matches
    )
    return {month: name for month, name in month_cols if month >= since}


def pack_month_values(month_cols: Mapping[date, str]) -> Column:
    """Pack the month columns into a single `cells` array to reduce shuffle size."""
    return F.expr(
        f"cast(array({', '.join(map(quoted, month_cols.values()))}) as array<double>) as cells"
    )


def _month_dates_array(months: Iterable[date]) -> Column:
    return F.expr(
        "cast(array("
        + ", ".join(f"date'{month}'" for month in months)
        + ") as array<date>)"
    )


def explode_month_values(packed_df: DataFrame, months: Iterable[date]) -> DataFrame:
    """Explode `cells` into one (month_start, metric_value) row per non-null value."""
    long_df = packed_df.select(
        "*", F.posexplode("cells").alias("month_start", "metric_value")
    ).drop("cells")
    return long_df.filter(all_present("metric_value")).withColumn(
        "month_start", _month_dates_array(months)[F.col("month_start")]
    )


def unpivot_metrics(wide_df: DataFrame) -> DataFrame:
    """Unpivot the latest record for each metric and region into one row per non-null monthly value."""
    month_cols = get_month_columns(wide_df)
    metro = replace_all("metro", METRO_NAME_REPLACEMENTS).alias("metro")
    packed_df = wide_df.select(
        "metric",
        "region_id",
        "row_id",
        "region_name",
        "state_code",
        metro,
        pack_month_values(month_cols),
    )
    long_df = explode_month_values(
        deduplicate_by_key(packed_df, ["metric", "region_id"], ["row_id"], last=True),
        month_cols,
    )
    return long_df.select(
        "metric",
        "region_id",
        "month_start",
        "metric_value",
        "region_name",
        "state_code",
        "metro",
    )


def _latest_for_metric(value: Column | str, metric: str) -> Column:
    return F.max_by(value, F.when(F.col("metric") == metric, F.col("row_id")))


def get_region_metros(wide_df: DataFrame) -> DataFrame:
    """Return (region_id, metro) from each region's latest home-value record, normalised as in `unpivot_metrics`."""
    by_region = wide_df.filter(F.col("metric") == "home_value").groupBy("region_id")
    return by_region.agg(
        replace_all(F.max_by("metro", "row_id"), METRO_NAME_REPLACEMENTS).alias("metro")
    )


def collect_region_metrics(wide_df: DataFrame, since: date = FIRST_MONTH) -> DataFrame:
    """Aggregate to one row per region: home-value record `labels` and each panel metric's latest values as `metrics`.

    Deduplication and metric alignment share a single shuffle, which runs before the months are exploded.
    """
    month_cols = get_month_columns(wide_df, since)
    packed_df = wide_df.filter(F.col("metric").isin(*PANEL_METRICS)).select(
        "region_id",
        "metric",
        "row_id",
        F.struct(*REGION_LABELS).alias("labels"),
        pack_month_values(month_cols),
    )
    # A single array of all metrics prevents column pruning, so all consumers within a query reuse the same shuffle.
    return (
        repartition_small_scan(packed_df, "region_id")
        .groupBy("region_id")
        .agg(
            _latest_for_metric("labels", "home_value").alias("labels"),
            F.array(
                *[_latest_for_metric("cells", metric) for metric in PANEL_METRICS]
            ).alias("metrics"),
        )
    )


def align_metrics(
    wide_df: DataFrame, since: date = FIRST_MONTH, regions: DataFrame | None = None
) -> DataFrame:
    """Return one row per region and month with data, with a column per panel metric and the home-value record's labels.

    Pass a cached `collect_region_metrics(wide_df, since)` as `regions` to reuse it. The result stays partitioned by
    region, so downstream time series operations need no further shuffle.
    """
    month_cols = get_month_columns(wide_df, since)
    regions = collect_region_metrics(wide_df, since) if regions is None else regions
    metric_exprs = [
        f"get(metrics[{i}], index) as {metric}"
        for i, metric in enumerate(PANEL_METRICS)
    ]
    monthly_df = regions.select(
        "*", F.posexplode(_month_dates_array(month_cols)).alias("index", "month_start")
    )
    monthly_df = monthly_df.selectExpr(
        "region_id", "month_start", "labels.*", *metric_exprs
    )
    return monthly_df.filter(all_present(F.coalesce(*PANEL_METRICS)))


def fill_region_months(aligned_df: DataFrame) -> DataFrame:
    """Forward-fill nulls, drop rows still missing a home value, rent or region name, and count months per region."""
    region_series = Series(["region_id"], "month_start")
    named_df = aligned_df.filter(all_present("region_name"))
    filled_df = named_df.withColumns(
        {name: region_series.filled(name) for name in FILLED_METRICS}
    )
    complete_df = filled_df.filter(all_present("home_value", "rent"))
    return complete_df.withColumn(
        "months", region_series.overall(F.count("*")).cast("int")
    )


def build_indicator_snapshot(
    wide_df: DataFrame, indicators: Mapping[str, date] = INDICATOR_MONTHS
) -> DataFrame:
    """Return each region's indicators at their snapshot months, with labels from the first non-null indicator."""
    month_cols = get_month_columns(wide_df)

    def get_latest_indicator(name: str) -> Column:
        value_col = F.col(quoted(month_cols[indicators[name]])).alias("value")
        return _latest_for_metric(
            F.struct(value_col, "region_name", "state_code"), name
        ).alias(name)

    regions_df = (
        wide_df.filter(F.col("metric").isin(*indicators))
        .groupBy("region_id")
        .agg(*map(get_latest_indicator, indicators))
    )
    value_cols = {name: F.col(name)["value"] for name in indicators}
    label_source = F.coalesce(
        *[F.when(value.isNotNull(), F.col(name)) for name, value in value_cols.items()]
    )
    snapshot_df = (
        regions_df.withColumn("source", label_source)
        .filter(all_present("source"))
        .withColumns(value_cols)
    )
    return snapshot_df.select(
        "region_id", "source.region_name", "source.state_code", *indicators
    )


def compute_state_means(
    wide_df: DataFrame, metrics: Sequence[str] = (*PANEL_METRICS, *INDICATOR_MONTHS)
) -> DataFrame:
    """Average each metric across regions by state and month, pivoted to one column per metric."""
    long_df = unpivot_metrics(wide_df.filter(F.col("metric").isin(*metrics))).filter(
        all_present("state_code")
    )
    return pivot_mean(
        long_df, ["state_code", "month_start"], "metric", metrics, "metric_value"
    )


def compute_state_quartiles(wide_df: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of the values for each metric and state."""
    long_df = unpivot_metrics(wide_df).filter(all_present("state_code"))
    return approximate_quantiles(long_df, "metric_value", ["metric", "state_code"])
