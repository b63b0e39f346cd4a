"""Housing queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.operators import charts, profile, regression
from statloom.plans.housing import inputs, jobs, metrics, panel, screening
from statloom.sources.tables import read_table
from statloom.workspace import materialize, new_scratch_path


def panel_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the aligned metrics, before cleaning."""
    return profile.null_counts(
        metrics.align_metrics(inputs.read_region_metrics(spark, data_dir))
    )


def filled_region_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five panel metrics as columns per region and month, after forward-filling."""
    return inputs.load_region_months(spark, data_dir)


def daily_mortgage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily mortgage rate, after filling missing readings."""
    return panel.compute_daily_rates(read_table(spark, data_dir, "mortgage_rates"))


def county_tax_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property tax rate per county, with county names normalised to match the housing files.

    `panel.read_tax_sheets` reads the same input from one CSV export per state.
    """
    return panel.compute_county_tax_rates(read_table(spark, data_dir, "county_taxes"))


def rental_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched region-by-month panel, as saved for the modelling jobs."""
    return jobs.save_panel(spark, data_dir, new_scratch_path(spark, "panel"))["panel"]


def rental_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net cash flow and sale proceeds per region, modelled from the saved panel."""
    scratch_dir = new_scratch_path(spark, "cash-flows")
    jobs.save_panel(spark, data_dir, scratch_dir)
    return jobs.model_cash_flows(spark, scratch_dir, scratch_dir)["cash_flows"]


def rental_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the regions that meet the cash flow and home value thresholds."""
    return jobs.screen_panel(
        spark, inputs.panel(spark, data_dir), new_scratch_path(spark, "screen")
    )["screen"]


def ratio_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Return a histogram of the panel's price-to-rent ratios, used to choose band thresholds."""
    ratios_df = materialize(inputs.panel(spark, data_dir).select("price_to_rent"))
    return charts.histograms(ratios_df, ratios_df.columns, bins)


def market_indicator_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's latest sales count, days on market and price cut percentage."""
    return metrics.build_indicator_snapshot(inputs.read_region_metrics(spark, data_dir))


def metric_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored long-format metrics table after merging all deliveries."""
    return jobs.refresh_metrics(spark, data_dir, new_scratch_path(spark, "refresh"))[
        "stored_metrics"
    ]


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of rent on home value for each region."""
    return regression.trend_lines(
        inputs.load_region_months(spark, data_dir),
        ["region_id"],
        y="rent",
        x="home_value",
    )


def state_metric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each metric per state and month."""
    return metrics.compute_state_means(inputs.read_region_metrics(spark, data_dir))


def approx_group_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of each metric per state."""
    return metrics.compute_state_quartiles(inputs.read_region_metrics(spark, data_dir))
