"""Housing jobs. Run `save_panel` first; jobs that take `panel_dir` read its output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.profile import null_counts
from statloom.plans.housing import inputs, markets, metrics, refresh, screening
from statloom.plans.housing.cash_flows import (
    Assumptions,
    backtest_purchases,
    cash_flows,
    returns,
)
from statloom.plans.housing.panel import read_panel
from statloom.sources.outputs import Outputs, Tables
from statloom.workspace import cached_in_batches, run_concurrently

# Each cached row holds a region's full monthly history and takes a few kilobytes.
REGIONS_PER_BATCH = 100


def _read_saved_panel(spark: SparkSession, panel_dir: str) -> DataFrame:
    return read_panel(spark, Outputs(spark, panel_dir).path("panel"))


def load_metric_files(
    spark: SparkSession, csv_dir: str, out_dir: str, encoding: str = "utf-8"
) -> Tables:
    """Unpivot a directory of wide CSV files, one set per metric, into a single long-format table."""
    long_df = metrics.unpivot_metrics(
        metrics.read_metric_files(spark, csv_dir, encoding)
    )
    return Outputs(spark, out_dir).publish_all({"metrics": long_df})


def refresh_metrics(spark: SparkSession, data_dir: str, out_dir: str) -> Tables:
    """Upsert all delivered records into the stored metrics table. Rerun to resume or to load new records."""
    table = refresh.get_metric_table(spark, f"{out_dir}/stored_metrics")
    refresh.merge_deliveries(inputs.read_region_metrics(spark, data_dir), table)
    return {"stored_metrics": table.read()}


def save_panel(
    spark: SparkSession, data_dir: str, out_dir: str, tax_sheet_dir: str | None = None
) -> Tables:
    """Build the region-by-month panel and write it and the pre-cleaning null counts as CSV with headers."""
    outputs = Outputs(spark, out_dir)
    wide_df = inputs.read_region_metrics(spark, data_dir)
    # Cache before exploding: re-exploding for each use is much cheaper than caching region labels for every month.
    with cached_in_batches(
        metrics.collect_region_metrics(wide_df), REGIONS_PER_BATCH
    ) as regions_df:
        aligned_df = metrics.align_metrics(wide_df, regions=regions_df)
        saved_tables = run_concurrently(
            spark,
            lambda: outputs.publish_csv("null_counts", null_counts(aligned_df)),
            lambda: outputs.publish_csv(
                "panel", inputs.panel(spark, data_dir, tax_sheet_dir, aligned_df)
            ),
        )
    return dict(zip(("null_counts", "panel"), saved_tables))


def model_cash_flows(
    spark: SparkSession, panel_dir: str, out_dir: str, **assumptions
) -> Tables:
    """Model monthly cash flows and sale proceeds from a saved panel. Extra options are passed to `Assumptions`."""
    cash_flows_df = cash_flows(
        _read_saved_panel(spark, panel_dir), Assumptions(**assumptions)
    )
    return Outputs(spark, out_dir).publish_all({"cash_flows": cash_flows_df})


def model_returns(
    spark: SparkSession, panel_dir: str, out_dir: str, **assumptions
) -> Tables:
    """Compute each region's running rate of return from a saved panel. Extra options are passed to `Assumptions`."""
    model_assumptions = Assumptions(**assumptions)
    cash_flows_df = cash_flows(_read_saved_panel(spark, panel_dir), model_assumptions)
    return Outputs(spark, out_dir).publish_all(
        {"returns": returns(cash_flows_df, model_assumptions)}
    )


def backtest_panel(
    spark: SparkSession,
    panel_dir: str,
    out_dir: str,
    holding_months: int = 36,
    **assumptions,
) -> Tables:
    """Rank a saved panel's regions by return for each purchase month. Extra options are passed to `Assumptions`."""
    ranked_df = backtest_purchases(
        _read_saved_panel(spark, panel_dir), holding_months, Assumptions(**assumptions)
    )
    return Outputs(spark, out_dir).publish_all({"backtest": ranked_df})


def screen_panel(
    spark: SparkSession,
    panel: DataFrame | str,
    out_dir: str,
    states: Sequence[str] = screening.STATES,
    min_mean_cash_flow: float = screening.MIN_MEAN_CASH_FLOW,
    max_home_value: float = screening.MAX_HOME_VALUE,
    **assumptions,
) -> Tables:
    """Screen a panel (DataFrame or directory) by cash flow and home value, and write matches as CSV with a header."""
    cash_flows_df = cash_flows(
        _read_saved_panel(spark, panel) if isinstance(panel, str) else panel,
        Assumptions(**assumptions),
    )
    screened_df = screening.screen_regions(
        cash_flows_df, states, min_mean_cash_flow, max_home_value
    )
    return {"screen": Outputs(spark, out_dir).publish_csv("screen", screened_df)}


def compare_screened_states(
    spark: SparkSession, panel_dir: str, out_dir: str, alpha: float = 0.01, **filters
) -> Tables:
    """Run pairwise z-tests on a saved panel's screened states. Extra options are passed to `screen_regions`."""
    screened_df = screening.screen_regions(
        cash_flows(_read_saved_panel(spark, panel_dir)), **filters
    )
    return Outputs(spark, out_dir).publish_all(
        screening.compare_states(screened_df, alpha=alpha)
    )


def explore_markets(spark: SparkSession, panel_dir: str, out_dir: str) -> Tables:
    """Report price-to-rent bands and latest-month coverage for a saved panel."""
    panel_df = _read_saved_panel(spark, panel_dir)
    reports = {
        **markets.ratio_bands(panel_df),
        "coverage": markets.latest_coverage(panel_df),
    }
    return Outputs(spark, out_dir).publish_all(reports)


def segment_markets(
    spark: SparkSession,
    panel_dir: str,
    out_dir: str,
    k: int = 3,
    purchase_date: date | str = markets.LATEST_PURCHASE,
    max_home_value: float = markets.MAX_SEGMENT_HOME_VALUE,
    home_state: str = "MN",
) -> Tables:
    """Cluster a saved panel's affordable regions and report centroids, composition by state and top-earning regions."""
    regions_df = markets.affordable_regions(
        _read_saved_panel(spark, panel_dir), purchase_date, max_home_value
    )
    return Outputs(spark, out_dir).publish_all(
        markets.segment_markets(regions_df, k, home_state)
    )
