"""Screen regions by cash flow and home value, and test the results for significant differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators import moments
from statloom.operators.inference import (
    pairwise_z,
    rejection_summary,
    significant_pairs,
)
from statloom.workspace import materialize

# Default states to screen.
STATES = ("CA", "CO", "DC", "FL", "GA", "MN", "MS", "TN")
MIN_MEAN_CASH_FLOW = 100.0
MAX_HOME_VALUE = 300_000.0


def screen_regions(
    cash_flows_df: DataFrame,
    states: Sequence[str] = STATES,
    min_mean_cash_flow: float = MIN_MEAN_CASH_FLOW,
    max_home_value: float = MAX_HOME_VALUE,
) -> DataFrame:
    """Return cash flow statistics for regions that meet the mean cash flow and latest home value thresholds."""
    states = [states] if isinstance(states, str) else states
    stats_df = (
        cash_flows_df.filter(F.col("state_code").isin(*states))
        .groupBy("region_id", "region_name", "state_code")
        .agg(
            F.count("net_cf").alias("n"),
            moments.mean("net_cf").alias("mean_net_cf"),
            moments.deviation("net_cf").alias("sd_net_cf"),
            F.max_by("home_value", "month_end").alias("last_home_value"),
        )
    )
    return stats_df.filter(
        (F.col("mean_net_cf") >= min_mean_cash_flow)
        & (F.col("last_home_value") <= max_home_value)
    )


def _pool_moments_by(
    screened_df: DataFrame, group_col: str, group_alias: str
) -> DataFrame:
    moments_df = screened_df.select(group_col, "n", "mean_net_cf", "sd_net_cf").toDF(
        group_alias, "n", "mean", "sd"
    )
    return moments.pool_moments(materialize(moments_df), [group_alias])


def compare_region_names(screened_df: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Return region name pairs with significantly different mean cash flows. Regions that share a name are pooled."""
    pairs_df = significant_pairs(
        _pool_moments_by(screened_df, "region_name", "name"), "name", alpha
    )
    return pairs_df.select(
        "name_a",
        "name_b",
        "mean_diff",
        "std_error",
        "z",
        "p_value",
        "significant_share",
    )


def compare_states(
    screened_df: DataFrame, month_count: int = 92, alpha: float = 0.01
) -> dict[str, DataFrame]:
    """Run pairwise z-tests between states and return the `tests`, per-state `moments` and a significance `summary`.

    Regions within a state are correlated, so the sample size is the number of months rather than region-months.
    """
    state_moments_df = _pool_moments_by(screened_df, "state_code", "state")
    tests_df = pairwise_z(state_moments_df, "state", alpha, fixed_n=month_count).select(
        "state_a",
        "state_b",
        "mean_a",
        "mean_b",
        "std_error",
        F.abs("z").alias("z"),
        "p_value",
        "rejected",
    )
    return {
        "tests": tests_df,
        "moments": state_moments_df,
        "summary": rejection_summary(tests_df),
    }
