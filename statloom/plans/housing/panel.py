"""Build the region-by-month panel: housing metrics enriched with mortgage rates, property taxes and insurance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.functions.columns import all_present, replace_all
from statloom.functions.dates import business_month_end
from statloom.operators.joins import prepare_lookup
from statloom.operators.ordered import fill_gaps
from statloom.operators.ranking import deduplicate_by_key
from statloom.operators.series import Series
from statloom.sources.delimited import read_csv, read_sheets
from statloom.sources.schemas import SCHEMAS
from statloom.workspace import run_concurrently

PANEL_SCHEMA = """
    region_id bigint, month_end date, region_name string, city string, state_code string, county_name string,
    months int, home_value double, rent double, price_to_rent double, value_per_sqft double, rent_per_sqft double,
    mort_rate double, tax_rate double, size_adj double, time_adj double, insurance double,
    value_diff double, rent_diff double, value_pct double, rent_pct double, price_to_monthly_rent double
"""

# A tax sheet starts with two lines of preamble and a header.
TAX_SHEET_HEADER_LINES = 3
TAX_NUMERIC_COLUMNS = (
    "avg_home_val",
    "avg_re_tax",
    "county_avg",
    "hi_lo_ratio",
    "lowest_tract",
    "highest_tract",
)

MAX_BROADCAST_STATES = 2000

# Map county name spellings in the tax sheets to those used in the housing files.
COUNTY_NAME_REPLACEMENTS = {
    "St.": "Saint",
    "city": "City",
    "Anchorage Municipality": "Anchorage Borough",
}


def compute_daily_rates(rates_df: DataFrame) -> DataFrame:
    """Compute the mean daily mortgage rate as a fraction, forward-filling missing readings in file order."""
    filled_df = fill_gaps(rates_df, "rate_pct", ["row_id"], "filled_pct", backward=True)
    return (
        filled_df.filter(all_present("rate_date"))
        .groupBy("rate_date")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("rate_pct").isNull()).alias("filled_readings"),
            (F.avg("filled_pct") / 100).alias("mort_rate"),
        )
    )


def _get_month_end_rates(rates_df: DataFrame) -> DataFrame:
    month_end_df = compute_daily_rates(rates_df).filter(
        F.col("rate_date") == business_month_end("rate_date")
    )
    return month_end_df.selectExpr(
        "trunc(rate_date, 'MM') as month_start", "rate_date as month_end", "mort_rate"
    )


def read_tax_sheets(
    spark: SparkSession, csv_dir: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read per-state CSV exports, named like `MN.csv`, into the schema expected by `compute_county_tax_rates`."""
    columns = StructType.fromDDL(SCHEMAS["county_taxes"]).names
    data_cols = [name for name in columns if name not in ("row_id", "sheet", "line_no")]
    return read_sheets(spark, csv_dir, data_cols, encoding).withColumn(
        "row_id", F.col("line_no")
    )


def _parse_number(cell: str) -> Column:
    """Cast unsigned integer or decimal strings to double, returning null for anything else."""
    return F.when(
        F.col(cell).rlike(r"\A *[0-9]+(\.[0-9]+)? *\z"), F.col(cell).try_cast("double")
    ).alias(cell)


def _filter_county_rows(taxes_df: DataFrame) -> DataFrame:
    return taxes_df.filter(
        (F.col("line_no") > TAX_SHEET_HEADER_LINES) & all_present("county_name")
    )


def parse_county_taxes(taxes_df: DataFrame) -> DataFrame:
    """Parse tax sheets into typed county rows with a state code, dropping preambles, blank rows and footnotes."""
    county_name = F.substring_index("county_name", ",", 1).alias("county_name")
    state = F.col("sheet").alias("state_code")
    return _filter_county_rows(taxes_df).select(
        state, "county_fip", county_name, *map(_parse_number, TAX_NUMERIC_COLUMNS)
    )


def compute_county_tax_rates(taxes_df: DataFrame) -> DataFrame:
    """Compute annual property tax as a fraction of value, using the first numeric rate for each state and county."""
    tax_rates_df = (
        _filter_county_rows(taxes_df)
        .filter(_parse_number("county_avg").isNotNull())
        .select(
            F.col("sheet").alias("state_code"),
            replace_all(
                F.substring_index("county_name", ",", 1), COUNTY_NAME_REPLACEMENTS
            ).alias("county_name"),
            "county_fip",
            (_parse_number("county_avg") / 1000).alias("tax_rate"),
            "row_id",
        )
    )
    return deduplicate_by_key(
        tax_rates_df, ["state_code", "county_name"], ["row_id"]
    ).drop("row_id")


def _with_state_mean_home_value(df: DataFrame, state_count: int) -> DataFrame:
    """Add the mean home value per state and month. Uses a join instead of a window because states may be skewed."""
    join_keys = ["state_code", "month_start"]
    means_df = df.groupBy(*join_keys).agg(F.avg("home_value").alias("state_value"))
    # The source schema bounds the month count, so with few states this is safe to broadcast for any number of regions.
    return df.join(
        F.broadcast(means_df) if state_count <= MAX_BROADCAST_STATES else means_df,
        join_keys,
    )


def build_panel(
    region_months_df: DataFrame,
    rates_df: DataFrame,
    taxes_df: DataFrame,
    insurance_df: DataFrame,
) -> DataFrame:
    """Join the filled region-months to month-end rates, county taxes and insurance, dropping unmatched rows.

    Each state's insurance quote is for its current average home. It is scaled by the region's home value relative to
    the state mean for that month (`size_adj`) and to the region's own latest value (`time_adj`).
    """
    costs_df, month_end_rates_df, state_count = run_concurrently(
        region_months_df.sparkSession,
        lambda: prepare_lookup(
            compute_county_tax_rates(taxes_df)
            .drop("county_fip")
            .join(insurance_df, "state_code")
        ),
        lambda: prepare_lookup(_get_month_end_rates(rates_df)),
        insurance_df.count,
    )
    # A missing rate drops the entire month, so joining rates afterwards does not affect the remaining months' means.
    with_costs_df = _with_state_mean_home_value(
        region_months_df.join(costs_df, ["state_code", "county_name"]), state_count
    )
    joined_df = with_costs_df.join(month_end_rates_df, "month_start")
    region_series = Series(["region_id"], "month_start")
    size_adj = F.try_divide("home_value", "state_value")
    time_adj = F.try_divide("home_value", region_series.last("home_value"))
    enriched_df = joined_df.withColumns(
        {
            "size_adj": size_adj,
            "time_adj": time_adj,
            "insurance": -F.col("monthly_insurance") * size_adj * time_adj,
            "value_diff": region_series.diff("home_value"),
            "rent_diff": region_series.diff("rent"),
            "value_pct": region_series.pct_change("home_value"),
            "rent_pct": region_series.pct_change("rent"),
            "price_to_monthly_rent": F.try_divide("home_value", "rent"),
        }
    )
    return enriched_df.select(*StructType.fromDDL(PANEL_SCHEMA).names)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel saved as CSV with a header."""
    return read_csv(spark, path, PANEL_SCHEMA)
