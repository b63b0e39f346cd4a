"""Load the housing input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.plans.housing.metrics import align_metrics, fill_region_months
from statloom.plans.housing.panel import build_panel, read_tax_sheets
from statloom.sources.tables import read_table, read_tables


def read_region_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_metrics")


def load_region_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_region_months(align_metrics(read_region_metrics(spark, data_dir)))


def panel(
    spark: SparkSession,
    data_dir: str,
    tax_sheet_dir: str | None = None,
    aligned_df: DataFrame | None = None,
) -> DataFrame:
    """Build the panel from the input tables, optionally using per-state tax CSVs or pre-aligned metrics."""
    rates_df, insurance_df = read_tables(
        spark, data_dir, "mortgage_rates", "state_insurance"
    )
    taxes_df = (
        read_tax_sheets(spark, tax_sheet_dir)
        if tax_sheet_dir
        else read_table(spark, data_dir, "county_taxes")
    )
    region_months_df = (
        load_region_months(spark, data_dir)
        if aligned_df is None
        else fill_region_months(aligned_df)
    )
    return build_panel(region_months_df, rates_df, taxes_df, insurance_df)
