"""Readers for the JSON documents saved in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.plans.feeds import prices
from statloom.sources.json_documents import read_documents
from statloom.sources.tables import check_format, read_table
from statloom.workspace import repartition_small_scan


def _read_saved_files(
    spark: SparkSession, data_dir: str, predicate: Column
) -> DataFrame:
    """Read documents matching `predicate`, repartitioning for parallelism because parsing is the expensive step."""
    return repartition_small_scan(
        read_table(spark, data_dir, "json_files").filter(predicate), "file_id"
    )


def price_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.parse_responses(
        _read_saved_files(spark, data_dir, F.col("feed") == prices.FEED)
    )


def project_exports(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the non-price documents in `json_files.parquet`, or the `.json` files in `data_dir`."""
    check_format(file_format, "json")
    if file_format == "json":
        return read_documents(spark, data_dir)
    return _read_saved_files(spark, data_dir, F.col("feed") != prices.FEED)
