"""Readers for rider records stored as Parquet or exported as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import flag
from statloom.sources.json_documents import read_json_records
from statloom.sources.schemas import SCHEMAS
from statloom.sources.tables import check_format, read_table

_LAYOUTS = {"json": "array", "jsonl": "lines"}


def riders(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Read `riders.parquet`, `riders.json` (one array of records per file) or `riders.jsonl`."""
    check_format(file_format, *_LAYOUTS)
    if file_format in _LAYOUTS:
        return read_json_records(
            spark,
            f"{data_dir}/riders.{file_format}",
            SCHEMAS["riders"],
            _LAYOUTS[file_format],
        )
    return read_table(spark, data_dir, "riders")


def read_rider_records(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Read riders, replacing the nullable boolean `premium_user` with a 0/1 `premium` column."""
    return (
        riders(spark, data_dir, file_format)
        .withColumn("premium", flag(F.col("premium_user")))
        .drop("premium_user")
    )
