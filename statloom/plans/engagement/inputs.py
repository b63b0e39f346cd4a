"""Readers for logins and user accounts, stored as Parquet tables or raw export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.functions.columns import quoted
from statloom.sources.delimited import read_csv
from statloom.sources.json_documents import read_json_columns
from statloom.sources.schemas import SCHEMAS
from statloom.sources.tables import check_format, read_table


def logins(
    spark: SparkSession,
    data_dir: str,
    file_format: str = "parquet",
    time_field: str = "time_stamp",
) -> DataFrame:
    """Read `logins.parquet`, `logins.csv` (with a header row) or `logins.json` (objects of parallel arrays)."""
    check_format(file_format, "csv", "json")
    if file_format == "csv":
        return read_csv(
            spark, f"{data_dir}/logins.csv", SCHEMAS["logins"], multiLine=False
        )
    if file_format == "json":
        schema = f"user_id bigint, {quoted(time_field)} timestamp_ntz"
        return read_json_columns(spark, f"{data_dir}/logins.json", schema).toDF(
            "user_id", "time_stamp"
        )
    return read_table(spark, data_dir, "logins")


def users(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Read `app_users.parquet` or `app_users.csv` (Latin-1, with a header row)."""
    check_format(file_format, "csv")
    if file_format == "csv":
        return read_csv(
            spark, f"{data_dir}/app_users.csv", SCHEMAS["app_users"], "latin-1"
        )
    return read_table(spark, data_dir, "app_users")
