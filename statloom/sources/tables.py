"""Read tables from a data folder, where each table is a Parquet file or folder named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.sources.schemas import SCHEMAS


def read_table(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read a table with its declared schema, if any. Set `as_stored` to infer the schema from the files instead."""
    reader = (
        spark.read
        if as_stored or name not in SCHEMAS
        else spark.read.schema(SCHEMAS[name])
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a data folder, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def check_format(file_format: str, *extra_formats: str) -> None:
    """Raise ValueError unless `file_format` is Parquet or one of `extra_formats`."""
    if file_format not in ("parquet", *extra_formats):
        raise ValueError(
            f"Cannot read {file_format!r}; choose from {', '.join(('parquet', *extra_formats))}."
        )


def register_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register the named tables as temporary views for `spark.table` and `spark.sql`."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
