"""Read and write folders of Stata `.dta` files on the executors, one file at a time."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.sources.folders import Folder, resolve_task_filesystem

_ROWS_PER_CHUNK = 100_000


def read_stata(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """Read the columns in `schema` from every `.dta` file in the folder. Stata missing values become null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = spark_schema.names

    def parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                options = {
                    "columns": columns,
                    "convert_categoricals": False,
                    "chunksize": _ROWS_PER_CHUNK,
                }
                with pd.read_stata(io.BytesIO(content), **options) as chunks:
                    yield from chunks

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.dta").load(folder)
    )
    return files.select("content").mapInPandas(parse_files, spark_schema)


def write_stata(
    df: DataFrame,
    folder: str,
    key: str,
    min_files: int = 1,
    rows_per_file: int = 1_000_000,
) -> int:
    """Hash-partition `df` by a unique key into files of bounded size in a new folder, and return the row count.

    File names and contents depend only on the rows, so task retries are idempotent.
    """
    target = Folder(df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    n_files = max(min_files, math.ceil(df.count() / rows_per_file))
    target_uri = target.uri

    def write_file(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        buffer = io.BytesIO()
        pdf.drop(columns="_file").sort_values(key).to_stata(
            buffer, write_index=False, version=118
        )
        fs, root = resolve_task_filesystem(target_uri)
        fs.create_dir(root)
        staging_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(staging_path) as stream:
            stream.write(buffer.getbuffer())
        fs.move(staging_path, f"{root}/part-{group_key[0]:05d}.dta")
        return pd.DataFrame({"rows": [len(pdf)]})

    bucketed_df = df.withColumn("_file", F.pmod(F.xxhash64(key), F.lit(n_files)))
    rows_written = (
        bucketed_df.groupBy("_file")
        .applyInPandas(write_file, "rows bigint")
        .agg(F.sum("rows"))
        .first()[0]
    )
    target.create("_SUCCESS", b"")
    return rows_written or 0
