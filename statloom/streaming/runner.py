"""File source and `foreachBatch` sink setup shared by all streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from statloom.sources.schemas import SCHEMAS


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = 1000,
    state_partitions: int | None = None,
) -> DataFrame:
    """Recursively read the Parquet files in `input_dir` as a stream, using the named table's schema.

    The stream runs in a separate session that copies the caller's config, except for the shuffle partition count. Each
    state partition writes a file per batch and cannot be coalesced, so the default is one per core. Size
    `state_partitions` for the expected state growth: the count is fixed across restarts from the same checkpoint.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(
        "spark.sql.shuffle.partitions",
        state_partitions or spark.sparkContext.defaultParallelism,
    )
    reader = session.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(SCHEMAS[table_name]).parquet(input_dir)


def start(
    updates: DataFrame,
    folder: str,
    sink: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that sends each micro-batch of new or changed rows to `sink`. A failure may replay a batch.

    With a `trigger_interval` such as "1 minute", the query runs until stopped. Otherwise it processes the available
    data and terminates.
    """
    writer = updates.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/progress"
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).foreachBatch(sink).start()
