"""Helpers for checkpointing and caching intermediate results, and for moving small datasets to and from the driver."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from statloom.functions.columns import quoted

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ROW = 32
_CHECKPOINT_LOCK = threading.Lock()
_BATCH_SETTING = "spark.sql.inMemoryColumnarStorage.batchSize"
_BATCH_LOCK = threading.Lock()


def _get_default_checkpoint_dir(spark: SparkSession) -> str:
    folder = (
        os.environ.get("STATLOOM_CHECKPOINT_DIR")
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    )
    if spark.sparkContext.master.split("[")[0] != "local" and urlsplit(
        folder
    ).scheme in ("", "file"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Without that setting, the folder is the one in STATLOOM_CHECKPOINT_DIR, or else lies in the session's warehouse.
    A cluster accepts neither if it is on a machine's own disk.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _CHECKPOINT_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or urlsplit(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            sc.setCheckpointDir(_get_default_checkpoint_dir(spark))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. The checkpoint survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Like `materialize`, but also clean up the shuffle files of `df` without waiting for garbage collection."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, for iterative algorithms that join their state with data derived from it.

    A checkpoint retains Spark's size estimate, which such a self-join squares on every iteration until the number
    is large enough to stall the planner. A Parquet scan reports its actual size.
    """
    df.write.parquet(path := new_scratch_path(df.sparkSession, "table"))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _byte_size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates how many bytes a value occupies in a row."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({value}, 24L, (room, item) -> room + {_byte_size_sql('item', kind.elementType)}), 8L)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _byte_size_sql(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in kind
                ),
            ]
        )
    return "8L"


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a materialized table and return whether its estimated size is within `MAX_BROADCAST_BYTES`."""
    row_size_sql = " + ".join(
        [
            f"{_BYTES_PER_ROW}L",
            *(_byte_size_sql(quoted(f.name), f.dataType) for f in table.schema),
        ]
    )
    return (
        table.selectExpr(f"sum({row_size_sql})").first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within the context, for example during an iterative fit. Lost blocks are recomputed from lineage."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def cached_in_batches(df: DataFrame, rows_per_batch: int) -> Iterator[DataFrame]:
    """Like `cached`, with a custom batch size for wide rows. A task loads a whole batch, 10,000 rows by default."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        with _BATCH_LOCK:
            original_batch_size = conf.get(_BATCH_SETTING)
            conf.set(_BATCH_SETTING, rows_per_batch)
            try:
                stack.enter_context(cached(df))
            finally:
                conf.set(_BATCH_SETTING, original_batch_size)
        yield df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for stages whose cost is not proportional to their input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan to one partition per core. Skip the shuffle if it has more partitions than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *keys) if df.rdd.getNumPartitions() <= n_cores else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising ValueError rather than truncating if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return rows


def map_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Apply `work` to each item in a thread pool, so short, independent Spark jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run a job's independent steps with `map_concurrently`, and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
