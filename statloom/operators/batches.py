"""NumPy helpers for Arrow batches, for matrix operations that are a poor fit for column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_IN = 64


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float, copy=False)
        .reshape(len(vectors), -1)
    )


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an array column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_bytes(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix of single-byte elements to a binary column."""
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, data]
    ).cast(pa.binary())


def as_byte_matrix(values: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length binary values to a uint8 matrix."""
    packed = values.cast(pa.binary(width := len(values[0].as_py())))
    return np.frombuffer(
        packed.buffers()[1], np.uint8, len(packed) * width, packed.offset * width
    ).reshape(-1, width)


def as_single_row_batch(**values: object) -> pa.RecordBatch:
    """Build a single-row batch, storing each NumPy or Arrow array as one value of an array column."""

    def to_column(value: object) -> pa.Array:
        if isinstance(value, (np.ndarray, pa.Array)):
            return pa.ListArray.from_arrays([0, len(value)], value)
        return pa.array([value])

    return pa.record_batch({name: to_column(value) for name, value in values.items()})


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Iterate over batches row by row. Intended for tables that store a whole block of data in each row."""
    return (row for batch in batches for row in batch.to_struct_array())


def pack_integers(*arrays: np.ndarray) -> bytes:
    """Serialize non-negative integer arrays to compressed bytes, downcasting each to the smallest type that fits."""
    downcast = (
        array.astype(np.min_scalar_type(int(array.max(initial=0))), copy=False)
        for array in arrays
    )
    batch = as_single_row_batch(
        **{str(i): array.ravel() for i, array in enumerate(downcast)}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def unpack_integers(packed: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the output of `pack_integers` into flat int64 arrays."""
    reader = pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return [
        column.values.to_numpy().astype(np.int64)
        for column in reader.read_next_batch().columns
    ]


def map_vectors(
    vector: Column | str,
    function: Callable[[np.ndarray], np.ndarray],
    element_type: str = "double",
) -> Column:
    """Apply a matrix-to-matrix function to each batch of a vector column. It must preserve the row count."""

    @F.arrow_udf(f"array<{element_type}>")
    def mapped(vectors: pa.Array) -> pa.Array:
        return as_vectors(function(as_matrix(vectors)))

    # Mark the UDF as nondeterministic so the optimiser does not copy it into filters and evaluate it twice.
    return mapped.asNondeterministic()(vector)


def sum_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    add: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray | None:
    """Return the flattened sum of a fixed-size statistic over all batches of `df`, or None if `df` is empty.

    Each task sums its own batches and a tree aggregation merges the partial sums, so at most `FAN_IN` arrays are
    collected. Partial sums are always added in partition order, which makes the result bitwise reproducible.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_stats = (statistic(batch).ravel() for batch in batches if batch.num_rows)
        if (first := next(batch_stats, None)) is not None:
            yield pa.record_batch(
                {"sums": as_vectors(reduce(add, batch_stats, first)[None, :])}
            )

    def sum_in_order(partial_sums: pa.Table) -> np.ndarray:
        return reduce(add, as_matrix(partial_sums.sort_by("part")["sums"]).copy())

    def merge_partial_sums(key: tuple, partial_sums: pa.Table) -> pa.Table:
        return pa.table(
            {
                "sums": as_vectors(sum_in_order(partial_sums)[None, :]),
                "part": [key[0].as_py()],
            }
        )

    sums = df.mapInArrow(sum_partition, "sums array<double>").withColumn(
        "part", F.spark_partition_id().cast("bigint")
    )
    n_partials = df.rdd.getNumPartitions()
    while n_partials > FAN_IN:
        branches = sums.groupBy(F.expr(f"part div {FAN_IN}").alias("branch"))
        sums = branches.applyInArrow(merge_partial_sums, sums.schema)
        n_partials = -(-n_partials // FAN_IN)
    partial_sums = sums.toArrow()
    return sum_in_order(partial_sums) if partial_sums.num_rows else None
