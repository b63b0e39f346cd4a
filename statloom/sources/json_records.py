"""Parallel record readers for JSON Lines files and single-array JSON files of any size.

A task cannot tell from its byte range alone whether it starts inside a string, or at what nesting depth, so arrays are
read in two passes. The first computes each range's quote parity and its depth delta for both cases: starting inside
and outside a string. Cumulative sums of these values give the parser state at the start of each range. The second pass
extracts the records that begin in each range, reading ahead until the last one ends. A task holds at most one range
plus one record in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.sources.folders import resolve_task_filesystem
from statloom.workspace import get_shuffle_partitions

RANGE_BYTES = 2**24
_RANGES_PER_TASK, _READ_AHEAD = 16, 2**16
_QUOTE, _BACKSLASH, _COMMA, _BRACKET = b'"\\,['
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_IS_STRUCTURAL_BYTE = np.array([byte in b'[]{},"' for byte in range(256)])


class _StructuralTokens(NamedTuple):
    """Offsets, byte values and running quote parity of a buffer's brackets, braces, commas and unescaped quotes."""

    places: np.ndarray
    bytes: np.ndarray
    odd: np.ndarray

    @classmethod
    def of(cls, data: bytes) -> _StructuralTokens:
        values = np.frombuffer(data + b" ", np.uint8)
        is_token = _IS_STRUCTURAL_BYTE[values]
        backslashes = np.flatnonzero(values == _BACKSLASH)
        # In a run of backslashes, the first, third, fifth and so on each escape the next byte.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(backslashes, prepend=-2) > 1, backslashes, 0)
        )
        is_token[backslashes[(backslashes - run_starts) % 2 == 0] + 1] = False
        offsets = np.flatnonzero(is_token)
        return cls(
            offsets,
            values[offsets],
            np.logical_xor.accumulate(values[offsets] == _QUOTE),
        )

    def rises(self, in_string: bool) -> np.ndarray:
        return _DEPTH_DELTA[self.bytes] * (self.odd == in_string)

    def flips(self) -> bool:
        return bool(self.odd[-1:].any())


def _read(file: pa.NativeFile, start: int, stop: int) -> bytes:
    """Read a byte range, advancing each boundary until it does not follow a backslash to avoid splitting an escape."""

    def align_offset(offset: int) -> int:
        while 0 < offset < file.size() and file.read_at(1, offset - 1) == b"\\":
            offset += 1
        return min(offset, file.size())

    start = align_offset(start)
    stop = align_offset(stop)
    return file.read_at(stop - start, start)


def _open_ranges(
    ranges: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    for byte_range in (row for batch in ranges for row in batch.to_pylist()):
        fs, path = resolve_task_filesystem(byte_range["path"])
        with fs.open_input_file(path) as file:
            yield byte_range, file


def _scan_ranges(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range, file in _open_ranges(ranges):
        tokens = _StructuralTokens.of(
            _read(file, byte_range["start"], byte_range["stop"])
        )
        depth_deltas = {
            "rise": int(tokens.rises(False).sum()),
            "rise_in_string": int(tokens.rises(True).sum()),
        }
        yield pa.RecordBatch.from_pylist(
            [byte_range | {"flips": int(tokens.flips())} | depth_deltas]
        )


def _read_range_records(
    file: pa.NativeFile, path: str, start: int, stop: int, in_string: bool, depth: int
) -> list[bytes]:
    """Return the records whose leading delimiter (the array's opening bracket or a top-level comma) is in the range."""
    chunks, boundaries, size, n_in_range = [], [], 0, None
    while n_in_range is None or 0 < n_in_range == len(boundaries) and depth > 0:
        chunks.append(_read(file, start, stop))
        tokens = _StructuralTokens.of(chunks[-1])
        depth_deltas = tokens.rises(in_string)
        depths = depth + depth_deltas.cumsum(dtype=np.int64)
        is_open = (depths == 1) & (depth_deltas > 0)
        is_close = (depths == 0) & (depth_deltas < 0)
        is_separator = (
            (depths == 1) & (tokens.bytes == _COMMA) & (tokens.odd == in_string)
        )
        boundaries += (size + tokens.places[is_open | is_close | is_separator]).tolist()
        in_string = in_string != tokens.flips()
        depth = depth + int(depth_deltas.sum())
        size = size + len(chunks[-1])
        is_truncated = stop >= file.size() and (depth or in_string)
        if (
            is_truncated
            or (depths < 0).any()
            or (tokens.bytes[is_open] != _BRACKET).any()
        ):
            raise ValueError(f"{path} is not a complete JSON array.")
        start, stop, n_in_range = (
            stop,
            stop + _READ_AHEAD,
            len(boundaries) if n_in_range is None else n_in_range,
        )
    data = b"".join(chunks)
    return [
        record
        for left, right in pairwise(boundaries[: n_in_range + 1])
        if (record := data[left + 1 : right].strip())
    ]


def _extract_records(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range, file in _open_ranges(ranges):
        yield pa.record_batch(
            {"record": pa.array(_read_range_records(file, **byte_range), pa.binary())}
        )


def array_records(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read uncompressed UTF-8 files that each contain one JSON array, returning each element's text as `record`.

    Line breaks do not affect splitting. A truncated file or a top-level object fails the job.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    starts = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {range_bytes}L)) as start"
    )
    n_ranges = starts.count()
    n_partitions = max(
        1, min(n_ranges, get_shuffle_partitions(spark)), n_ranges // _RANGES_PER_TASK
    )
    ranges = starts.withColumn("stop", F.col("start") + range_bytes).repartition(
        n_partitions
    )
    schema = "path string, start bigint, stop bigint, flips bigint, rise bigint, rise_in_string bigint"
    preceding = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parity_sum, start_depth = (
        F.sum(delta).over(preceding)
        for delta in ("flips", F.expr("if(in_string, rise_in_string, rise)"))
    )
    range_stats = ranges.mapInArrow(_scan_ranges, schema).withColumn(
        "in_string", F.coalesce(parity_sum, F.lit(0)) % 2 == 1
    )
    range_states = range_stats.select(
        *ranges.columns, "in_string", F.coalesce(start_depth, F.lit(0)).alias("depth")
    )
    return (
        range_states.repartition(n_partitions)
        .mapInArrow(_extract_records, "record binary")
        .selectExpr("string(record) as record")
    )


def line_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files, returning each non-blank line as `record`."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(F.btrim("value", F.lit(" \t\r")).alias("record")).filter(
        "record != ''"
    )


def read_records(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read raw records with `array_records` for the "array" layout or `line_records` for the "lines" layout."""
    readers = {"array": array_records, "lines": line_records}
    if layout not in readers:
        raise ValueError(
            f"Cannot read the layout {layout!r}; choose from {', '.join(readers)}."
        )
    return readers[layout](spark, path)
