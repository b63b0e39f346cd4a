"""Streaming cogroup of two DataFrames by tile ID."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.operators.reshape import union_all
from statloom.workspace import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_SIDES = ("host", "guest")


def as_one_batch(batches: Batches) -> pa.RecordBatch:
    return pa.concat_batches(list(batches))


def _split_sorted_batches(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches at every (tile, side) boundary."""
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        sides = batch["side"].to_numpy()
        boundaries = 1 + np.flatnonzero(
            (tiles[1:] != tiles[:-1]) | (sides[1:] != sides[:-1])
        )
        for start, stop in pairwise(
            [0, *boundaries.tolist(), len(tiles)] if len(tiles) else []
        ):
            rows = batch[_SIDES[sides[start]]][start:stop]
            yield (tiles[start], sides[start]), pa.RecordBatch.from_struct_array(rows)


def cogroup_tiles(
    build_df: DataFrame,
    stream_df: DataFrame,
    n_tiles: int,
    process_tile: Callable[[Any, Batches], Batches],
    schema: str | StructType,
    build_state: Callable[[Batches], Any] = as_one_batch,
    build_order: Sequence[str] = (),
    stream_order: Sequence[str] = (),
) -> DataFrame:
    """Apply `process_tile` to each tile present in both inputs, whose `tile` column holds IDs below `n_tiles`.

    Unlike a regular cogroup, a task holds only the result of `build_state` for the tile's build side ("host"). The
    streamed side ("guest") is read in batches, so it can be of any size. Tiles are assigned to partitions round-robin,
    which balances them even when there are only a few.
    """
    spark = build_df.sparkSession
    sides = [
        df.select(
            F.col("tile").cast("bigint"),
            F.lit(side).alias("side"),
            F.struct("*").alias(_SIDES[side]),
        )
        for side, df in enumerate((build_df, stream_df))
    ]
    n_partitions = max(
        1,
        min(
            n_tiles,
            max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        ),
    )
    partitioned_df = union_all(sides).repartitionById(
        n_partitions, (F.col("tile") % n_partitions).cast("int")
    )

    def process_partition(batches: Batches) -> Batches:
        current_tile = state = None
        for (tile, is_stream_side), group in groupby(
            _split_sorted_batches(batches), itemgetter(0)
        ):
            if not is_stream_side:
                current_tile = tile
                state = build_state(map(itemgetter(1), group))
            elif tile == current_tile:
                yield from process_tile(state, map(itemgetter(1), group))

    sort_cols = [
        *(f"host.{name}" for name in build_order),
        *(f"guest.{name}" for name in stream_order),
    ]
    return partitioned_df.sortWithinPartitions("tile", "side", *sort_cols).mapInArrow(
        process_partition, schema
    )
