"""Repeated multiplication of a weighted adjacency matrix by a few vectors, with one shuffle per product.

Points are partitioned into tiles by point number, and each tile's outgoing edges are packed into a few long arrays. A
task holds one tile of the vectors, streams its edges, and sums the contributions to each neighbour. These partial sums
("terms") are aggregated only in the destination tile, at the start of the next product. Edges within a tile combine
into one term per point. A high-degree point only adds more arrays, so task memory does not grow with degree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.operators.batches import as_single_row_batch, as_vectors, iter_rows
from statloom.operators.tiles import Batches, cogroup_tiles
from statloom.workspace import as_table

TILE_POINTS = 4096
_EDGES_SCHEMA = "tile bigint, neighbours array<bigint>, starts array<bigint>, places array<int>, factors array<double>"
_TERMS_SCHEMA = "tile bigint, numbers array<bigint>, values array<double>"
_VECTORS_SCHEMA = "number bigint, vector array<double>"

Tile = tuple[np.ndarray, np.ndarray]
"""A tile's point numbers and a matrix of their vectors, one row per point."""


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _pack_edges(batches: Batches) -> Batches:
    """Pack each run of a tile's edges into one row. The input must be sorted by tile and neighbour."""
    for batch in batches:
        tiles, positions, neighbours, factors = (
            column.to_numpy() for column in batch.columns
        )
        for start, end in pairwise([*_run_starts(tiles), len(tiles)]):
            offsets = _run_starts(neighbours[start:end])
            edges = {
                "starts": offsets,
                "places": positions[start:end],
                "factors": factors[start:end],
            }
            yield as_single_row_batch(
                tile=int(tiles[start]), neighbours=neighbours[start + offsets], **edges
            )


def _to_term_batch(
    tile_points: int, numbers: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    """Build one row per tile with its point numbers and flattened vectors. `numbers` must be sorted ascending."""
    starts = _run_starts(tiles := numbers // tile_points)
    offsets = np.append(starts, len(numbers)).astype(np.int32)
    return pa.record_batch(
        {
            "tile": tiles[starts],
            "numbers": pa.ListArray.from_arrays(offsets, numbers),
            "values": pa.ListArray.from_arrays(
                offsets * vectors.shape[1], vectors.ravel()
            ),
        }
    )


def _sum_terms(n_points: int, tile_points: int, terms: Batches) -> Tile:
    sums = 0
    for batch in terms:
        numbers, values = (
            batch[name].flatten().to_numpy() for name in ("numbers", "values")
        )
        tile_start = batch["tile"][0].as_py() * tile_points
        width = len(values) // len(numbers)
        flat_indices = (numbers - tile_start)[:, None] * width + np.arange(width)
        sums += np.bincount(flat_indices.ravel(), values, tile_points * width)
    numbers_in_tile = np.arange(tile_start, min(tile_start + tile_points, n_points))
    return numbers_in_tile, sums.reshape(tile_points, -1)[: len(numbers_in_tile)]


def _compute_product_terms(
    tile_points: int, shift: float, keep: bool, tile: Tile, edges: Batches
) -> Batches:
    """Yield a tile's partial sums for one product. If `keep`, append each point's input vector to its local sum."""
    numbers, vectors = tile
    local_sums = -shift * vectors
    for run in iter_rows(edges):
        neighbours, offsets, positions, factors = (
            run[name].values.to_numpy()
            for name in ("neighbours", "starts", "places", "factors")
        )
        sums = np.add.reduceat(vectors[positions] * factors[:, None], offsets)
        is_remote = (neighbours < numbers[0]) | (neighbours > numbers[-1])
        local_sums[neighbours[~is_remote] - numbers[0]] += sums[~is_remote]
        if is_remote.any():
            yield _to_term_batch(
                tile_points,
                neighbours[is_remote],
                np.pad(sums[is_remote], [(0, 0), (0, keep * sums.shape[1])]),
            )
    yield _to_term_batch(
        tile_points, numbers, np.hstack([local_sums, vectors]) if keep else local_sums
    )


def _tile_to_batches(tile: Tile, _: Batches) -> Batches:
    yield pa.record_batch({"number": tile[0], "vector": as_vectors(tile[1])})


@dataclass(frozen=True)
class TiledGraph:
    """A graph over points numbered from 0, with its `edges` stored by tile."""

    edges: DataFrame
    n_points: int
    tile_points: int

    @classmethod
    def of(
        cls, edges: DataFrame, n_points: int, tile_points: int = TILE_POINTS
    ) -> TiledGraph:
        """Pack and store `edges` (number, neighbour, factor). Every point must have at least one outgoing edge."""
        tile_exprs = (
            f"number div {tile_points} as tile",
            f"int(number % {tile_points}) as place",
        )
        # Rebalance so that a tile skewed by a high-degree point is split across several tasks.
        tiled = edges.selectExpr(*tile_exprs, "neighbour", "factor").hint(
            "rebalance", "tile"
        )
        packed = tiled.sortWithinPartitions("tile", "neighbour", "place").mapInArrow(
            _pack_edges, _EDGES_SCHEMA
        )
        return cls(as_table(packed), n_points, tile_points)

    def multiplied(self, vectors: DataFrame, shifts: Sequence[float]) -> DataFrame:
        """Multiply `vectors` (number, vector), one row per point, by (A - shift * I) for each shift in turn.

        A is the adjacency matrix. Output vectors are twice as long: A times the result, followed by the result itself.
        """
        tile_points = self.tile_points
        n_tiles = math.ceil(self.n_points / self.tile_points)
        sum_terms = partial(_sum_terms, self.n_points, tile_points)
        terms = vectors.selectExpr(
            f"number div {tile_points} as tile",
            "array(number) as numbers",
            "vector as values",
        )
        for step, shift in enumerate([*shifts, 0.0]):
            compute_terms = partial(
                _compute_product_terms, tile_points, shift, step == len(shifts)
            )
            terms = cogroup_tiles(
                terms, self.edges, n_tiles, compute_terms, _TERMS_SCHEMA, sum_terms
            )
        return cogroup_tiles(
            terms,
            vectors.sparkSession.range(n_tiles).toDF("tile"),
            n_tiles,
            _tile_to_batches,
            _VECTORS_SCHEMA,
            sum_terms,
        )
