"""A ball tree index over points of any dimension, for exact nearest-neighbour search and exact range joins.

A pivot tree, fitted on a bounded sample, partitions the space into cells. Spark computes the bounding ball and bounding
box of the points under each node. By the triangle inequality these give a lower bound on the distance from a query to
any point inside, so a query is replicated only to cells that cannot be pruned. Large cells are split into blocks of
bounded size.

The sample affects only pruning efficiency, never the results. Clustered, sparse and low-dimensional data prunes well.
Uniformly distributed high-dimensional data cannot be pruned, and falls back to block-by-block comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.randomness import uniform
from statloom.operators.batches import as_matrix
from statloom.operators.clustering.points import Points, squared_distances
from statloom.operators.tiles import Batches, cogroup_tiles
from statloom.workspace import materialize

CELL_POINTS = 512
SAMPLE_PER_CELL = 16
# Limit on cells * dimensions. Keeps the sample within 32 MiB and the index within 17 MiB for any number of points.
MAX_CELL_COORDINATES = 2**18
QUERIES_PER_LANE = 2**16
# Limit on the number of coordinates in each batch of points that a range join replicates.
NUMBERS_PER_BATCH = 2**18
_LEAST_SAMPLE = 4096
_PAIRS_PER_CHUNK = 2**18
_PAIRS_PER_SCREEN = 2**21
_NUMBERS_PER_CHECK = 2**16
# Relative tolerance applied to the bounds, well above any floating-point rounding error.
_ROUNDING = 1e-12

Scale = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Maps the weights of two points to a multiplier for their squared distance. Must be non-decreasing in both weights."""
Pairs = Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]
"""Query batches, each with the query indices, indexed point indices and squared distances of the pairs in range."""


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return squared norms, summed in a fixed order so that a pair has the same distance in every task."""
    return np.square(vectors).sum(axis=1)


def _choose_split_direction(offsets: np.ndarray) -> np.ndarray:
    """Return the highest-variance axis or the principal axis, whichever has the wider margin for a split at the mean."""
    axis = np.zeros(offsets.shape[1])
    axis[offsets.var(axis=0).argmax()] = 1
    principal = offsets[_squared_norms(offsets).argmax()]
    for _ in range(8):
        principal = offsets @ principal @ offsets
        principal /= np.linalg.norm(principal) or 1
    axis_margin, principal_margin = np.quantile(
        np.abs(offsets @ np.column_stack([axis, principal])), 0.1, axis=0
    )
    # Prefer axis-aligned splits: they also tighten the bounding boxes, whose bounds accumulate across axes.
    return axis if 1.5 * axis_margin >= principal_margin else principal


@dataclass(frozen=True)
class _PartitionTree:
    """Stores each node's pivot, split direction (towards its second child) and first child index (0 for a leaf cell)."""

    pivots: np.ndarray
    directions: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, cell_size: float) -> _PartitionTree:
        node_rows = [np.arange(len(sample))]
        pivots = []
        directions = []
        children = []
        for rows in node_rows:
            pivots.append(sample[rows].mean(axis=0))
            offsets = sample[rows] - pivots[-1]
            directions.append(
                _choose_split_direction(offsets)
                if len(rows) > cell_size
                else np.zeros(sample.shape[1])
            )
            is_right = offsets @ directions[-1] > 0
            children.append(len(node_rows) if 0 < is_right.sum() < len(rows) else 0)
            node_rows += [rows[~is_right], rows[is_right]] if children[-1] else []
        return cls(np.array(pivots), np.array(directions), np.array(children))

    def descend(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (node, row indices) for each node that contains any of the vectors, in breadth-first order."""
        queue = [(0, np.arange(len(vectors)))]
        for node, rows in queue:
            yield node, rows
            if left := self.children[node]:
                is_right = (
                    (vectors[rows] - self.pivots[node]) * self.directions[node]
                ).sum(axis=1) > 0
                queue += [
                    child
                    for child in ((left, rows[~is_right]), (left + 1, rows[is_right]))
                    if len(child[1])
                ]


def _compute_partial_bounds(tree: _PartitionTree, batches: Batches) -> Batches:
    """Compute one partition's partial aggregates per node: the point count and the maxima that define its bounds."""
    counts = np.zeros(len(tree.pivots), np.int64)
    maxima = np.full((len(counts), 2 + 2 * tree.pivots.shape[1]), -np.inf)
    for batch in batches:
        vectors = as_matrix(batch["vector"])
        weights = batch["weight"].to_numpy()
        for node, rows in tree.descend(vectors):
            coords = vectors[rows]
            bounds = [
                _squared_norms(coords - tree.pivots[node]).max(),
                -weights[rows].min(),
                *-coords.min(0),
                *coords.max(0),
            ]
            counts[node], maxima[node] = counts[node] + len(rows), np.maximum(
                maxima[node], bounds
            )
    nodes, slots = np.nonzero(np.broadcast_to(counts[:, None], maxima.shape))
    yield pa.record_batch(
        {
            "node": nodes,
            "slot": slots,
            "points": counts[nodes],
            "value": maxima[nodes, slots],
        }
    )


@dataclass(frozen=True)
class Cells:
    """Statistics for each tree node: point count, bounding ball, minimum weight and bounding box.

    The blocks of cell c range from `first_blocks[c]` to `first_blocks[c + 1]`, exclusive.
    """

    tree: _PartitionTree
    counts: np.ndarray
    radii: np.ndarray
    lightest: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    first_blocks: np.ndarray

    @classmethod
    def measure(cls, table: DataFrame, tree: _PartitionTree, block_size: int) -> Cells:
        schema = "node bigint, slot bigint, points bigint, value double"
        partials = table.select("vector", "weight").mapInArrow(
            partial(_compute_partial_bounds, tree), schema
        )
        nodes, slots, totals, values = (
            partials.groupBy("node", "slot")
            .agg(F.sum("points"), F.max("value"))
            .toArrow()
        )
        counts = np.zeros(len(tree.pivots), np.int64)
        maxima = np.zeros((len(counts), 2 + 2 * tree.pivots.shape[1]))
        counts[nodes.to_numpy()], maxima[nodes.to_numpy(), slots.to_numpy()] = (
            totals.to_numpy(),
            values.to_numpy(),
        )
        neg_lows, highs = np.hsplit(maxima[:, 2:], 2)
        n_blocks = np.where(tree.children, 0, -(-counts // block_size))
        return cls(
            tree,
            counts,
            np.sqrt(maxima[:, 0]),
            -maxima[:, 1],
            -neg_lows,
            highs,
            np.append(0, n_blocks.cumsum()),
        )

    def homes(self, vectors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each vector's home block, hash-partitioning the vectors of a cell across its blocks."""
        cells = np.zeros(len(vectors), np.int64)
        for node, rows in self.tree.descend(vectors):
            cells[rows] = node
        blocks = self.first_blocks[cells] + hashes % np.maximum(
            np.diff(self.first_blocks)[cells], 1
        )
        return np.minimum(blocks, self.first_blocks[-1] - 1)

    def in_reach(
        self, vectors: np.ndarray, predicate: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, block) pairs for which `predicate(rows, min_sq_dists, min_weight)` holds from root to leaf."""
        matches = [np.empty((2, 0), np.int64)]
        stack = [(0, np.arange(len(vectors)), np.zeros(len(vectors)))]
        while stack:
            node, rows, min_sq_dists = stack.pop()
            if not (len(rows) and self.counts[node]):
                continue
            coords = vectors[rows]
            offsets = coords - self.tree.pivots[node]
            distances = np.sqrt(_squared_norms(offsets))
            ball_bound = (
                np.maximum(
                    distances * (1 - _ROUNDING) - self.radii[node] * (1 + _ROUNDING), 0
                )
                ** 2
            )
            min_sq_dists = np.maximum.reduce(
                [
                    min_sq_dists,
                    ball_bound,
                    _squared_norms(
                        coords - coords.clip(self.lows[node], self.highs[node])
                    ),
                ]
            )
            mask = predicate(rows, min_sq_dists, self.lightest[node])
            if left := self.tree.children[node]:
                projections = offsets[mask] @ self.tree.directions[node]
                for child, signed_dists in (
                    (left, projections),
                    (left + 1, -projections),
                ):
                    split_bound = (
                        np.maximum(signed_dists - _ROUNDING * distances[mask], 0) ** 2
                    )
                    stack.append(
                        (child, rows[mask], np.maximum(min_sq_dists[mask], split_bound))
                    )
            else:
                blocks = np.arange(*self.first_blocks[node : node + 2])
                matches.append(
                    np.array(
                        [
                            np.tile(rows[mask], len(blocks)),
                            np.repeat(blocks, mask.sum()),
                        ]
                    )
                )
        return tuple(np.hstack(matches))

    def hubs(self, max_diameter: float, min_points: int) -> np.ndarray:
        """Return each block's hub: the first block of its largest enclosing dense ball, or -1 if there is none.

        A ball is dense if its diameter is at most `max_diameter` and it contains at least `min_points` points.
        """
        is_dense = (2 * self.radii * (1 + _ROUNDING) <= max_diameter) & (
            self.counts >= min_points
        )
        balls = np.where(is_dense, np.arange(len(is_dense)), -1)
        for node, left in enumerate(self.tree.children):
            if left and balls[node] >= 0:
                balls[left : left + 2] = balls[node]
        balls = np.repeat(balls, np.diff(self.first_blocks))
        _, first_idx, inverse = np.unique(balls, return_index=True, return_inverse=True)
        return np.where(balls >= 0, first_idx[inverse], -1)


@dataclass(frozen=True)
class SpatialIndex:
    """Indexed points with their ID hash (`ticket`) and `home` block. `cells` is None if all points fit in one cell."""

    table: DataFrame
    cells: Cells | None

    @property
    def n_blocks(self) -> int:
        return int(self.cells.first_blocks[-1]) if self.cells else 1


def _assign_home_blocks(table: DataFrame, cells: Cells | None) -> DataFrame:
    @F.arrow_udf("bigint")
    def get_home_blocks(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(cells.homes(as_matrix(vectors), hashes.to_numpy()))

    home_block = (
        get_home_blocks("vector", "ticket") if cells else F.lit(0).cast("bigint")
    )
    return table.withColumn("ticket", F.xxhash64("point_id")).withColumn(
        "home", home_block
    )


def build_index(
    points: Points, cell_points: int = CELL_POINTS, seed: int = 0
) -> SpatialIndex:
    """Build an index with about `cell_points` points per cell and at most about twice that per block."""
    if points.count <= 2 * cell_points:
        return SpatialIndex(_assign_home_blocks(points.table, None), None)
    dimensions = len(points.table.select("vector").first()[0])
    max_cells = max(2, MAX_CELL_COORDINATES // dimensions)
    n_cells = min(math.ceil(points.count / cell_points), max_cells)
    sample_size = min(
        max(_LEAST_SAMPLE, SAMPLE_PER_CELL * n_cells), SAMPLE_PER_CELL * max_cells
    )
    sample_df = points.table.orderBy(
        uniform("point_id", seed=seed, purpose="pivots"), "point_id"
    ).limit(sample_size)
    sample = as_matrix(sample_df.select("vector").toArrow()["vector"])
    cells = Cells.measure(
        points.table,
        _PartitionTree.fit(sample, 1.5 * len(sample) / n_cells),
        2 * cell_points,
    )
    return SpatialIndex(materialize(_assign_home_blocks(points.table, cells)), cells)


def _iter_distance_chunks(
    queries: Batches, points: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, float]]:
    """Yield query chunks with their vectors, approximate squared distances to `points`, and an error bound."""
    chunk_size = max(1, _PAIRS_PER_CHUNK // len(points))
    spread = _squared_norms(points - points[0]).max()
    for batch in queries:
        for start in range(0, batch.num_rows, chunk_size):
            vectors = as_matrix((chunk := batch.slice(start, chunk_size))["vector"])
            error = _ROUNDING * (spread + _squared_norms(vectors - points[0]).max())
            yield chunk, vectors, squared_distances(vectors, points), error


@dataclass(frozen=True)
class _NearestNeighbourSearch:
    """Two-phase search for each query's minimum-cost point. `others_only` excludes self-matches."""

    cells: Cells | None
    scale: Scale
    others_only: bool

    def _answers(
        self, indexed: pa.RecordBatch, queries: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Return the minimum-cost indexed point for each query, breaking ties with a symmetric hash of the pair."""
        points = as_matrix(indexed["vector"])
        weights = indexed["weight"].to_numpy()
        hashes = indexed["ticket"].to_numpy()
        matches = []
        for chunk, vectors, sq_dists, error in _iter_distance_chunks([queries], points):
            query_hashes = chunk["ticket"].to_numpy()
            factors = self.scale(chunk["weight"].to_numpy()[:, None], weights)
            approx_costs = np.where(
                self.others_only & (query_hashes[:, None] == hashes),
                np.inf,
                sq_dists * factors,
            )
            rows, cols = np.nonzero(
                approx_costs
                <= approx_costs.min(axis=1, keepdims=True) + 2 * error * factors.max()
            )
            costs = (
                _squared_norms(vectors[rows] - points[cols])
                * np.broadcast_to(factors, approx_costs.shape)[rows, cols]
            )
            costs[np.isinf(approx_costs[rows, cols])] = np.inf
            tiebreakers = pd.util.hash_array(query_hashes[rows] ^ hashes[cols]).view(
                np.int64
            )
            best = np.lexsort((tiebreakers, costs, rows))[
                np.searchsorted(rows, np.arange(len(vectors)))
            ]
            matches.append((costs[best], tiebreakers[best], cols[best]))
        costs, tiebreakers, neighbour_idx = map(np.concatenate, zip(*matches))
        columns = {
            "cost": costs,
            "draw": tiebreakers,
            "neighbour": indexed["point_id"].take(neighbour_idx),
        }
        return pa.record_batch(
            {name: queries[name] for name in ("point_id", "weight", "ticket")} | columns
        )

    def at_home(self, indexed: pa.RecordBatch, queries: Batches) -> Batches:
        """Yield each query's home-block match, plus a replica with its vector for each block that may hold a better one."""
        for batch in queries:
            matches = self._answers(indexed, batch)
            home_blocks = batch["home"].to_numpy()
            yield matches.append_column("block", batch["home"]).append_column(
                "vector", pa.nulls(len(home_blocks), batch["vector"].type)
            )
            if self.cells:
                costs, weights = matches["cost"].to_numpy(), batch["weight"].to_numpy()
                rows, blocks = self.cells.in_reach(
                    as_matrix(batch["vector"]),
                    lambda rows, min_sq_dists, min_weight: min_sq_dists
                    * self.scale(weights[rows], min_weight)
                    < costs[rows],
                )
                is_remote = blocks != home_blocks[rows]
                for start in range(0, is_remote.sum(), QUERIES_PER_LANE):
                    query_idx, targets = (
                        values[is_remote][start : start + QUERIES_PER_LANE]
                        for values in (rows, blocks)
                    )
                    replicas = matches.take(query_idx).append_column(
                        "block", pa.array(targets)
                    )
                    yield replicas.append_column(
                        "vector", batch["vector"].take(query_idx)
                    )

    def abroad(self, indexed: pa.RecordBatch, queries: Batches) -> Batches:
        """Pass home-block matches through, and yield any lower-cost matches in this block for replicated queries."""
        for batch in queries:
            yield batch.filter(batch["vector"].is_null()).drop_columns(
                ["block", "vector", "tile"]
            )
            if (replicas := batch.filter(batch["vector"].is_valid())).num_rows:
                matches = self._answers(indexed, replicas)
                yield matches.filter(
                    matches["cost"].to_numpy() < replicas["cost"].to_numpy()
                )


def _unit_scale(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.ones(own.shape)


def find_nearest_points(
    index: SpatialIndex, queries: Points | None = None, scale: Scale = _unit_scale
) -> DataFrame:
    """Return (point_id, cost, neighbour) for each query's exact nearest indexed point by scaled squared distance.

    Without `queries`, find each indexed point's nearest neighbour, excluding itself. Tie-breaking guarantees that at
    least the pair with the lowest overall cost are mutual nearest neighbours.
    """
    search = _NearestNeighbourSearch(index.cells, scale, queries is None)
    n_blocks = index.n_blocks
    columns = ["point_id", "vector", "weight", "ticket", "home"]
    query_df, n_salts = index.table, 1
    if queries is not None:
        # Salt to handle skew: replicate the blocks enough times to spread out the queries of the most queried block.
        query_df = materialize(_assign_home_blocks(queries.table, index.cells))
        n_salts = math.ceil(
            (query_df.groupBy("home").count().agg(F.max("count")).first()[0] or 1)
            / QUERIES_PER_LANE
        )
    indexed = index.table.selectExpr(
        *columns,
        f"explode(sequence(home, {n_salts * n_blocks - 1}, {n_blocks})) as tile",
    )
    id_type = dict(index.table.dtypes)["point_id"]
    salt = F.pmod("ticket", F.lit(n_salts)) * n_blocks
    schema = f"point_id {id_type}, weight bigint, ticket bigint, cost double, draw bigint, neighbour {id_type}"
    salted = query_df.select(*columns, (F.col("home") + salt).alias("tile"))
    matches = cogroup_tiles(
        indexed,
        salted,
        n_salts * n_blocks,
        search.at_home,
        f"{schema}, block bigint, vector array<double>",
    )
    if index.cells:
        matches = cogroup_tiles(
            indexed,
            matches.withColumn("tile", F.col("block") + salt),
            n_salts * n_blocks,
            search.abroad,
            schema,
        )
        best_matches = matches.groupBy("point_id").agg(
            F.min(F.struct("cost", "draw", "neighbour")).alias("best")
        )
        matches = best_matches.select("point_id", "best.*")
    return matches.select("point_id", "cost", "neighbour")


def _replicate_border_points(
    cells: Cells, radius: float, hubs: np.ndarray, batches: Batches
) -> Batches:
    """Emit each point once for its home block and once for every other block it must be compared against."""
    for batch in batches:
        rows, blocks = cells.in_reach(
            as_matrix(batch["vector"]),
            lambda _, min_sq_dists, __: np.sqrt(min_sq_dists) <= radius,
        )
        home_blocks = batch["home"].to_numpy()[rows]
        # Replicate in only one direction per pair of blocks, alternating by parity to balance the load.
        is_target = (blocks > home_blocks) == ((blocks + home_blocks) % 2 == 0)
        same_hub = (hubs[blocks] == hubs[home_blocks]) & (hubs[home_blocks] >= 0)
        selected = np.flatnonzero(
            np.where(same_hub, blocks == hubs[home_blocks], is_target)
            | (blocks == home_blocks)
        )
        for chunk in np.array_split(
            selected, 1 + len(selected) * cells.lows.shape[1] // NUMBERS_PER_BATCH
        ):
            yield batch.take(rows[chunk]).append_column("tile", pa.array(blocks[chunk]))


def _make_radius_prefilter(
    points: np.ndarray, radius: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a prefilter that uses one float32 matrix product to find a superset of the pairs within the radius.

    The prefilter returns flat indices into the queries-by-points matrix. The product is half of
    radius ** 2 - distance ** 2, plus twice the maximum rounding error.
    """
    origin = np.median(points, axis=0)
    unit = max(
        math.sqrt(_squared_norms(points - origin).max()), radius, np.finfo(float).tiny
    )
    margin = 2 * (points.shape[1] + 4) * float(np.finfo(np.float32).eps)
    # The last term guards against float32 underflow.
    threshold = (1 + margin) * (radius / unit if radius < unit else 1) ** 2 + 1e-30
    scaled = (points - origin) / unit
    right = np.vstack(
        [scaled.T, (margin - 1) * _squared_norms(scaled) / 2, np.ones(len(scaled))],
        dtype=np.float32,
    )

    def find_candidates(queries: np.ndarray) -> np.ndarray:
        # Queries more than two units from the origin cannot match any point, so clipping only prevents overflow.
        offsets = np.clip(queries - origin, -3 * unit, 3 * unit) / unit
        left = np.column_stack(
            [
                offsets,
                np.ones(len(offsets)),
                (threshold + (margin - 1) * _squared_norms(offsets)) / 2,
            ]
        )
        return np.flatnonzero(left.astype(np.float32) @ right >= 0)

    return find_candidates


def _pairs_in_range(indexed: pa.RecordBatch, queries: Batches, radius: float) -> Pairs:
    """Prefilter the pairs, then check exact distances. A batch is split only if it has too many candidate pairs."""
    points = as_matrix(indexed["vector"])
    prefilter = _make_radius_prefilter(points, radius)
    step = max(1, _PAIRS_PER_SCREEN // len(points))
    for batch in queries:
        vectors, offset, candidates = as_matrix(batch["vector"]), 0, []
        for start, stop in pairwise([*range(0, len(vectors), step), len(vectors)]):
            candidates.append(start * len(points) + prefilter(vectors[start:stop]))
            if stop == len(vectors) or sum(map(len, candidates)) >= _PAIRS_PER_CHUNK:
                pairs = np.stack(np.divmod(np.concatenate(candidates), len(points)))
                chunks = np.array_split(
                    pairs,
                    1 + pairs.shape[1] * points.shape[1] // _NUMBERS_PER_CHECK,
                    axis=1,
                )
                sq_dists = np.concatenate(
                    [
                        _squared_norms(vectors[rows] - points[cols])
                        for rows, cols in chunks
                    ]
                )
                in_range = np.sqrt(sq_dists) <= radius
                yield batch[offset:stop], pairs[0, in_range] - offset, pairs[
                    1, in_range
                ], sq_dists[in_range]
                offset, candidates = stop, []


def range_join(
    index: SpatialIndex,
    radius: float,
    func: Callable[[pa.RecordBatch, Pairs], Batches],
    schema: str,
    hubs: np.ndarray,
) -> DataFrame:
    """Apply `func` to each block's points and its pairs within the radius, without materializing the pairs as rows.

    Pairs within a block appear in both directions and include self-pairs; cross-block pairs appear once. Points whose
    blocks share one of the `hubs` are known to be neighbours, and are compared only in that hub block.
    """

    def process_block(own: pa.RecordBatch, queries: Batches) -> Batches:
        return func(own, _pairs_in_range(own, queries, radius))

    indexed = query_df = index.table.withColumn("tile", F.col("home"))
    if index.cells:
        query_df = index.table.mapInArrow(
            partial(_replicate_border_points, index.cells, radius, hubs), indexed.schema
        )
    return cogroup_tiles(indexed, query_df, index.n_blocks, process_block, schema)
