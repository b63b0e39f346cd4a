"""A sparse k-nearest-neighbour graph built with NN-descent (Dong, Charikar and Li, 2011).

Initial candidates come from short segments of several Z-order curves, each over its own random projection (Connor and
Kumar, 2010). Each later round runs a local join: a point's neighbours and up to as many reverse neighbours are compared
pairwise, and every point keeps its nearest candidates so far. The cost per point of a round is therefore constant, even
for hubs, regardless of the dataset size. Rounds continue until a sample of points reaches the target recall.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.randomness import uniform
from statloom.operators.batches import as_matrix, map_vectors, sum_batches
from statloom.operators.clustering.points import Points, squared_distances
from statloom.operators.ordered import number_rows
from statloom.operators.ranking import top_k_per_group
from statloom.operators.tiles import Batches, cogroup_tiles
from statloom.workspace import (
    as_table,
    materialize,
    get_shuffle_partitions,
    run_concurrently,
    create_local_df,
)

NUM_CURVES = 6
SEGMENT_SIZE = 256
RECALL, PROBES = 0.95, 512
# If a round improves recall by less than STALLED, the adjacency lists double in size, up to WIDEST * k.
STALLED, WIDEST = 0.01, 4
# Points are processed in blocks of this many coordinates or adjacency list entries.
VALUES_PER_BLOCK = 2**16
_DIRECTIONS = 12
_POSITION_BITS = 60
_PAIRS_PER_CHUNK = 2**18
_ADJACENCY_SCHEMA = "neighbours array<bigint>, squares array<double>"

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Parallel arrays of source point numbers, neighbour point numbers and squared distances."""


@dataclass(frozen=True)
class Graph:
    """Points with a zero-based `number`, their `neighbours`' numbers and squared distances (`squares`), nearest first.

    Points with close numbers tend to be spatially close. `recall` is the measured recall after all `rounds`.
    """

    table: DataFrame
    recall: float
    rounds: int

    def narrowed(self, k: int) -> Graph:
        """Return the graph truncated to the first k neighbours of each point."""
        truncated = {name: F.slice(name, 1, k) for name in ("neighbours", "squares")}
        return Graph(self.table.withColumns(truncated), self.recall, self.rounds)

    def edges(self) -> DataFrame:
        """Return one (number, weight, neighbour, square) row per edge."""
        pairs = F.inline(F.arrays_zip("neighbours", "squares")).alias(
            "neighbour", "square"
        )
        return self.table.select("number", "weight", pairs)


def _fit_space_filling_curves(
    points: Points, seed: int
) -> tuple[Callable[[np.ndarray], np.ndarray], int]:
    """Return a Z-order encoder over covariance-weighted random projections, and the dimension of the points."""
    mean, covariance = points.moments()
    n_axes = min(len(mean), _DIRECTIONS)
    directions = covariance @ np.random.default_rng(seed).standard_normal(
        (len(mean), NUM_CURVES * n_axes)
    )
    directions /= np.sqrt(
        np.maximum(
            (directions * (covariance @ directions)).sum(axis=0), np.finfo(float).tiny
        )
    )
    bits = min(_POSITION_BITS // n_axes, 50)

    def encode_positions(vectors: np.ndarray) -> np.ndarray:
        unit_coords = np.arctan((vectors - mean) @ directions) / np.pi + 0.5
        cells = (
            (unit_coords * (2**bits - 0.5))
            .astype(np.int64)
            .reshape(len(vectors), NUM_CURVES, n_axes)
        )
        return sum(
            ((cells >> bit & 1) << bit * n_axes + np.arange(n_axes)).sum(axis=2)
            for bit in range(bits)
        )

    return encode_positions, len(mean)


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. `groups` must be sorted."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _top_k_edges(k: int, *edge_sets: Edges) -> Edges:
    """Return each point's k nearest distinct neighbours, in order. A hash of the pair breaks ties uniformly."""
    src, dst, sq_dists = map(np.concatenate, zip(*edge_sets))
    order = np.lexsort((pd.util.hash_array(src + dst), sq_dists, src))
    order = order[
        (np.diff(src[order], prepend=-1) != 0) | (np.diff(dst[order], prepend=-1) != 0)
    ]
    order = order[_positions_within_groups(src[order]) < k]
    return src[order], dst[order], sq_dists[order]


def _to_adjacency_lists(edges: Edges) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(edges[0], prepend=-1))
    neighbours, sq_dists = (
        pa.ListArray.from_arrays(np.append(starts, len(values)), values)
        for values in edges[1:]
    )
    return pa.record_batch(
        {"number": edges[0][starts], "neighbours": neighbours, "squares": sq_dists}
    )


def _to_edges(adjacency: pa.RecordBatch) -> Edges:
    src = np.repeat(
        adjacency["number"].to_numpy(),
        adjacency["neighbours"].value_lengths().to_numpy(),
    )
    return (
        src,
        adjacency["neighbours"].flatten().to_numpy(),
        adjacency["squares"].flatten().to_numpy(),
    )


def _compute_edge_distances(
    numbers: np.ndarray, vectors: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> Edges:
    """Build edges with squared distances from direct differences, so that a pair has the same value in every task."""
    return (
        numbers[src],
        numbers[dst],
        np.square(vectors[src] - vectors[dst]).sum(axis=1),
    )


def _knn_in_segment(k: int, stretch: pa.Table) -> pa.Table:
    stretch = stretch.sort_by("number")
    numbers = stretch["number"].to_numpy()
    vectors = as_matrix(stretch["vector"])
    sq_dists = squared_distances(vectors, vectors)
    sq_dists *= (
        1
        + 1e-9
        * pd.util.hash_array((numbers[:, None] + numbers).ravel()).reshape(
            sq_dists.shape
        )
        / 2.0**64
    )
    np.fill_diagonal(sq_dists, np.inf)
    src = np.repeat(np.arange(len(numbers)), k)
    dst = np.argpartition(sq_dists, k, axis=1)[:, :k].ravel()
    return pa.table(
        _to_adjacency_lists(_compute_edge_distances(numbers, vectors, src, dst))
    )


def _initial_neighbours(numbered: DataFrame, n_points: int, k: int) -> DataFrame:
    """Find each point's k nearest neighbours within its segment of every curve."""
    positions = numbered.select(
        "number", "vector", F.posexplode("positions").alias("curve", "position")
    )
    length = n_points / math.ceil(n_points / max(SEGMENT_SIZE, 4 * k))
    # Offset the segment boundaries per curve, so that similar curves do not separate the same neighbours.
    segment = F.floor(
        (F.col("place") - 1 + F.col("curve") * int(length / NUM_CURVES))
        % n_points
        / length
    )
    segmented = number_rows(positions, ["curve", "position", "number"]).withColumn(
        "stretch", segment
    )
    partitioned = segmented.repartition(
        _num_partitions(numbered, NUM_CURVES * n_points / length), "curve", "stretch"
    )
    search = partial(_knn_in_segment, k)
    return partitioned.groupBy("curve", "stretch").applyInArrow(
        lambda rows: search(rows), f"number bigint, {_ADJACENCY_SCHEMA}"
    )


def _num_partitions(df: DataFrame, n_groups: float) -> int:
    return min(math.ceil(n_groups), get_shuffle_partitions(df.sparkSession))


def _merge_candidates(
    points: DataFrame, candidates: DataFrame, k: int, block: int, n_blocks: int
) -> DataFrame:
    """Return the points, each with the k nearest neighbours across all of its candidate lists."""

    def merge_block(
        block_points: pa.RecordBatch, candidate_batches: Batches
    ) -> Batches:
        edges = ()
        for batch in candidate_batches:
            edges = (_top_k_edges(k, *edges, _to_edges(batch)),)
        block_points = block_points.drop_columns("tile").sort_by("number")
        adjacency = _to_adjacency_lists(*edges)
        yield block_points.append_column(
            "neighbours", adjacency["neighbours"]
        ).append_column("squares", adjacency["squares"])

    tiled_points, tiled_candidates = (
        df.withColumn("tile", F.expr(f"number div {block}"))
        for df in (points, candidates)
    )
    schema = points.selectExpr(
        "*", "array(bigint(null)) as neighbours", "array(double(null)) as squares"
    ).schema
    return cogroup_tiles(tiled_points, tiled_candidates, n_blocks, merge_block, schema)


def _find_block_candidates(
    k: int, block: int, salt: int, members: pa.Table
) -> pa.Table:
    """Run the local join over the neighbourhoods of one block's points, and return new, closer neighbour candidates."""
    members = members.sort_by("number").combine_chunks().to_batches()[0]
    numbers = members["number"].to_numpy()
    vectors = as_matrix(members["vector"])
    kth_sq_dists = members["reach"].to_numpy()
    neighbours = members["neighbours"].flatten().to_numpy()
    src = members["neighbours"].value_parent_indices().to_numpy()
    dst = np.minimum(np.searchsorted(numbers, neighbours), len(numbers) - 1)
    src, dst = (indices[numbers[dst] == neighbours] for indices in (src, dst))
    known_pairs = np.sort(
        np.concatenate(
            [src * len(numbers) + dst, np.arange(len(numbers)) * (len(numbers) + 1)]
        )
    )

    start, stop = np.searchsorted(
        numbers, block * (members["block"][0].as_py() + np.arange(2))
    )
    neighbourhoods = np.repeat(np.arange(start, stop)[:, None], 2 * k + 1, axis=1)
    for offset, (centres, adjacent) in ((1, (src, dst)), (1 + k, (dst, src))):
        centres, adjacent = (
            indices[(start <= centres) & (centres < stop)]
            for indices in (centres, adjacent)
        )
        order = np.lexsort((pd.util.hash_array(numbers[adjacent] + salt), centres))
        ranks = _positions_within_groups(centres[order])
        neighbourhoods[centres[order][ranks < k] - start, offset + ranks[ranks < k]] = (
            adjacent[order][ranks < k]
        )

    candidates = []
    for chunk in np.array_split(
        neighbourhoods,
        math.ceil(neighbourhoods.size * neighbourhoods.shape[1] / _PAIRS_PER_CHUNK),
    ):
        offsets = vectors[chunk] - vectors[chunk[:, :1]]
        half_sq_norms = np.square(offsets).sum(axis=2) / 2
        thresholds = half_sq_norms - kth_sq_dists[chunk] * (1 - 1e-9) / 2
        row, left, right = np.nonzero(
            offsets @ offsets.transpose(0, 2, 1) - half_sq_norms[:, None]
            > thresholds[:, :, None]
        )
        pairs = np.sort(chunk[row, left] * len(numbers) + chunk[row, right])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        new_pairs = pairs[known_pairs[np.searchsorted(known_pairs, pairs)] != pairs]
        candidates.append(
            _compute_edge_distances(
                numbers, vectors, *np.divmod(new_pairs, len(numbers))
            )
        )
    return pa.table(_to_adjacency_lists(_top_k_edges(k, *candidates)))


def _run_nn_descent_round(
    adjacency: DataFrame, k: int, block: int, n_blocks: int, salt: int
) -> DataFrame:
    """Shuffle the distinct points in each block's neighbourhoods to that block, and return their candidate lists."""
    edges = adjacency.select("number", F.explode("neighbours").alias("neighbour"))
    reverse_edges = top_k_per_group(
        edges, ["neighbour"], k, [F.xxhash64("number", "neighbour", F.lit(salt))]
    )
    forward = adjacency.selectExpr(
        f"number div {block} as block",
        "explode(array_append(neighbours, number)) as number",
    )
    member_keys = forward.union(
        reverse_edges.selectExpr(f"neighbour div {block}", "number")
    ).distinct()
    kth_sq_dist = F.coalesce(F.get("squares", k - 1), F.lit(math.inf)).alias("reach")
    members = member_keys.join(
        adjacency.select("number", "vector", "neighbours", kth_sq_dist), "number"
    )
    find_candidates = partial(_find_block_candidates, k, block, salt)
    blocks = members.repartition(
        _num_partitions(adjacency, 2 * n_blocks - 1), "block"
    ).groupBy("block")
    return blocks.applyInArrow(
        lambda rows: find_candidates(rows), f"number bigint, {_ADJACENCY_SCHEMA}"
    )


def _sample_recall_probes(numbered: DataFrame, k: int, seed: int) -> DataFrame:
    """Sample `PROBES` points as (number, reach), where `reach` is the squared distance to the true k-th neighbour."""
    sort_key = uniform("point_id", seed=seed, purpose="neighbour probes")
    probes = (
        numbered.orderBy(sort_key, "point_id")
        .limit(PROBES)
        .select("number", "vector")
        .toArrow()
    )
    vectors = as_matrix(probes["vector"])

    def merge_top_k(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = np.hstack([side.reshape(len(vectors), -1) for side in (left, right)])
        # Keep k + 1 distances, since every probe also matches itself.
        return np.partition(combined, k, axis=1)[:, : k + 1].ravel()

    def compute_batch_top_k(batch: pa.RecordBatch) -> np.ndarray:
        chunks = np.array_split(
            as_matrix(batch["vector"]),
            math.ceil(batch.num_rows * PROBES / _PAIRS_PER_CHUNK),
        )
        sq_dists = (squared_distances(vectors, chunk) for chunk in chunks)
        return reduce(merge_top_k, sq_dists, np.full((len(vectors), k + 1), np.inf))

    kth_sq_dists = (
        sum_batches(numbered.select("vector"), compute_batch_top_k, merge_top_k)
        .reshape(len(vectors), -1)
        .max(axis=1)
    )
    rows = zip(probes["number"].to_pylist(), kth_sq_dists.tolist())
    return create_local_df(numbered.sparkSession, rows, "number bigint, reach double")


def _brute_force_graph(points: Points, k: int) -> Graph:
    """Build the exact kNN graph for a dataset small enough to fit in a single segment."""
    sorted_df = points.table.repartition(1).sortWithinPartitions("point_id")
    numbered = sorted_df.withColumn("number", F.monotonically_increasing_id())
    segment = numbered.select("number", "vector", F.lit(0).alias("stretch")).groupBy(
        "stretch"
    )
    candidates = segment.applyInArrow(
        lambda rows: _knn_in_segment(k, rows), f"number bigint, {_ADJACENCY_SCHEMA}"
    )
    return Graph(
        materialize(_merge_candidates(numbered, candidates, k, points.count, 1)), 1.0, 0
    )


def build_knn_graph(
    points: Points, k: int, seed: int = 0, recall: float = RECALL
) -> Graph:
    """Build an approximate kNN graph over two or more points, with at least the target `recall`.

    Recall is measured by brute force on `PROBES` sampled points, and must exceed the target by twice its standard
    error. Ties count as hits. Warns if recall stalls below the target at the maximum adjacency list size.
    """
    spark = points.table.sparkSession
    k = min(k, points.count - 1)
    if points.count <= SEGMENT_SIZE:
        return _brute_force_graph(points, k)
    encode_positions, dimensions = _fit_space_filling_curves(points, seed)
    encoded = materialize(
        points.table.withColumn(
            "positions", map_vectors("vector", encode_positions, "bigint")
        )
    )
    numbered = number_rows(encoded, [F.col("positions")[0], "point_id"], "number")
    numbered = numbered.withColumn("number", F.col("number") - 1)
    candidates, probes = run_concurrently(
        spark,
        partial(_initial_neighbours, numbered, points.count, k),
        partial(_sample_recall_probes, numbered, k, seed),
    )
    hit_rate = F.expr(
        f"size(filter(slice(squares, 1, {k}), square -> square <= reach * (1 + 1e-6))) / {k}"
    )
    adjacency, list_size, prev_recall = None, k, 0.0
    for rounds in count():
        block_size = math.ceil(
            VALUES_PER_BLOCK * k / (list_size * max(dimensions, list_size))
        )
        sizes = list_size, block_size, math.ceil(points.count / block_size)
        if rounds:
            candidates = candidates.union(
                _run_nn_descent_round(adjacency, *sizes, salt=seed + rounds)
            )
        adjacency = as_table(
            _merge_candidates(numbered.drop("positions"), candidates, *sizes)
        )
        mean_recall, std_error = (
            adjacency.join(F.broadcast(probes), "number")
            .agg(F.avg(hit_rate), F.std(hit_rate) / PROBES**0.5)
            .first()
        )
        target_met = mean_recall - 2 * std_error >= recall
        is_stalled = mean_recall - prev_recall < STALLED
        if target_met or is_stalled and list_size >= WIDEST * k:
            break
        candidates = adjacency.select("number", "neighbours", "squares")
        prev_recall = mean_recall
        list_size *= 2 if is_stalled else 1
    if not target_met:
        warnings.warn(
            f"The neighbour graph stalled at a recall of {mean_recall:.3f}.",
            stacklevel=2,
        )
    return Graph(adjacency, mean_recall, rounds).narrowed(k)
