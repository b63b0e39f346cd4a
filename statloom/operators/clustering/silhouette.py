"""Silhouette scores using Euclidean and squared Euclidean distance.

The exact Euclidean score needs all pairwise distances between distinct points. The distance matrix is partitioned into
square tiles of bounded size, distributed across executors, and each tile is used for both its row and column points.
Pairs are never materialized as rows: a tile returns at most four partial means per point. The squared-distance score
needs only each cluster's centroid and inertia, so prefer it when comparing many clusterings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from statloom.functions.columns import all_present
from statloom.operators.batches import as_matrix
from statloom.operators.clustering.kmeans import cluster_spread
from statloom.operators.clustering.points import squared_distances
from statloom.operators.joins import prepare_lookup, with_group_aggregates
from statloom.operators.ordered import number_rows
from statloom.workspace import materialize, create_local_df

TILE_SIZE = 16_384
_MIN_TILE_SIZE = 256
_DISTANCES_PER_BATCH = 250_000
_SUMS_PER_TILE = 2**22
_MAX_TASKS = 100_000
_CELLS_PER_GAP = 24

_TILE_KEYS = ["start", "row", "column"]


def _pairwise_distances(
    left: np.ndarray, right: np.ndarray, right_sq_norms: np.ndarray
) -> np.ndarray:
    left_sq_norms = (left**2).sum(axis=1, keepdims=True)
    sq_distances = (-2 * left) @ right.T
    sq_distances += left_sq_norms
    sq_distances += right_sq_norms
    # The matrix product loses precision for distances that are tiny relative to the norms, so recompute those directly.
    rows, columns = np.nonzero(sq_distances <= 1e-6 * left_sq_norms)
    sq_distances[rows, columns] = ((left[rows] - right[columns]) ** 2).sum(axis=1)
    return np.sqrt(sq_distances, out=sq_distances)


def _partial_means(
    points: pa.Table, distance_sums: np.ndarray, clusters: pa.Table
) -> pa.Table:
    """Convert a tile's point-to-cluster distance sums into partial mean distances.

    Clusters are sorted, so only the first and last can extend into another tile. Of those in between, keep only each
    point's own cluster and the nearest other cluster.
    """
    cluster_ids = clusters["cluster_no"].to_numpy()
    is_own = points["cluster_no"].to_numpy()[:, None] == cluster_ids
    means = distance_sums / np.maximum(clusters["size"].to_numpy() - is_own, 1)
    keep_mask = is_own.copy()
    keep_mask[:, [0, -1]] = True
    keep_mask[
        np.arange(len(means)), np.where(keep_mask, np.inf, means).argmin(axis=1)
    ] = True
    rows, columns = np.nonzero(keep_mask)
    arrays = (
        points["place"].to_numpy()[rows],
        cluster_ids[columns],
        is_own[keep_mask],
        means[keep_mask],
    )
    return pa.table(list(arrays), names=["place", "to", "own", "part"])


def _tile_means(tile: pa.Table) -> pa.Table:
    """Compute partial means for a tile's row and column points. Diagonal tiles are symmetric, so compute only half."""
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])).sort_by("place")
        for side in ("row", "column")
    )
    is_diagonal = tile["row"][0] == tile["column"][0]
    (_, left_starts, left_cluster), (_, right_starts, right_cluster) = (
        np.unique(side["cluster_no"].to_numpy(), return_index=True, return_inverse=True)
        for side in (left, right)
    )
    left_weights, right_weights = (
        side["weight"].to_numpy().astype(float) for side in (left, right)
    )
    origin = as_matrix(right["vector"]).mean(axis=0)
    left_vectors, right_vectors = (
        as_matrix(side["vector"]) - origin for side in (left, right)
    )
    sq_norms = (right_vectors**2).sum(axis=1)
    batch_size = 1 + _DISTANCES_PER_BATCH // len(right)
    left_sums = np.zeros((len(left), len(right_starts)))
    right_sums = np.zeros((len(right), len(left_starts)))
    for start, end in pairwise(
        np.union1d(np.arange(0, len(left), batch_size), [*left_starts, len(left)])
    ):
        col_start, mirror_start = (start, end) if is_diagonal else (0, 0)
        distances = _pairwise_distances(
            left_vectors[start:end], right_vectors[col_start:], sq_norms[col_start:]
        )
        offsets = np.maximum(right_starts[right_cluster[col_start] :] - col_start, 0)
        left_sums[start:end, right_cluster[col_start] :] = np.add.reduceat(
            distances * right_weights[col_start:], offsets, axis=1
        )
        right_sums[mirror_start:, left_cluster[start]] += (
            left_weights[start:end] @ distances[:, mirror_start - col_start :]
        )
    if is_diagonal:
        return _partial_means(left, left_sums + right_sums, left.take(left_starts))
    sides = (left, left_sums, right.take(right_starts)), (
        right,
        right_sums,
        left.take(left_starts),
    )
    return pa.concat_tables([_partial_means(*side) for side in sides])


def _add_cluster_positions(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a row number (`place`) to each clustered point, plus the start and size of its cluster and clustering."""
    indexed = number_rows(
        labelled.filter(all_present("cluster")), [*by, "cluster", "point_id"]
    )
    indexed = with_group_aggregates(
        indexed, [*by, "cluster"], True, cluster_no=F.min("place"), size=F.sum("weight")
    )
    return materialize(
        with_group_aggregates(
            indexed, by, True, start=F.min("place"), points=F.count("*")
        )
    )


def _replicate_to_tiles(indexed: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each point to every tile that pairs its block with a block of the same clustering."""
    cores = indexed.sparkSession.sparkContext.defaultParallelism
    n_distances, n_clusters = indexed.selectExpr(
        "nvl(sum(points / 2), 0)", "count_if(place = cluster_no)"
    ).first()
    # Larger tiles reduce replication, but their sums must fit in memory, and a small job needs a few tiles per core.
    max_block_size = max(
        math.isqrt(_SUMS_PER_TILE), _SUMS_PER_TILE // max(n_clusters, 1)
    )
    block_size = min(
        tile_size,
        max_block_size,
        max(_MIN_TILE_SIZE, int(math.sqrt(n_distances / (4 * cores)))),
    )
    other_blocks = f"explode(sequence(0, (points - 1) div {block_size})) as other"
    replicated = indexed.selectExpr(
        "*", f"(place - start) div {block_size} as block", other_blocks
    )
    tile_exprs = (
        "start",
        "least(block, other) as row",
        "greatest(block, other) as column",
    )
    tiled = replicated.selectExpr(
        *tile_exprs, "block", "place", "cluster_no", "size", "weight", "vector"
    )
    return tiled.repartition(
        min(max(2 * cores, int(n_distances / block_size**2)), _MAX_TASKS), *_TILE_KEYS
    )


def silhouettes(
    labelled: DataFrame, by: Sequence[str] = (), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add `a`, `b` and `silhouette` to rows of (point_id, vector, weight, cluster), per clustering keyed by `by`.

    Duplicates of a point count as separate points at distance 0. In a singleton cluster, `a` is null and the score
    is 0. Noise points (null cluster) and clusterings with only one cluster are excluded.
    """
    indexed = _add_cluster_positions(labelled, by)
    tiles = _replicate_to_tiles(indexed, tile_size).groupBy(*_TILE_KEYS)
    partial_means = tiles.applyInArrow(
        _tile_means, "place bigint, to bigint, own boolean, part double"
    )
    means = partial_means.groupBy("place", "to", "own").agg(F.sum("part").alias("mean"))
    nearest = means.groupBy("place").agg(
        F.min(F.when(F.col("own"), F.col("mean"))).alias("a"),
        F.min(F.when(~F.col("own"), F.col("mean"))).alias("b"),
    )
    scored = indexed.join(nearest.filter(all_present("b")), "place").withColumn(
        "a", F.expr("if(size > 1, a, null)")
    )
    score = F.expr("coalesce(try_divide(b - a, greatest(a, b)), 0d)")
    return scored.select(*labelled.columns, "a", "b", score.alias("silhouette"))


def mean_silhouette(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact mean silhouette score of each clustering as (by, silhouette)."""
    mean = F.sum(F.col("silhouette") * F.col("weight")) / F.sum("weight")
    return silhouettes(labelled, by).groupBy(*by).agg(mean.alias("silhouette"))


def _mean_squared_distances(points: pa.Table, clusters: pa.Table) -> pa.Table:
    """Compute each point's mean squared distance to the rest of its own cluster and the nearest other in `clusters`."""
    a, b = np.full((2, len(points)), np.inf)
    if len(points) and len(clusters):
        sizes = clusters["size"].to_numpy()
        sq_distances = squared_distances(
            as_matrix(points["vector"]), as_matrix(clusters["centre"])
        )
        is_own = points["label"].to_numpy()[:, None] == clusters["label"].to_numpy()
        means = (sq_distances * sizes + clusters["inertia"].to_numpy()) / np.maximum(
            sizes - is_own, 1
        )
        a, b = (
            means.min(axis=1, where=mask, initial=np.inf)
            for mask in (is_own & (sizes > 1), ~is_own)
        )
    return (
        points.select(["clustering", "point_id", "weight"])
        .append_column("a", [a])
        .append_column("b", [b])
    )


def mean_squared_silhouette(
    labelled: DataFrame, by: Sequence[str], tile_size: int = 1024
) -> DataFrame:
    """Return each clustering's exact mean score as (by, silhouette), using squared distance (Hamming for 0/1 vectors).
    Points are compared only with cluster summaries. Noise and singleton clusters are handled as in `silhouettes`.
    """
    clustered = labelled.filter(all_present("cluster")).withColumn(
        "clustering", F.xxhash64(F.lit(0), *by)
    )
    cluster_stats = materialize(cluster_spread(clustered, ["clustering"]))
    block_counts = [
        F.ceil(count / tile_size)
        for count in (F.count("*"), F.count_distinct("cluster"))
    ]
    grid_shapes = prepare_lookup(
        clustered.groupBy(*by, "clustering")
        .agg(*block_counts)
        .toDF(*by, "clustering", "rows", "columns")
    )

    def group_by_tile(
        df: DataFrame, key: str, hash_axis: str, replica_axis: str, *columns: str
    ) -> GroupedData:
        tile_exprs = (
            f"pmod(xxhash64({key}), {hash_axis}) as {hash_axis}",
            f"explode(sequence(0, {replica_axis} - 1)) as {replica_axis}",
        )
        label = "xxhash64(cluster) as label"
        tiled = df.join(grid_shapes, "clustering").selectExpr(
            "clustering", *tile_exprs, label, *columns
        )
        # Both sides of the cogroup share lineage, so re-alias the columns to avoid ambiguous references.
        return tiled.toDF(*tiled.columns).groupBy("clustering", "rows", "columns")

    points = group_by_tile(
        clustered, "point_id", "rows", "columns", "point_id", "weight", "vector"
    )
    clusters = group_by_tile(
        cluster_stats, "cluster", "columns", "rows", "size", "centre", "inertia"
    )
    schema = f"clustering bigint, point_id {dict(clustered.dtypes)['point_id']}, weight bigint, a double, b double"
    tile_results = points.cogroup(clusters).applyInArrow(
        _mean_squared_distances, schema
    )
    nearest = tile_results.groupBy("clustering", "point_id", "weight").agg(
        F.min("a").alias("a"), F.min("b").alias("b")
    )
    score = F.when(
        F.col("a") < math.inf, F.expr("nvl(try_divide(b - a, greatest(a, b)), 0)")
    ).otherwise(0.0)
    mean = (F.sum(score * F.col("weight")) / F.sum("weight")).alias("silhouette")
    return (
        nearest.filter(F.col("b") < math.inf)
        .join(grid_shapes, "clustering")
        .groupBy(*by)
        .agg(mean)
    )


def coarsen(
    labelled: DataFrame, cluster_stats: DataFrame, dimensions: int
) -> DataFrame:
    """Aggregate the points of the k-means clusters in `cluster_stats` into fine grid cells, one centroid per cell.

    The cell width is 1/24 of the distance to the nearest other cluster. In practice this changes the mean silhouette
    by less than 0.001, and makes its cost depend on the shape of the data rather than the number of points.
    """
    centres = cluster_stats.select("k", "cluster", "centre").collect()
    gap_rows = [
        (
            k,
            cluster,
            sorted(
                math.dist(centre, other.centre) for other in centres if other.k == k
            )[1],
        )
        for k, cluster, centre in centres
    ]
    gaps = F.broadcast(
        create_local_df(
            labelled.sparkSession, gap_rows, "k int, cluster int, gap double"
        )
    )
    coordinates = [F.col("vector")[axis] for axis in range(dimensions)]
    cell = F.array(
        *[F.rint(F.try_divide(x * _CELLS_PER_GAP, "gap")) for x in coordinates]
    ).alias("cell")
    centroid = F.array(
        *[F.sum(x * F.col("weight")) / F.sum("weight") for x in coordinates]
    )
    cells = labelled.join(gaps, ["k", "cluster"]).groupBy("k", "cluster", cell)
    return cells.agg(
        centroid.alias("vector"),
        F.min("point_id").alias("point_id"),
        F.sum("weight").alias("weight"),
    )
