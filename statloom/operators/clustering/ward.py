"""Ward's hierarchical clustering by merging reciprocal nearest neighbours (Sumengen et al., 2021).

Ward linkage is reducible: a merge never brings a cluster closer to a third one. All reciprocal nearest-neighbour pairs
can therefore be merged at once, which removes a steady fraction of the clusters in each pass. A ball index finds each
cluster's exact nearest neighbour, so every merge is one the sequential algorithm could also make. Only the top of the
hierarchy, four clusters per requested cluster, is built on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.batches import as_matrix
from statloom.operators.clustering.components import connected_components
from statloom.operators.clustering.index import (
    CELL_POINTS,
    build_index,
    find_nearest_points,
)
from statloom.operators.clustering.points import Points, squared_distances
from statloom.operators.joins import join_many, total
from statloom.operators.reshape import union_all
from statloom.workspace import materialize, create_local_df


def merge_factor(weight: np.ndarray, other_weight: np.ndarray) -> np.ndarray:
    """Return the increase in the sum of squares from merging two clusters, per unit of squared distance."""
    return 1 / (1 / weight + 1 / other_weight)


def _find_ward_merges(
    centroids: np.ndarray, weights: np.ndarray
) -> list[tuple[int, int]]:
    """Return the cluster pairs merged by Ward's method in ascending cost order, using nearest-neighbour chains."""
    weights = weights.astype(float)
    costs = squared_distances(centroids, centroids) * merge_factor(
        weights[:, None], weights
    )
    costs = np.maximum(costs, costs.T)
    np.fill_diagonal(costs, np.inf)
    merges, chain = [], [0]
    while len(merges) < len(centroids) - 1:
        current = chain[-1]
        nearest = int(costs[current].argmin())
        if len(chain) == 1 or costs[current, nearest] < costs[current, chain[-2]]:
            chain.append(nearest)
            continue
        source, target = chain.pop(), chain.pop()
        cost = costs[target, source]
        merges.append((cost, len(merges), target, source))
        # The Lance-Williams update gives the cost of merging each cluster with the new one.
        numerator = (
            (weights + weights[target]) * costs[target]
            + (weights + weights[source]) * costs[source]
            - weights * cost
        )
        costs[target] = costs[:, target] = numerator / (
            weights + weights[target] + weights[source]
        )
        costs[source] = costs[:, source] = np.inf
        weights[target] += weights[source]
        chain = chain or [target]
    return [(target, source) for _, _, target, source in sorted(merges)]


def _cuts(merges: Sequence[tuple[int, int]], ks: Sequence[int]) -> np.ndarray:
    """Cut the dendrogram at each k and return cluster labels, with one row per leaf and one column per k."""
    labels = np.arange(len(merges) + 1)
    labels_by_k = {len(labels): labels}
    for n_merges, (target, source) in enumerate(merges, 1):
        labels = np.where(labels == labels[source], labels[target], labels)
        if len(labels) - n_merges in ks:
            labels_by_k[len(labels) - n_merges] = labels
    return np.column_stack([labels_by_k[k] for k in ks])


def _merge_reciprocal(
    clusters: Points, most: int, cell_points: int, seed: int
) -> Points:
    """Run one pass of reciprocal merges. A merged cluster keeps the smaller id and records the other as `absorbed`."""
    nearest = materialize(
        find_nearest_points(
            build_index(clusters, cell_points, seed), scale=merge_factor
        )
    )
    # Defer the highest-cost merges: they may be among the last `most`, which cutting the dendrogram has to undo.
    max_cost = total(nearest.orderBy(F.desc("cost")).limit(2 * most), F.min("cost"))
    partner = F.when(F.col("cost") <= max_cost, F.col("neighbour")).otherwise(
        F.col("point_id")
    )
    # A plain join would square Spark's size estimate in every pass, until computing that number stalls the planner.
    joined = join_many([clusters.table, nearest], ["point_id"])
    pairs = joined.withColumn("pair", F.sort_array(F.array("point_id", partner)))
    pair_members = pairs.groupBy("pair").agg(
        F.expr("sort_array(collect_list(struct(point_id, weight, vector))) as parts")
    )
    centroid = "zip_with(a.vector, b.vector, (x, y) -> x + (y - x) * b.weight / (a.weight + b.weight))"
    merged = pair_members.selectExpr("parts[0] as a", "get(parts, 1) as b").selectExpr(
        "a.point_id",
        f"nvl({centroid}, a.vector) as vector",
        "a.weight + nvl(b.weight, 0) as weight",
        "b.point_id as absorbed",
    )
    table = materialize(merged)
    return Points(table, table.count())


def ward(
    points: Points, ks: Sequence[int], seed: int = 0, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Return nested cluster assignments, one row per point and `k`. Any k above the number of points is skipped.

    The index parameters `seed` and `cell_points` only affect tie-breaking between merges of equal cost.
    """
    ks = [k for k in ks if 1 <= k <= points.count]
    if not ks:
        return points.labelled(ks, np.asarray)
    clusters = points
    merge_edges = [points.table.selectExpr("point_id", "point_id as absorbed")]
    while clusters.count > 4 * max(ks):
        clusters = _merge_reciprocal(clusters, max(ks), cell_points, seed)
        merge_edges.append(clusters.table.select("point_id", "absorbed").dropna())
    top_clusters = clusters.table.toArrow().sort_by("point_id")
    cuts = _cuts(
        _find_ward_merges(
            as_matrix(top_clusters["vector"]), top_clusters["weight"].to_numpy()
        ),
        ks,
    ).tolist()
    labels = [
        (point_id, *cut)
        for point_id, row in zip(top_clusters["point_id"].to_pylist(), cuts)
        for cut in zip(ks, row)
    ]
    schema = f"top {points.table.schema['point_id'].dataType.simpleString()}, k int, cluster int"
    members = points.table.join(
        connected_components(union_all(merge_edges)).toDF("point_id", "top"), "point_id"
    )
    return members.join(
        F.broadcast(create_local_df(members.sparkSession, labels, schema)), "top"
    ).drop("top")
