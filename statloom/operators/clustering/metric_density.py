"""Exact DBSCAN for vectors of any dimension, evaluating multiple radii and neighbour counts with two range joins.

The first join counts each point's neighbours at every radius to identify the core points. In the second, each block
merges its core points with union-find while streaming their neighbours, and emits a single link per core query point.
Neither join emits the pairs it finds, except for those of non-core points, which have few neighbours by definition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.batches import as_matrix, as_vectors
from statloom.operators.clustering.components import connected_components, union_edges
from statloom.operators.clustering.index import Pairs, build_index, range_join
from statloom.operators.clustering.points import Points, collapse, label_rows
from statloom.operators.joins import join_skewed_lookup
from statloom.operators.tiles import Batches
from statloom.workspace import materialize

# Large cells reduce replication at cell boundaries. Small tables use smaller cells so that every CPU core has work.
SMALLEST_CELL, LARGEST_CELL = 256, 8192


def _count_neighbours(
    radii: Sequence[float],
    hubs: np.ndarray,
    plenty: int,
    hosts: pa.RecordBatch,
    pairs: Pairs,
) -> Batches:
    """Yield (number, crowd), where `crowd` holds a point's partial neighbour counts from one block, per radius.

    `hosts` holds the block's own points. Their counts start at `plenty` if the block lies in a dense ball.
    """
    block = hosts["home"][0].as_py()
    weights = hosts["weight"].to_numpy()
    host_counts = np.full(
        (len(weights), len(radii)), plenty if hubs[block] >= 0 else 0, float
    )
    for queries, query_idx, host_idx, sq_dists in pairs:
        remote_weights = np.where(
            queries["home"].to_numpy() == block, 0, queries["weight"].to_numpy()
        )
        query_counts = np.zeros((queries.num_rows, len(radii)))
        for column, radius in enumerate(radii):
            in_range = np.sqrt(sq_dists) <= radius
            query_counts[:, column] = np.bincount(
                query_idx[in_range], weights[host_idx[in_range]], queries.num_rows
            )
            host_counts[:, column] += np.bincount(
                host_idx[in_range], remote_weights[query_idx[in_range]], len(weights)
            )
        yield pa.record_batch(
            {"number": queries["number"], "crowd": as_vectors(query_counts)}
        ).filter(query_counts.any(axis=1))
    yield pa.record_batch({"number": hosts["number"], "crowd": as_vectors(host_counts)})


def _emit_core_links(
    radii: Sequence[float],
    min_points: Sequence[int],
    hosts: pa.RecordBatch,
    pairs: Pairs,
) -> Batches:
    """Yield (node, core, is_core) links from points to core points. A node identifies a (point, setting) combination."""

    def get_nodes_and_core_mask(
        points: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        is_core = (
            as_matrix(points["crowd"]).T[:, None] >= np.array(min_points)[:, None]
        ).reshape(-1, points.num_rows)
        return (
            points["number"].to_numpy() * len(is_core)
            + np.arange(len(is_core))[:, None],
            is_core,
        )

    def to_record_batch(
        links: list[tuple[np.ndarray, np.ndarray, bool]],
    ) -> pa.RecordBatch:
        nodes, cores, core_flags = zip(*links)
        is_core = np.repeat(core_flags, list(map(len, nodes)))
        return pa.record_batch(
            {
                "node": np.concatenate(nodes),
                "core": np.concatenate(cores),
                "is_core": is_core,
            }
        )

    host_nodes, host_core_mask = get_nodes_and_core_mask(hosts)
    roots = [np.arange(hosts.num_rows) for _ in host_nodes]
    for queries, all_query_idx, all_host_idx, sq_dists in (
        chunk for chunk in pairs if len(chunk[-1])
    ):
        (query_nodes, query_core_mask), links = get_nodes_and_core_mask(queries), []
        for setting, in_range in enumerate(
            np.sqrt(sq_dists) <= np.repeat(radii, len(min_points))[:, None]
        ):
            query_idx = all_query_idx[in_range]
            host_idx = all_host_idx[in_range]
            query = query_nodes[setting, query_idx]
            host = host_nodes[setting, host_idx]
            query_core = query_core_mask[setting, query_idx]
            host_core = host_core_mask[setting, host_idx]
            both_core = query_core & host_core
            query_border = ~query_core & host_core
            host_border = query_core & ~host_core
            is_first = np.diff(query_idx[both_core], prepend=-1) > 0
            anchors = host_idx[both_core][is_first][is_first.cumsum() - 1]
            roots[setting] = union_edges(
                roots[setting], np.column_stack([anchors, host_idx[both_core]])
            )
            # Link queries to the union-find root, not the matched point, so a cluster forms a few star graphs, not a mesh.
            links.append(
                (
                    query[both_core][is_first],
                    host_nodes[setting, roots[setting][anchors[is_first]]],
                    True,
                )
            )
            links += [
                (query[query_border], host[query_border], False),
                (host[host_border], query[host_border], False),
            ]
        yield to_record_batch(links)
    yield to_record_batch(
        [
            (nodes[mask], nodes[root[mask]], True)
            for nodes, mask, root in zip(host_nodes, host_core_mask, roots)
        ]
    )


def dbscan_vectors(
    points: Points,
    radii: Sequence[float],
    min_points: Sequence[int],
    slack: float = 0.0,
    cell_points: int | None = None,
) -> DataFrame:
    """(point_id, weight, radius, min_points, kind, cluster) for every point and every combination of the settings.

    Neighbours are at most the radius plus `slack` apart. A 'core' point has `min_points` of them, counting copies and
    itself, and its cluster is the least id among the core points chained to it. A 'border' point takes the least
    cluster among its core neighbours. The rest is 'noise', with a null cluster. `cell_points` changes no result.
    """
    radii, min_points = list(dict.fromkeys(map(float, radii))), list(
        dict.fromkeys(min_points)
    )
    if not (radii and min_points):
        raise ValueError("Give at least one radius and one number of points.")
    search_radii = [radius + slack for radius in radii]
    settings = list(product(radii, min_points))
    points_per_task = math.ceil(
        points.count / points.table.sparkSession.sparkContext.defaultParallelism
    )
    numbered = Points(
        materialize(points.table.withColumn("number", F.monotonically_increasing_id())),
        points.count,
    )
    index = build_index(
        numbered, cell_points or min(max(points_per_task, SMALLEST_CELL), LARGEST_CELL)
    )
    hubs = (
        index.cells.hubs(min(search_radii), max(min_points))
        if index.cells
        else np.array([-1])
    )

    count_fn = partial(_count_neighbours, search_radii, hubs, max(min_points))
    partials = range_join(
        index, max(search_radii), count_fn, "number bigint, crowd array<double>", hubs
    )
    totals = F.array(*[F.sum(F.col("crowd")[column]) for column in range(len(radii))])
    counted = replace(
        index,
        table=index.table.join(
            partials.groupBy("number").agg(totals.alias("crowd")), "number"
        ),
    )
    link_fn = partial(_emit_core_links, search_radii, min_points)
    links = materialize(
        range_join(
            counted,
            max(search_radii),
            link_fn,
            "node bigint, core bigint, is_core boolean",
            hubs,
        )
    )

    param_grid = F.array(
        *[
            F.struct(F.lit(radius).alias("radius"), F.lit(n).alias("min_points"))
            for radius, n in settings
        ]
    )
    nodes = index.table.select(
        "point_id",
        "weight",
        "number",
        F.posexplode(param_grid).alias("setting", "values"),
    )
    nodes = nodes.selectExpr(
        "point_id", "weight", "values.*", f"number * {len(settings)} + setting as node"
    )
    components = connected_components(links.filter("is_core").select("node", "core"))
    cores = materialize(components.join(nodes.select("node", "point_id"), "node"))
    cluster_ids = materialize(
        cores.groupBy("component").agg(
            F.min("point_id").alias("cluster"), F.count("*").alias("n")
        )
    )
    cores = join_skewed_lookup(cores, cluster_ids, ["component"], "n", "inner").select(
        "node", "cluster"
    )
    border_links = links.filter("not is_core").join(
        cores.withColumnRenamed("node", "core"), "core"
    )
    borders = border_links.groupBy("node").agg(
        F.min("cluster").alias("cluster"), F.lit("border").alias("kind")
    )
    labels = nodes.join(
        cores.withColumn("kind", F.lit("core")).unionByName(borders), "node", "left"
    )
    return labels.fillna({"kind": "noise"}).select(
        "point_id", "weight", "radius", "min_points", "kind", "cluster"
    )


def dbscan_rows(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    radii: Sequence[float],
    min_points: Sequence[int],
    slack: float = 0.0,
) -> DataFrame:
    """(key, radius, min_points, kind, cluster): `dbscan_vectors` for the rows of a table, whose copies each count."""
    points = collapse(df, key_col, vector_col)
    outcomes = F.collect_list(
        F.struct("radius", "min_points", "kind", "cluster")
    ).alias("outcomes")
    labelled = (
        dbscan_vectors(points, radii, min_points, slack)
        .groupBy("point_id", "weight")
        .agg(outcomes)
    )
    key_to_point = label_rows(
        df.select(key_col, vector_col), vector_col, points.table
    ).select(key_col, "point_id")
    joined = join_skewed_lookup(
        key_to_point, materialize(labelled), ["point_id"], "weight", "inner"
    )
    return joined.select(key_col, F.inline("outcomes"))
