"""Exact DBSCAN that avoids enumerating neighbours in dense regions.

Space is divided into grid cells small enough that any two points in a cell are neighbours (Gunawan, 2013; Gan and Tao,
2015). Every point in a dense cell is a core point, so only the few points in sparse cells need a neighbour search.
Clusters are the connected components of the cell graph. Most pairs of adjacent cells are resolved using only their
bounding boxes and extreme points.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, as_column, finite
from statloom.operators.clustering.components import connected_components
from statloom.operators.clustering.metric_density import dbscan_rows
from statloom.operators.clustering.points import Points
from statloom.operators.joins import join_skewed_lookup
from statloom.workspace import materialize

MAX_GRID_DIMENSIONS = 3
POINTS_PER_TILE = 2048


class _Grid:
    """Grid geometry helpers. Points, cells and bounding box corners are structs with one field per axis."""

    def __init__(self, dimensions: int, radius: float):
        self.axes = [f"x{axis}" for axis in range(dimensions)]
        self._radius = radius
        self._side = 0.999 * radius / math.sqrt(dimensions)
        max_offset = math.ceil(radius / self._side)
        self.offsets = [
            offset
            for offset in product(range(-max_offset, max_offset + 1), repeat=dimensions)
            if math.hypot(*(max(abs(step) - 1, 0) for step in offset)) * self._side
            <= radius
        ]

    def pack(self, coordinates: Iterable[Column]) -> Column:
        return F.struct(
            *[
                value.alias(axis)
                for value, axis in zip(coordinates, self.axes, strict=True)
            ]
        )

    def unpack(self, point: Column | str) -> list[Column]:
        return [as_column(point)[axis] for axis in self.axes]

    def cell_of(self, point: str) -> Column:
        return self.pack(F.rint(value / self._side) for value in self.unpack(point))

    def around(self, df: DataFrame, offsets: Sequence[tuple[int, ...]]) -> DataFrame:
        """Replicate each row once per offset, shifting `cell` by that offset."""
        exploded = df.withColumn(
            "step",
            F.explode(F.from_json(F.lit(json.dumps(offsets)), "array<array<int>>")),
        )
        shifted_cell = self.pack(
            value + F.col("step")[index]
            for index, value in enumerate(self.unpack("cell"))
        )
        return exploded.withColumn("cell", shifted_cell).drop("step")

    def _within_radius(self, deltas: Iterable[Column]) -> Column:
        return F.sqrt(sum(delta * delta for delta in deltas)) <= self._radius

    def close(self, point: Column | str, other: Column | str) -> Column:
        return self._within_radius(
            a - b for a, b in zip(self.unpack(point), self.unpack(other))
        )

    def boxes_close(self, box: tuple[str, str], other: tuple[str, str]) -> Column:
        """Check whether two bounding boxes, given as (low, high) corners, are within the radius of each other."""
        return self._within_radius(
            F.greatest(low - other_high, other_low - high, F.lit(0.0))
            for low, high, other_low, other_high in zip(
                *map(self.unpack, (*box, *other))
            )
        )


def _summarize_cells(cores: DataFrame, grid: _Grid) -> DataFrame:
    """Aggregate each cell's core points into their minimum ID (`node`), count, bounding box and extreme points."""
    coords = grid.unpack("point")
    extreme_points = [
        grid.pack(agg(value, axis) for value in coords)
        for axis in coords
        for agg in (F.min_by, F.max_by)
    ]
    return cores.groupBy("cell").agg(
        F.min("point_id").alias("node"),
        F.count("*").alias("n"),
        grid.pack(map(F.min, coords)).alias("low"),
        grid.pack(map(F.max, coords)).alias("high"),
        F.array(*extreme_points).alias("outermost"),
    )


def _verify_cell_links(
    candidate_pairs: DataFrame, cores: DataFrame, grid: _Grid
) -> DataFrame:
    """Return the candidate cell pairs that have core points within the radius of each other.

    Only points within the radius of the other cell's bounding box are compared, in tiles of bounded size.
    """
    pair_keys = ["node_a", "node_b"]
    sides = candidate_pairs.selectExpr(
        "a.node as node_a",
        "b.node as node_b",
        "stack(2, true, a.cell, b.low, b.high, false, b.cell, a.low, a.high) as (is_a, cell, low, high)",
    )
    candidate_points = sides.join(cores, "cell").filter(
        grid.boxes_close(("point", "point"), ("low", "high"))
    )
    candidate_points = materialize(candidate_points.select(*pair_keys, "is_a", "point"))
    tile_counts = candidate_points.groupBy(*pair_keys).agg(
        F.ceil(F.count_if("is_a") / POINTS_PER_TILE).alias("rows"),
        F.ceil(F.count_if(~F.col("is_a")) / POINTS_PER_TILE).alias("columns"),
    )
    tiled = candidate_points.join(
        tile_counts.filter("rows > 0 and columns > 0"), pair_keys
    )

    def assign_tiles(side: DataFrame, axis: str, other: str) -> DataFrame:
        hash_expr = f"pmod(xxhash64(point), {axis}) as {axis}"
        replicate_expr = f"explode(sequence(0, {other} - 1)) as {other}"
        return side.selectExpr(*pair_keys, "point", hash_expr, replicate_expr).select(
            F.struct(*pair_keys, "rows", "columns"), "point"
        )

    left = assign_tiles(tiled.filter("is_a"), "rows", "columns").toDF("tile", "point")
    right = assign_tiles(tiled.filter("not is_a"), "columns", "rows").toDF(
        "other_tile", "other"
    )
    matches = left.join(
        right,
        (F.col("tile") == F.col("other_tile")) & grid.close("point", "other"),
        "left_semi",
    )
    return matches.select("tile.node_a", "tile.node_b").distinct()


def _cluster_core_cells(cores: DataFrame, grid: _Grid) -> DataFrame:
    """Return a materialized (cell, n, cluster) table for the cells that contain core points."""
    cell_stats = materialize(_summarize_cells(cores, grid))
    left, right = (
        cell_stats.select("cell", F.struct(*cell_stats.columns).alias(side))
        for side in "ab"
    )
    # Half of the offsets cover each cell pair exactly once, and the zero offset keeps isolated cells in the graph.
    forward_offsets = [
        offset for offset in grid.offsets if offset >= (0,) * len(offset)
    ]
    adjacent = grid.around(left, forward_offsets).join(right, "cell")
    pairs = adjacent.filter(grid.boxes_close(("a.low", "a.high"), ("b.low", "b.high")))
    is_linked = F.exists(
        "a.outermost",
        lambda point: F.exists("b.outermost", lambda other: grid.close(point, other)),
    )
    verified_edges = _verify_cell_links(pairs.filter(~is_linked), cores, grid)
    edges = pairs.filter(is_linked).select("a.node", "b.node").union(verified_edges)
    clustered = cell_stats.join(connected_components(edges), "node")
    return materialize(
        clustered.select("cell", "n", F.col("component").alias("cluster"))
    )


def _find_sparse_cell_neighbours(
    points: DataFrame, grid: _Grid, min_points: int
) -> DataFrame:
    """Return (seeker, point_id, weight) for each neighbour of a query point (`seeker`) in a sparse cell.

    Each nearby cell contains only a few query points, so the output grows linearly with the number of points.
    """
    sparse_cells = (
        points.groupBy("cell")
        .agg(F.sum("weight").alias("n"))
        .filter(F.col("n") < min_points)
    )
    query_points = points.join(sparse_cells, "cell").selectExpr(
        "cell", "point_id as seeker", "point as origin"
    )
    neighbours = (
        grid.around(query_points, grid.offsets)
        .join(points, "cell")
        .filter(grid.close("origin", "point"))
    )
    return neighbours.select("seeker", "point_id", "weight")


def _kind(is_core: Column) -> Column:
    return (
        F.when(is_core, "core")
        .when(all_present("cluster"), "border")
        .otherwise("noise")
        .alias("kind")
    )


def dbscan(
    df: DataFrame, key: str, columns: Sequence[str], radius: float, min_points: int
) -> DataFrame:
    """Run DBSCAN and return (key, kind, cluster) for each row with finite coordinates.

    A 'core' point has at least `min_points` points within the radius, including itself. Its cluster ID is the minimum
    key among the core points connected to it. A 'border' point takes the minimum cluster ID of its core neighbours.
    All other points are 'noise' and have a null cluster. Above three dimensions, a range join replaces the grid.
    """
    if len(columns) > MAX_GRID_DIMENSIONS:
        rows = df.filter(all_present(*map(finite, columns))).select(
            key, F.array(*columns).alias("_coordinates")
        )
        return dbscan_rows(rows, key, "_coordinates", [radius], [min_points]).select(
            key, "kind", "cluster"
        )
    grid = _Grid(len(columns), float(radius))
    point = grid.pack(F.col(name).cast("double") for name in columns)
    rows = df.filter(all_present(*map(finite, columns))).select(
        key, point.alias("point")
    )
    distinct = rows.groupBy("point").agg(
        F.min(key).alias("point_id"), F.count("*").alias("weight")
    )
    points = materialize(distinct.withColumn("cell", grid.cell_of("point")))
    neighbours = materialize(_find_sparse_cell_neighbours(points, grid, min_points))
    non_core = (
        neighbours.groupBy("seeker")
        .agg(F.sum("weight").alias("n"))
        .filter(F.col("n") < min_points)
        .select("seeker")
    )

    cores = materialize(points.join(non_core.toDF("point_id"), "point_id", "left_anti"))
    clustered = join_skewed_lookup(
        cores, _cluster_core_cells(cores, grid), ["cell"], "n", "inner"
    )
    clustered = clustered.select("point_id", "cluster")
    borders = (
        neighbours.join(non_core, "seeker")
        .join(clustered, "point_id")
        .groupBy("seeker")
        .agg(F.min("cluster"))
    )
    labels = clustered.withColumn("is_core", F.lit(True)).union(
        borders.withColumn("is_core", F.lit(False))
    )
    labelled = points.join(labels, "point_id", "left").select(
        "point", "weight", _kind(F.col("is_core")), "cluster"
    )
    return join_skewed_lookup(
        rows, materialize(labelled), ["point"], "weight", "inner"
    ).drop("point", "weight")


def _find_hamming_neighbours(points: DataFrame) -> DataFrame:
    """Return (point_id, neighbour) for binary vectors at Hamming distance 1, found by clearing each set bit in turn."""
    items = F.expr("filter(sequence(0, size(vector) - 1), index -> vector[index] != 0)")
    itemsets = points.select("point_id", items.alias("items"))
    subsets_expr = (
        "explode(transform(items, item -> array_remove(items, item))) as items"
    )
    pairs = itemsets.selectExpr("point_id as larger", subsets_expr).join(
        itemsets, "items"
    )
    return pairs.selectExpr(
        "stack(2, larger, point_id, point_id, larger) as (point_id, neighbour)"
    )


def dbscan_indicators(points: Points, min_points: Sequence[int]) -> DataFrame:
    """Run DBSCAN with radius 1 on binary vectors of any length.

    Return one row per point and `min_points` value, with its kind and cluster. At this radius, neighbours are equal or
    differ in one item, so a point has at most one distinct neighbour per item.
    """
    table = points.table
    self_loops = table.select("point_id", F.col("point_id").alias("neighbour"))
    neighbours = materialize(_find_hamming_neighbours(table).union(self_loops))
    neighbourhoods = neighbours.join(
        table.selectExpr("point_id as neighbour", "weight"), "neighbour"
    ).groupBy("point_id")
    thresholds = F.explode(F.lit(list(min_points)))
    neighbourhoods = neighbourhoods.agg(F.sum("weight").alias("crowd")).withColumn(
        "min_points", thresholds
    )
    # Give each `min_points` value its own copy of the graph, so one connected components run covers all values.
    cores = materialize(
        neighbourhoods.filter("crowd >= min_points").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    core_neighbours = neighbours.join(
        cores.selectExpr("min_points", "point_id as neighbour", "node as target"),
        "neighbour",
    )
    edges = core_neighbours.join(cores, ["min_points", "point_id"]).select(
        "node", "target"
    )
    members = cores.join(connected_components(edges), "node")
    cluster_ids = materialize(
        members.groupBy("component").agg(
            F.min("point_id").alias("cluster"), F.count("*").alias("n")
        )
    )
    core_labels = join_skewed_lookup(
        members, cluster_ids, ["component"], "n", "inner"
    ).selectExpr("node as target", "cluster")
    labels = (
        core_neighbours.join(core_labels, "target")
        .groupBy("min_points", "point_id")
        .agg(
            F.min("cluster").alias("cluster"),
            F.bool_or(F.col("point_id") == F.col("neighbour")).alias("is_core"),
        )
    )
    labelled = table.withColumn("min_points", thresholds).join(
        labels, ["min_points", "point_id"], "left"
    )
    return labelled.select(
        *table.columns, "min_points", _kind(F.col("is_core")), "cluster"
    )
