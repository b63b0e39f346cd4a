import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.operators.clustering import components, density, exemplars
from statloom.operators.clustering.components import connected_components
from statloom.operators.clustering.exemplars import exemplar_clusters
from statloom.operators.clustering.silhouette import (
    mean_squared_silhouette,
    silhouettes,
)
from tests import brute_force
from tests.support import rows, to_pandas

RNG = np.random.default_rng(0)
TRUE_LABELS = np.repeat(np.arange(4), 60)
BLOBS = (
    np.array([[0, 0], [9, 0], [0, 9], [9, 9]])[TRUE_LABELS]
    + RNG.normal(size=(240, 2)) * 0.6
)
# A third of these rows are duplicates of a single point.
SKEWED_POINTS = np.vstack([RNG.lognormal(size=(400, 2)), np.ones((200, 2))])
RING = np.repeat([0, 1], 150)
ANGLE = np.linspace(0, 4 * np.pi, 300)
RINGS = (1 + 3 * RING[:, None]) * np.column_stack([np.cos(ANGLE), np.sin(ANGLE)])
OVERLAPPING_BLOBS = 2 * RNG.normal(size=(6, 4))[RNG.integers(0, 6, 5200)] + RNG.normal(
    size=(5200, 4)
)


def is_same_partition(left, right):
    return len(set(zip(left, right))) == len(set(left)) == len(set(right))


def knn_recall(matrix, graph, k):
    adjacency_pdf = to_pandas(graph.table, "number")
    neighbours_by_id = dict(
        zip(
            adjacency_pdf.point_id,
            adjacency_pdf.point_id.values[np.vstack(adjacency_pdf.neighbours)],
        )
    )
    assert len(neighbours_by_id) == len(matrix) and all(
        len(set(neighbours) - {point_id}) == k
        for point_id, neighbours in neighbours_by_id.items()
    )
    squared_distances = (((matrix - point) ** 2).sum(axis=1) for point in matrix[:500])
    return np.mean(
        [
            row[neighbours_by_id[point_id]] <= np.sort(row)[k]
            for point_id, row in enumerate(squared_distances)
        ]
    )


@pytest.mark.parametrize("last_task_edges", [0, 10**6])
def test_connected_components_on_long_chains_and_star_graph(
    spark, monkeypatch, last_task_edges
):
    monkeypatch.setattr(components, "LAST_TASK_EDGES", last_task_edges)
    permuted_id_expr = "id * 7919 % 3001"
    chain_edges = (
        spark.range(3000)
        .where("id % 1000 != 999")
        .selectExpr(permuted_id_expr, "(id + 1) * 7919 % 3001")
    )
    star_edges = spark.range(4000, 5500).selectExpr("id", "5000L")
    nodes_by_component = (
        to_pandas(connected_components(chain_edges.union(star_edges)))
        .groupby("component")
        .node
    )
    assert sorted(nodes_by_component.size()) == [1000, 1000, 1000, 1500]
    assert list(nodes_by_component.min()) == list(nodes_by_component.min().index)


@pytest.mark.parametrize(
    "dimensions, radius, min_points",
    [(1, 0.02, 3), (2, 0.3, 5), (3, 0.6, 8), (5, 1.4, 6)],
)
def test_dbscan_matches_brute_force(table, monkeypatch, dimensions, radius, min_points):
    monkeypatch.setattr(density, "POINTS_PER_TILE", 2)
    rng = np.random.default_rng(dimensions)
    matrix = np.vstack(
        [rng.normal(size=(700, dimensions)) * 1.5, np.full((300, dimensions), -0.0)]
    )
    ids = rng.permutation(len(matrix)).tolist()
    columns = list("abcde"[:dimensions])
    invalid_rows = [(-1, *[None] * dimensions), (-2, *[np.nan] * dimensions)]
    df = table(
        "id bigint, " + ", ".join(f"{name} double" for name in columns),
        *zip(ids, *matrix.T),
        *invalid_rows,
    )
    actual = {
        key: tuple(rest)
        for key, *rest in rows(density.dbscan(df, "id", columns, radius, min_points))
    }
    assert actual == brute_force.dbscan(ids, matrix, radius, min_points)
    assert {kind for kind, _ in actual.values()} == {"core", "border", "noise"}


@pytest.mark.parametrize("gap, clusters", [(0.70, 1), (0.72, 2)])
def test_dbscan_merges_cells_connected_only_by_interior_points(
    table, monkeypatch, gap, clusters
):
    monkeypatch.setattr(density, "POINTS_PER_TILE", 1)
    wedge = np.array(
        [[-0.34, 0.34], [0.34, -0.34], [0.28, 0.3], [0.3, 0.28], [0.3, 0.3]]
    )
    matrix = np.vstack([wedge, 0.3 + gap + (0.3 - wedge) / 20])
    df = table("id bigint, a double, b double", *zip(range(10), *matrix.T))
    assert (
        density.dbscan(df, "id", ["a", "b"], radius=1, min_points=2)
        .select("cluster")
        .distinct()
        .count()
        == clusters
    )


def test_silhouettes_across_tiles_with_duplicates_singletons_and_noise(table):
    matrix = np.vstack([SKEWED_POINTS[380:420], [[50.0, 50.0]]])
    labels = np.array([*(i % 7 for i in range(20)), *[3] * 20, 99])
    points = [
        (i, matrix[i].tolist(), 20 if i == 20 else 1, labels[i])
        for i in (*range(21), 40)
    ]
    df = table(
        "point_id int, vector array<double>, weight bigint, cluster bigint",
        *points,
        (-1, [0.0, 0.0], 5, None),
    )
    actual = to_pandas(silhouettes(df, tile_size=8), "point_id")
    assert actual.silhouette.values == pytest.approx(
        brute_force.silhouettes(matrix, labels)[actual.point_id]
    )
    assert list(actual.point_id[actual.a.isna()]) == [40] and len(actual) == 22
    assert rows(silhouettes(df.withColumn("cluster", F.lit(1)))) == []
    squared_silhouette_df = mean_squared_silhouette(
        df.withColumn("k", F.lit(8)), ["k"], tile_size=3
    )
    assert rows(squared_silhouette_df) == [
        (8, pytest.approx(brute_force.silhouettes(matrix, labels, power=2).mean()))
    ]
