import numpy as np
import pytest

from statloom.operators.clustering.products import TiledGraph
from statloom.operators.clustering.spectral import leading_eigenvectors
from tests.support import to_pandas


def tiled(table, matrix, points_per_tile):
    """Build a TiledGraph that multiplies by the given matrix, with its edges spread across partitions."""
    edges = [
        (int(source), int(target), matrix[target, source])
        for target, source in zip(*np.nonzero(matrix))
    ]
    edges_df = table(
        "number bigint, neighbour bigint, factor double", *edges
    ).repartition(3)
    return TiledGraph.of(edges_df, len(matrix), points_per_tile)


def collect_matrix(vectors_df):
    pdf = to_pandas(vectors_df, "number")
    assert list(pdf.number) == list(range(len(pdf)))
    return np.vstack(pdf.vector)


@pytest.mark.parametrize("tile_points", [7, 4096])
def test_chained_products_match_dense_products_with_hub_node(table, tile_points):
    rng = np.random.default_rng(0)
    matrix = rng.random((150, 150)) * (rng.random((150, 150)) < 0.6)
    vectors = rng.normal(size=(150, 3))
    matrix[11], matrix[:, 11] = 0.5, 0.25
    vectors_df = table(
        "number bigint, vector array<double>", *enumerate(vectors.tolist())
    )
    shifted_product = matrix @ vectors - 0.3 * vectors
    actual = collect_matrix(
        tiled(table, matrix, tile_points).multiplied(vectors_df, [0.3])
    )
    assert actual == pytest.approx(
        np.hstack([matrix @ shifted_product, shifted_product])
    )


def test_leading_eigenvectors_across_tiles_match_dense_solution(table):
    rng = np.random.default_rng(1)
    labels = np.arange(90) % 3
    affinity = rng.random((90, 90)) * np.where(
        labels[:, None] == labels, 1 + labels, 0.05
    )
    affinity += affinity.T
    matrix = affinity / np.sqrt(np.outer(affinity.sum(axis=0), affinity.sum(axis=0)))
    actual = collect_matrix(leading_eigenvectors(tiled(table, matrix, 32), 3))
    expected = np.linalg.eigh(matrix)[1][:, :-4:-1]
    assert np.abs(actual[:, :3].T @ expected) == pytest.approx(np.eye(3), abs=1e-2)
