import numpy as np
import pytest

from statloom.plans.vectors import queries
from tests import brute_force
from tests.support import to_pandas, write_table

VECTORS = (
    (np.random.default_rng(0).normal(size=(30, 64)) * np.linspace(1, 3, 64))
    .astype("float32")
    .astype(float)
)
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [1.0] * 63 + [None],
    [1.0] * 63 + [np.nan],
    [np.inf] * 64,
]


def write_embeddings(path, vectors):
    return write_table(
        path,
        "embeddings",
        [dict(vec_id=i, embedding=v) for i, v in enumerate(vectors + INVALID_VECTORS)],
    )


def test_pca_ignores_invalid_vectors(spark, tmp_path):
    folder = write_embeddings(tmp_path, VECTORS.tolist())
    variances, axes = brute_force.principal_axes(VECTORS)
    projected = to_pandas(queries.pca_project(spark, folder), "vec_id")
    assert projected[["x", "y"]].values == pytest.approx(
        (VECTORS - VECTORS.mean(axis=0)) @ axes[:2].T
    )
    explained = to_pandas(queries.pca_variance(spark, folder), "component")
    assert list(explained.explained_variance) == [
        *map(pytest.approx, variances[:29]),
        *[0.0] * 35,
    ]
    assert explained.cum_share.iloc[-1] == pytest.approx(1)


def test_identical_vectors_produce_empty_projection_and_null_variance_ratios(
    spark, tmp_path
):
    folder = write_embeddings(tmp_path, [VECTORS[0].tolist()] * 2)
    assert queries.pca_project(spark, folder).isEmpty()
    assert {
        tuple(row)[1:] for row in queries.pca_variance(spark, folder).collect()
    } == {(0.0, None, None)}
