import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.operators.sparse.kmeans import sparse_kmeans
from statloom.operators.sparse.matrix import build_sparse_indicators
from statloom.operators.sparse.pca import sparse_components
from statloom.workspace import create_local_df
from tests import brute_force
from tests.support import rows, run_concurrently, to_pandas

RNG = np.random.default_rng(0)
ROW_GROUPS = RNG.integers(0, 3, 150)
# Skewed on both axes: every entity has item 0, and entity 0 has every item.
DENSE = RNG.random((150, 90)) < np.where(
    ROW_GROUPS[:, None] == np.arange(90) % 3, 0.25, 0.1
)
DENSE[0] = DENSE[:, 0] = True


def to_sparse_matrix(spark, dense, tile_size):
    pairs = [(f"e{entity:03}", int(item)) for entity, item in np.argwhere(dense)]
    edge_case_pairs = [*pairs[:5], (None, 1), ("nothing", None)]
    return build_sparse_indicators(
        create_local_df(spark, pairs + edge_case_pairs, "who string, what int"),
        "who",
        "what",
        tile_size,
    )


def collect_matrix(df):
    return np.vstack(to_pandas(df, "name")["values"])


@pytest.fixture(scope="module")
def fitted(spark):
    """Fit PCA and k-means on the test matrices concurrently and return a result lookup by case name."""
    wide_df = spark.range(200_000).selectExpr(
        "id % 2000", "if(id < 100000, id, id % 4 + pmod(xxhash64(id), 200) * 4)"
    )
    cases = {
        "tiled": (lambda: to_sparse_matrix(spark, DENSE, 64), 3, 1e-4),
        "three vectors": (
            lambda: to_sparse_matrix(spark, np.eye(3)[[0, 0, 1, 2, 2]], 2),
            5,
            0.01,
        ),
        "one vector": (lambda: to_sparse_matrix(spark, np.ones((3, 2)), 64), 2, 0.01),
        "wide": (
            lambda: build_sparse_indicators(
                wide_df.toDF("who", "what"), "who", "what", 20_000
            ),
            4,
            0.05,
        ),
    }

    def fit_case(name):
        build_matrix, k, tolerance = cases[name]
        components = sparse_components(build_matrix(), k, tolerance)
        return components, sparse_kmeans(components, k)

    futures = run_concurrently(fit_case, cases)
    return lambda name: futures[name].result()


def test_tiled_matrix_matches_dense_matrix(fitted):
    matrix = fitted("tiled")[0].matrix
    assert (
        rows(matrix.cells()) == list(map(tuple, np.argwhere(DENSE)))
        and matrix.tiles.count() == 6
    )
    assert rows(matrix.items) == [
        (item, n, item) for item, n in enumerate(DENSE.sum(axis=0))
    ]


def test_sparse_pca_matches_dense_pca(fitted):
    components, (variances, axes) = fitted("tiled")[0], brute_force.principal_axes(
        DENSE.astype(float)
    )
    loadings = collect_matrix(components.loadings())
    axes = axes[:3].T * np.sign((axes[:3].T * loadings).sum(axis=0))
    assert components.variances == pytest.approx(
        variances[:3]
    ) and loadings == pytest.approx(axes, abs=1e-3)
    assert collect_matrix(components.coordinates()) == pytest.approx(
        (DENSE - DENSE.mean(axis=0)) @ axes, abs=5e-3
    )


def test_sparse_kmeans_inertia_is_close_to_best_dense_run(fitted):
    clusters = fitted("tiled")[1]
    dense = DENSE.astype(float)
    labels = to_pandas(clusters.members(), "name").cluster.values
    assert (
        list(clusters.sizes) == list(np.bincount(labels)) and len(clusters.sizes) == 3
    )
    assert brute_force.nearest_centroid_accuracy(dense, labels) == 1
    assert clusters.inertia == pytest.approx(brute_force.inertia(dense, labels))
    assert clusters.inertia <= 1.02 * brute_force.best_kmeans_inertia(dense, 3)
    item_counts = np.array(
        [dense[labels == cluster].sum(axis=0) for cluster in range(3)]
    )
    assert rows(clusters.centres(), "cluster", "name", "takers") == [
        (*idx, n) for idx, n in np.ndenumerate(item_counts) if n
    ]


@pytest.mark.parametrize(
    "name, rank, sizes", [("three vectors", 2, [1, 2, 2]), ("one vector", 0, [3])]
)
def test_distinct_vector_count_limits_components_and_clusters(
    fitted, name, rank, sizes
):
    components, clusters = fitted(name)
    coordinates = collect_matrix(components.coordinates())
    assert (
        np.count_nonzero(components.variances) == rank
        and not coordinates[:, rank:].any()
    )
    assert (
        list(coordinates[0]) == list(coordinates[1]) and sorted(clusters.sizes) == sizes
    )


def test_recovers_true_clusters_with_100k_items(fitted):
    components, clusters = fitted("wide")
    assert (
        components.matrix.n_items == 100_000
        and components.variances[2] > 10 * components.variances[3]
    )
    assert (
        clusters.members().select("cluster", F.col("name") % 4).distinct().count()
        == len(clusters.sizes)
        == 4
    )
