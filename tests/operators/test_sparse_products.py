import numpy as np
import pytest

from statloom.operators.sparse import bands, pca
from statloom.operators.sparse.matrix import build_sparse_indicators
from statloom.workspace import create_local_df
from tests.support import to_pandas

DENSE = (np.random.default_rng(0).random((120, 160)) < 0.1).astype(float)
DENSE[-1] = DENSE[0]
VECTORS = np.random.default_rng(1).normal(size=(120, 3))


@pytest.fixture(scope="module")
def scattered(spark):
    """Yield a matrix of many sparse tiles partitioned across all cores, and a DataFrame of vectors to multiply."""
    pairs_df = create_local_df(spark, np.argwhere(DENSE).tolist(), "who int, what int")
    vectors_df = create_local_df(
        spark, enumerate(VECTORS.tolist()), "number bigint, values array<double>"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bands, "ONES_PER_TASK", 1)
        yield build_sparse_indicators(pairs_df, "who", "what", side=4), vectors_df


def test_product_shuffles_partial_sums_per_band_not_per_tile(scattered):
    matrix, vectors_df = scattered
    vector_blocks, (entities, items) = matrix.slabs(vectors_df), matrix._sides
    partial_sums = (
        matrix._item_parts(vector_blocks, np.asarray, items.bands.task)
        .values()
        .collect()
    )
    assert (
        sum(sums.size for _, sums in partial_sums)
        <= entities.bands.count * matrix.n_items * VECTORS.shape[1]
    )
    actual = to_pandas(matrix.per_item(vector_blocks, np.asarray), "name")["values"]
    assert np.vstack(actual) == pytest.approx(DENSE.T @ VECTORS)


def test_larger_matrix_increases_band_width_not_band_count():
    plans = [
        bands.Bands.plan(4096, axis_size, 30 * axis_size, cores=12)
        for axis_size in (10**5, 10**6, 7 * 10**6)
    ]
    assert {(plan.count, plan.tasks) for plan in plans} == {(2, 12)}
    assert (
        bands.Bands.plan(4096, 10**9, 10**10, cores=12).span * 4096 <= bands.BAND_PLACES
    )


def test_duplicate_entities_get_identical_products_across_bands(scattered):
    matrix, vectors_df = scattered
    vector_blocks = matrix.slabs(vectors_df)
    for _ in range(2):
        vector_blocks = matrix.step(vector_blocks, np.asarray, lambda old, new: new)
    actual = np.vstack(
        to_pandas(matrix.per_entity(vector_blocks, np.asarray), "name")["values"]
    )
    assert actual == pytest.approx(
        DENSE @ DENSE.T @ DENSE @ DENSE.T @ VECTORS
    ) and list(actual[0]) == list(actual[-1])
    vector_blocks.blocks.unpersist(blocking=True)
    assert (
        np.vstack(
            to_pandas(matrix.per_entity(vector_blocks, np.asarray), "name")["values"]
        )
        == actual
    ).all()


def test_dense_blocks_are_shuffled_without_indices_in_requested_precision(scattered):
    matrix, vectors_df = scattered
    vector_blocks, (entities, items) = matrix.slabs(vectors_df), matrix._sides
    partial_sums = (
        matrix._item_parts(vector_blocks, np.float32, items.bands.task)
        .values()
        .collect()
    )
    shuffle_bytes = sum(
        getattr(indices, "nbytes", 0) + sums.nbytes for indices, sums in partial_sums
    )
    assert shuffle_bytes <= 4 * entities.bands.count * matrix.n_items * VECTORS.shape[1]


@pytest.mark.parametrize(
    "kinds, precisions", [(30, {np.float32, np.float64}), (2, {np.float64})]
)
def test_components_are_unchanged_when_residuals_are_shuffled_as_float32(
    spark, monkeypatch, kinds, precisions
):
    def compute_coordinates():
        return np.abs(
            np.vstack(
                to_pandas(pca.sparse_components(matrix, 2).coordinates(), "name")[
                    "values"
                ]
            )
        )

    def spy_on_step(matrix, vector_blocks, probe, update):
        dtypes_used.append(probe(vector_blocks.blocks.values().first()).dtype.type)
        return original_step(matrix, vector_blocks, probe, update)

    pairs_df = create_local_df(
        spark, np.argwhere(DENSE[np.arange(60) % kinds]).tolist(), "who int, what int"
    )
    matrix = build_sparse_indicators(pairs_df, "who", "what")
    expected = compute_coordinates()
    original_step = type(matrix).step
    dtypes_used = []
    monkeypatch.setattr(pca, "LARGE_ONES", 0, raising=False)
    monkeypatch.setattr(type(matrix), "step", spy_on_step)
    assert compute_coordinates() == pytest.approx(expected, abs=1e-5)
    assert set(dtypes_used) == precisions and dtypes_used[-1] is np.float64
