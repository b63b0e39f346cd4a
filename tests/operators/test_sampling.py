import numpy as np
import pytest

from statloom.operators import sampling
from tests.support import rows, to_pandas


@pytest.fixture
def labelled(spark):
    return spark.range(6000).selectExpr(
        "id", "if(id % 50 = 0, null, id % 3 = 0) as label"
    )


def test_split_is_stratified_and_depends_only_on_seed_and_key(labelled):
    def split(df, seed):
        return to_pandas(
            sampling.train_test_split(df, "id", "label", 0.3, 5, seed), "id"
        )

    actual = split(labelled, 0)
    for _, group in actual.groupby("label", dropna=False):
        assert abs(group.is_test.sum() - 0.3 * len(group)) <= 2 * len(group) ** 0.5 + 1
        fold_sizes = group.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
    assert actual.fold.isna().equals(actual.is_test)
    assert actual.equals(split(labelled.repartition(7), 0))
    assert not actual.equals(split(labelled, 1))


@pytest.mark.parametrize("n", [0, 3, 10, 23])
def test_contiguous_folds_assigns_remainder_to_first_folds(spark, n):
    keys_by_fold = np.array_split(np.arange(n) * 7, 5)
    expected = [
        (key, fold) for fold, keys in enumerate(keys_by_fold, 1) for key in keys
    ]
    assert (
        rows(sampling.contiguous_folds(spark.range(0, 7 * n, 7), "id", 5)) == expected
    )


def test_bootstrap_approximates_sampling_with_replacement(labelled):
    sample_pdf = to_pandas(sampling.bootstrap(labelled, "id", 0), "id", "copy_no")
    draw_counts = sample_pdf.groupby("id").copy_no.agg(["max", "size"])
    n = 6000
    assert (draw_counts["max"] == draw_counts["size"]).all()
    assert abs(len(sample_pdf) - n) < 4 * n**0.5
    assert [n - len(draw_counts), (draw_counts["size"] == 1).sum()] == pytest.approx(
        [0.368 * n] * 2, abs=3 * n**0.5
    )
    assert sample_pdf.equals(
        to_pandas(sampling.bootstrap(labelled.repartition(7), "id", 0), "id", "copy_no")
    )
    assert not sample_pdf.equals(
        to_pandas(sampling.bootstrap(labelled, "id", 1), "id", "copy_no")
    )
