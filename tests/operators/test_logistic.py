import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.operators import logistic
from tests import brute_force
from tests.support import rows, to_pandas

RNG = np.random.default_rng(0)
N = 303
X = RNG.normal(size=(N, 2)) * [1, 50] + [0, 300]
Y = RNG.random(N) < brute_force.predict_logistic_proba(X, np.array([5.0, 1.5, -0.02]))


@pytest.fixture
def df(table):
    records = [(i, bool(Y[i]), *X[i]) for i in range(N)] + [
        (-1, None, 1.0, 1.0),
        (-2, True, None, 1.0),
    ]
    return table("id int, y boolean, a double, b double", *records)


def coefficients(model):
    return [model.intercept, *model.weights]


def test_fit_converges_to_regularised_optimum(df):
    for (c, _), model in logistic.fit_many(
        df, "y", ["a", "b"], [0.001, 1.0, 1e6]
    ).items():
        assert (model.n, coefficients(model)) == (
            N,
            pytest.approx(brute_force.fit_logistic(X, Y, c), rel=1e-7),
        )


def test_standardize_applies_penalty_on_z_score_scale(df):
    [model] = logistic.fit_many(df, "y", ["a", "b"], [0.01], standardize=True).values()
    scaled_coefficients = brute_force.fit_logistic(
        (X - X.mean(axis=0)) / X.std(axis=0), Y, 0.01
    )
    assert model.weights == pytest.approx(scaled_coefficients[1:] / X.std(axis=0))


def test_separable_classes_and_a_constant_feature(table):
    x = np.array([[-1000.0, 3], [-1, 3], [0, 3], [1, 3], [2, 3]])
    df = table("y boolean, a double, b double", *[(bool(a > 0), a, b) for a, b in x])
    expected = brute_force.fit_logistic(x, x[:, 0] > 0, 100.0)
    assert coefficients(
        logistic.fit_logistic(df, "y", ["a", "b"], 100.0)
    ) == pytest.approx(expected, abs=1e-6)
    assert logistic.fit_logistic(df.where("y"), "y", ["a", "b"]) is None


def test_cross_validation_excludes_held_out_fold_from_training(df):
    ranking_options = {"rank_by": "log_loss", "higher_is_better": False}
    tables = logistic.cross_validate(
        df, "id", "y", ["a", "b"], [0.001, 10.0], **ranking_options
    )
    folds = np.array_split(np.arange(N), 5)
    assert tables["scores"].count() == 10
    for c, fold, test_rows, accuracy, log_loss in rows(tables["scores"]):
        test_mask = np.isin(np.arange(N), folds[fold - 1])
        p = brute_force.predict_logistic_proba(
            X[test_mask], brute_force.fit_logistic(X[~test_mask], Y[~test_mask], c)
        )
        assert (test_rows, accuracy) == (
            test_mask.sum(),
            pytest.approx(np.mean((p > 0.5) == Y[test_mask])),
        )
        assert log_loss == pytest.approx(
            -np.log(np.where(Y[test_mask], p, 1 - p)).mean()
        )
    assert rows(tables["penalties"], "c", "best") == [(0.001, False), (10.0, True)]


def test_score_is_null_for_empty_fold_or_single_class_training_set(table):
    df = table(
        "id int, y boolean, a double", (1, True, 1.0), (2, False, 2.0), (3, False, 3.0)
    )
    metrics = {
        "accuracy": logistic.accuracy,
        "lean": lambda label, log_odds: F.avg(log_odds),
    }
    scores = to_pandas(
        logistic.cross_validate(df, "id", "y", ["a"], [1.0], measures=metrics)[
            "scores"
        ],
        "fold",
    )
    assert list(scores.test_rows) == [1, 1, 1, 0, 0]
    assert (
        list(scores.accuracy.notna())
        == list(scores.lean.notna())
        == [False, True, True, False, False]
    )


def test_classify_fits_on_training_rows_only(df):
    tables = logistic.classify(df, "id", "y", ["a", "b"])
    predictions = to_pandas(tables["predictions"], "id")
    penalties = to_pandas(tables["penalties"], "c")
    train_mask = ~predictions.is_test.values
    assert set(predictions.c) == {penalties.c[penalties.mean_score.round(12).idxmax()]}
    expected = brute_force.predict_logistic_proba(
        X, brute_force.fit_logistic(X[train_mask], Y[train_mask], predictions.c[0])
    )
    assert predictions.probability.values == pytest.approx(expected)
    is_correct = (expected > 0.5) == Y
    accuracies = [accuracy for *_, accuracy in rows(tables["accuracy"])]
    assert accuracies == pytest.approx(
        [is_correct[train_mask].mean(), is_correct[~train_mask].mean()]
    )


def test_decision_grid_spans_the_padded_range(df):
    grid = to_pandas(logistic.decision_grid(df, "y", "a", "b", steps=4), "i", "j")
    assert grid.x.unique() == pytest.approx(
        np.linspace(X[:, 0].min() - 0.5, X[:, 0].max() + 0.5, 4)
    )
    assert grid.y.unique() == pytest.approx(
        np.linspace(X[:, 1].min() - 0.5, X[:, 1].max() + 0.5, 4)
    )
    expected = brute_force.predict_logistic_proba(
        grid[["x", "y"]].values, brute_force.fit_logistic(X, Y, 1)
    )
    assert grid.probability.values == pytest.approx(expected)
