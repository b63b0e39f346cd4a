from statistics import NormalDist

import numpy as np
import pytest

from statloom.functions.distributions import t_critical
from statloom.operators import regression
from tests.support import rows, to_pandas

RNG = np.random.default_rng(0)
N = 40
X = RNG.normal(size=(N, 3)) * [1, 100, 0.01] + [0, 5000, 1]
Y = X @ [2, 0.01, 0] + RNG.normal(size=N)
DESIGN = np.column_stack([np.ones(N), X])


def least_squares(design, y):
    coefficients = np.linalg.lstsq(design, y)[0]
    return coefficients, y - design @ coefficients


@pytest.fixture
def df(table):
    records = [(i, Y[i], *X[i]) for i in range(N)] + [
        (-1, None, 1.0, 1.0, 1.0),
        (-2, 1.0, 1.0, 1.0, None),
    ]
    return table("id int, y double, a double, b double, c double", *records)


def test_coefficients_and_standard_errors(spark, df):
    actual = to_pandas(
        regression.coefficient_table(
            spark, regression.fit_ols(df, "y", ["a", "b", "c"])
        )
    )
    coefficients, residuals = least_squares(DESIGN, Y)
    std_errors = np.sqrt(
        residuals @ residuals / (N - 4) * (np.linalg.pinv(DESIGN) ** 2).sum(axis=1)
    )
    assert list(actual.term) == ["intercept", "a", "b", "c"] and set(actual.n) == {N}
    assert actual.coefficient.values == pytest.approx(coefficients, rel=1e-8)
    assert actual.std_error.values == pytest.approx(std_errors, rel=1e-8)
    assert actual.ci_high.values == pytest.approx(
        coefficients + 2.028094001 * std_errors, rel=1e-8
    )
    assert [t_critical(1 - p, N - 4) for p in actual.p_value[[0, 3]]] == pytest.approx(
        actual.t[[0, 3]].abs()
    )


def test_influence_matches_leave_one_out_refits(df):
    actual = to_pandas(
        regression.influence(df, "id", regression.fit_ols(df, "y", ["a", "b", "c"])),
        "id",
    )
    coefficients, residuals = least_squares(DESIGN, Y)
    assert actual.residual.values == pytest.approx(residuals, abs=1e-9)
    assert actual.leverage.values == pytest.approx(
        np.diag(DESIGN @ np.linalg.pinv(DESIGN))
    )
    for row in actual.itertuples():
        loo_coefficients, loo_residuals = least_squares(
            np.delete(DESIGN, row.id, axis=0), np.delete(Y, row.id)
        )
        fitted_diff = DESIGN @ (coefficients - loo_coefficients)
        assert row.cooks_distance == pytest.approx(
            fitted_diff @ fitted_diff / 4 / (residuals @ residuals / (N - 4))
        )
        assert row.studentized == pytest.approx(
            row.residual
            / np.sqrt(loo_residuals @ loo_residuals / (N - 5) * (1 - row.leverage))
        )


def test_studentized_residual_is_null_when_leverage_is_one(table):
    df = table("id int, y int, x int", (1, 1, 0), (2, 2, 0), (3, 4, 0), (4, 9, 1))
    row = (
        regression.influence(df, "id", regression.fit_ols(df, "y", ["x"]))
        .where("id = 4")
        .first()
    )
    assert (row.leverage, row.studentized, row.cooks_distance) == (
        pytest.approx(1),
        None,
        None,
    )


def test_residual_quantiles(df):
    actual = to_pandas(
        regression.residual_quantiles(
            df, "id", regression.fit_ols(df, "y", ["a", "b", "c"])
        ),
        "place",
    )
    residuals = least_squares(DESIGN, Y)[1]
    z_scores = np.sort(residuals / residuals.std())
    assert actual.sample_quantile.values == pytest.approx(z_scores)
    assert actual.normal_quantile.values == pytest.approx(
        [NormalDist().inv_cdf(i / (N + 1)) for i in range(1, N + 1)]
    )
    assert (actual.skewness[0], actual["kurtosis"][0]) == pytest.approx(
        (np.mean(z_scores**3), np.mean(z_scores**4))
    )


def test_nested_models_are_fitted_on_same_rows(df):
    reduced, full = regression.compare_nested(df, "y", [["a"], ["b", "c"]]).collect()
    rss = [np.sum(least_squares(DESIGN[:, : k + 1], Y)[1] ** 2) for k in (1, 3)]
    f_stat = (rss[0] - rss[1]) / 2 / (rss[1] / (N - 4))
    log_likelihood = sum(
        np.log(NormalDist(0, (rss[1] / N) ** 0.5).pdf(r))
        for r in least_squares(DESIGN, Y)[1]
    )
    assert (reduced.n, reduced.rss, reduced.nested_f, reduced.nested_p) == (
        N,
        pytest.approx(rss[0]),
        None,
        None,
    )
    assert (full.nested_f, full.nested_p) == pytest.approx(
        (f_stat, (1 + 2 * f_stat / (N - 4)) ** (2 - N / 2)), rel=1e-9
    )
    assert full.adj_r2 == pytest.approx(1 - rss[1] / (N - 4) / Y.var(ddof=1))
    assert (full.aic, full.bic) == pytest.approx(
        (8 - 2 * log_likelihood, 4 * np.log(N) - 2 * log_likelihood)
    )


@pytest.mark.parametrize(
    "change",
    [
        "c = 0.1d",
        "c = 3 * a - b",
        "y = a + b / 7",
        "y = 0.1d",
        "y = if(id < 4, y, null)",
    ],
)
def test_fit_ols_returns_none_for_collinear_features_or_perfect_fit(spark, df, change):
    name, expression = change.split(" = ")
    degenerate_df = df.selectExpr(
        *[
            f"{expression} as {name}" if column == name else column
            for column in df.columns
        ]
    )
    assert regression.fit_ols(degenerate_df, "y", ["a", "b", "c"]) is None
    assert (
        rows(regression.coefficient_table(spark, None))
        == rows(regression.influence(degenerate_df, "id", None))
        == []
    )


def test_trend_lines_of_degenerate_groups(table):
    points = {
        "line": [(1, 2), (2, 3), (3, 5), (4, 6)],
        "level": [(1, 7), (2, 7)],
        "upright": [(1, 1), (1, 2)],
    }
    df = table(
        "g string, x double, y double",
        *[(g, *point) for g in points for point in points[g]],
    )
    assert rows(regression.trend_lines(df, ["g"], "y", "x")) == [
        ("level", 2, 0.0, 7.0, None),
        ("line", 4, pytest.approx(1.4), pytest.approx(0.5), pytest.approx(0.98)),
        ("upright", 2, None, None, None),
    ]
