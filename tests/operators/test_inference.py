from fractions import Fraction
from math import comb

import numpy as np
import pytest

from statloom.operators import inference
from statloom.operators.moments import group_moments
from statloom.operators.normality import shapiro_wilk
from tests import brute_force
from tests.support import rows


def outcomes(group, n_a, successes_a, n_b, successes_b):
    return [(group, "a", i < successes_a) for i in range(n_a)] + [
        (group, "b", i < successes_b) for i in range(n_b)
    ]


def test_two_proportions(table):
    records = (
        outcomes(1, 100, 60, 100, 40)
        + outcomes(2, 3, 3, 2, 0)
        + outcomes(3, 5, 1, 0, 0)
        + [(1, "a", None)]
    )
    results_df = inference.two_proportion_z(
        table("g int, arm string, y boolean", *records), "y", "arm", "ab", ["g"]
    )
    assert rows(results_df, "g", "z", "p_value", "rejected") == [
        (1, pytest.approx(2.886751), pytest.approx(0.003892, abs=1e-6), True),
        (2, None, None, False),
    ]


def test_pairwise_z_does_not_reject_when_statistic_is_undefined(table):
    values = {"a": [1, 2, 3], "b": [4, 5, 6], "single": [9]}
    moments_df = group_moments(
        table("g string, x int", *[(g, x) for g in values for x in values[g]]),
        ["g"],
        "x",
    )
    results_df = inference.pairwise_z(moments_df, "g")
    assert rows(results_df, "g_a", "g_b", "z", "p_value", "rejected") == [
        ("a", "b", pytest.approx(-3.674235), pytest.approx(0.000239, abs=1e-6), True),
        ("a", "single", None, None, False),
        ("b", "single", None, None, False),
    ]
    assert rows(inference.rejection_summary(results_df)) == [(3, 1, 1 / 3)]
    assert rows(
        inference.significant_pairs(moments_df, "g"), "g_a", "g_b", "significant_share"
    ) == [("a", "b", 1 / 3)]


@pytest.mark.parametrize("band_size", [1, 7, 256])
def test_band_join_matches_exhaustive_pairwise_rejections(table, band_size):
    rng = np.random.default_rng(0)
    group_stats = zip(
        rng.integers(2, 50, 90).tolist(),
        rng.integers(0, 40, 90) / 4,
        rng.integers(0, 4, 90) * 1.0,
    )
    edge_case_rows = (
        ("lone", 1, 3.0, None),
        ("not a number", 5, np.nan, np.nan),
        (None, 5, 99.0, 1.0),
    )
    regular_rows = [(f"g{i}", *stats) for i, stats in enumerate(group_stats)]
    moments_df = table(
        "g string, n bigint, mean double, sd double", *regular_rows, *edge_case_rows
    )
    expected = rows(inference.pairwise_z(moments_df, "g").filter("rejected"))
    actual = rows(inference.significant_pairs(moments_df, "g", band_size=band_size))
    assert (
        actual == [(*row, len(expected) / (93 * 92 / 2)) for row in expected]
        and 1000 < len(actual) < 3900
    )


def test_welch_has_fewer_degrees_of_freedom(table):
    df = table("arm string, x int", ("a", 1), ("a", 2), ("a", 3), ("b", 5), ("b", 5))
    welch = inference.two_sample_t(df, "x", "arm", "ab", welch=True).first()
    p_value_two_dof = 1 - abs(welch.t) / (2 + welch.t**2) ** 0.5
    assert (welch.t, welch.p_value) == pytest.approx((-(27**0.5), p_value_two_dof))
    assert inference.two_sample_t(df, "x", "arm", "ab").first().p_value < welch.p_value


def test_one_sample_z_with_zero_or_undefined_variance(table):
    results_df = inference.one_sample_z(
        table("g int, x double", (1, 0.1), *[(2, 0.1)] * 7), "x", 4.5, ["g"]
    )
    assert rows(results_df, "sd", "z", "rejected", "abnormal") == [
        (None, None, False, 0),
        (0.0, None, False, 0),
    ]


@pytest.mark.parametrize("count_ties", [False, True])
def test_permutation_test_approximates_exact_p_value(table, count_ties):
    cases = [
        (3, 2, 3, 1),
        (10, 3, 20, 6),
        (40, 25, 55, 24),
        (5, 0, 4, 0),
        (1, 1, 1, 0),
        (700, 200, 900, 230),
    ]
    df = table(
        "g int, arm string, y boolean",
        *[row for g, case in enumerate(cases) for row in outcomes(g, *case)],
    )
    actual = rows(
        inference.permutation_test(df, "y", "arm", "ab", ["g"], count_ties=count_ties),
        "g",
        "p_value",
    )
    for (n_a, successes_a, n_b, successes_b), (_, p_value) in zip(
        cases, actual, strict=True
    ):
        successes = successes_a + successes_b
        diffs = [
            abs(Fraction(k, n_a) - Fraction(successes - k, n_b))
            for k in range(successes + 1)
        ]
        extreme_counts = [
            k
            for k, diff in enumerate(diffs)
            if diff > diffs[successes_a] or (count_ties and diff == diffs[successes_a])
        ]
        exact_p_value = sum(
            comb(n_a, k) * comb(n_b, successes - k) for k in extreme_counts
        ) / comb(n_a + n_b, successes)
        assert p_value == pytest.approx(exact_p_value, abs=0.02)
    repartitioned_result = inference.permutation_test(
        df.repartition(5), "y", "arm", "ab", ["g"], count_ties=count_ties
    )
    assert rows(repartitioned_result, "g", "p_value") == actual


def run_shapiro_wilk(table, groups):
    records = [(name, float(x)) for name, values in groups.items() for x in values]
    df = table(
        "id int, g string, x double",
        *[(row_id, *record) for row_id, record in enumerate(records)],
    )
    return {row.g: row for row in shapiro_wilk(df, "x", "id", ["g"]).collect()}


def test_shapiro_wilk_on_known_and_degenerate_samples(table):
    # The first sample is the weights of eleven men from Shapiro and Wilk (1965).
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    actual = run_shapiro_wilk(
        table,
        {
            "men": weights,
            "line": [1, 2, 3],
            "three": [1, 2, 4],
            "two": [1, 2],
            "flat": [0.1] * 9,
        },
    )
    assert (actual["men"].w, actual["men"].p_value) == pytest.approx(
        (0.78881, 0.006704), abs=1e-5
    )
    assert (actual["line"].w, actual["line"].p_value) == pytest.approx((1, 1))
    assert (actual["three"].w, actual["three"].p_value) == pytest.approx(
        (0.96429, 0.6369), abs=1e-4
    )
    assert [tuple(actual[name])[2:] for name in ("two", "flat")] == [
        (None, None, None)
    ] * 2


def test_shapiro_wilk_across_sample_sizes(table):
    rng = np.random.default_rng(0)
    groups = {str(n): rng.normal(size=n).round(1) for n in (4, 5, 6, 7, 12, 100, 5001)}
    actual = run_shapiro_wilk(table, groups)
    for name, values in groups.items():
        assert actual[name].w == pytest.approx(
            brute_force.shapiro_wilk_statistic(values), rel=1e-9
        )
        assert (actual[name].p_value is None) == (len(values) > 5000)


def test_shapiro_wilk_p_values_are_uniform_for_normal_data(table):
    rng = np.random.default_rng(0)
    actual = run_shapiro_wilk(
        table,
        {f"{n} {trial}": rng.normal(size=n) for n in (5, 30) for trial in range(1000)},
    )
    for n in (5, 30):
        p_values = [row.p_value for row in actual.values() if row.n == n]
        assert np.quantile(p_values, [0.05, 0.5, 0.9]) == pytest.approx(
            [0.05, 0.5, 0.9], abs=0.04
        )
