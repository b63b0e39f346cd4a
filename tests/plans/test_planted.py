"""Test queries that have no SQL equivalent, using small synthetic tables with known structure."""

from math import comb

import numpy as np
import pytest

from statloom.cli import get_entry_points
from statloom.plans.housing.sql import RENTAL_CASH_FLOWS
from tests import brute_force
from tests.plans import planted
from tests.support import read_pandas, run_concurrently, to_pandas

QUERIES = get_entry_points("query")
SLOWEST_FIRST = """
    outcome_model outcome_validation_curve retention_model retention_search outcome_feature_importance
    outcome_tree_nodes cluster_method_sweep market_kmeans_sweep market_segments market_segment_profile
    rental_running_irr investor_segments investor_segment_profile investor_elbow_curve ward_clusters spectral_clusters
    exemplar_clusters adoption_drivers review_classifier dbscan_clusters logistic_classify logistic_cross_validation
    logistic_fit decision_grid ols_summary ols_model_comparison ols_influence residual_qq permutation_test
    bootstrap_sample train_test_split
""".split()

RATING = "avg_rating_by_driver"
PREDICTORS = ["avg_dist", "surge_pct", "weekday_pct"]
PREMIUM_FEATURES = ["avg_dist", "trips_in_first_30_days"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return planted.write_all(tmp_path_factory.mktemp("planted"))


@pytest.fixture(scope="module")
def result(spark, folder):
    futures = run_concurrently(
        lambda name: to_pandas(QUERIES[name](spark, folder)), SLOWEST_FIRST
    )
    return (
        lambda name, *sort_cols: futures[name]
        .result()
        .sort_values(list(sort_cols), ignore_index=True)
    )


@pytest.fixture
def riders(folder):
    return read_pandas(folder, "riders").assign(intercept=1.0)


def test_rating_regressions_match_numpy(result, riders):
    complete_rows = riders.dropna(subset=[RATING, *PREDICTORS])
    design = complete_rows[["intercept", *PREDICTORS]]
    coefficients, (rss,), *_ = np.linalg.lstsq(design, complete_rows[RATING])
    residuals = (complete_rows[RATING] - design @ coefficients).values
    assert result("ols_summary").set_index("term").coefficient[
        design.columns
    ].values == pytest.approx(coefficients)
    assert result("ols_influence", "rider_id").residual.values == pytest.approx(
        residuals
    )
    assert result("residual_qq", "place").sample_quantile.values == pytest.approx(
        np.sort(residuals) / residuals.std()
    )
    models = result("ols_model_comparison", "k")
    assert (
        list(models.k) == [1, 3, 4]
        and models.rss[1] == pytest.approx(rss)
        and models.rss.is_monotonic_decreasing
    )


def test_premium_logistic_models_match_reference(result, riders):
    complete_rows = riders.dropna(subset=["premium_user", *PREMIUM_FEATURES])
    x = complete_rows[PREMIUM_FEATURES].values
    y = complete_rows.premium_user.values.astype(bool)
    optimum = brute_force.fit_logistic(x, y, c=1)
    fitted = result("logistic_fit").set_index("term").coefficient
    assert fitted[["intercept", *PREMIUM_FEATURES]].values == pytest.approx(optimum)
    grid = result("decision_grid")
    assert len(grid) == 10_000
    assert grid.probability.values == pytest.approx(
        brute_force.predict_logistic_proba(grid[["x", "y"]].values, optimum)
    )

    for score in result("logistic_cross_validation").itertuples():
        fold = np.array_split(np.arange(len(y)), 5)[score.fold - 1]
        model = brute_force.fit_logistic(
            np.delete(x, fold, axis=0), np.delete(y, fold), score.c
        )
        assert score.accuracy == pytest.approx(
            np.mean(
                (brute_force.predict_logistic_proba(x[fold], model) > 0.5) == y[fold]
            )
        )
    classified = result("logistic_classify", "rider_id")
    model = brute_force.fit_logistic(
        x[~classified.is_test], y[~classified.is_test], classified.c[0]
    )
    assert classified.probability.values == pytest.approx(
        brute_force.predict_logistic_proba(x, model)
    )


def test_bootstrap_and_split_preserve_source_values(result, riders):
    sample = result("bootstrap_sample")
    assert (
        len(sample.merge(riders))
        == len(sample)
        == pytest.approx(len(riders), abs=4 * len(riders) ** 0.5)
    )
    split = result("train_test_split", "rider_id")
    assert split[["rider_id", "premium_user"]].equals(
        riders[["rider_id", "premium_user"]]
    )
    assert np.ptp(split.fold[split.premium_user.eq(True)].value_counts()) <= 1


def test_dbscan_matches_reference(result, riders):
    points = riders.dropna(subset=["avg_dist", "weekday_pct"])
    expected = brute_force.dbscan(
        list(points.rider_id), points[["avg_dist", "weekday_pct"]].values, 0.5 + 1e-9, 5
    )
    actual = {
        row.rider_id: (row.kind, row.cluster_id)
        for row in result("dbscan_clusters").itertuples()
    }
    assert actual == {
        rider: (kind, -1 if cluster is None else cluster)
        for rider, (kind, cluster) in expected.items()
    }


def test_review_classifier_predicts_correct_labels(result):
    scored = result("review_classifier", "doc_id")
    assert len(scored) == 61 and scored.predicted[:60].equals(scored.positive[:60])


def test_all_clustering_methods_recover_investor_groups(result):
    ward = result("ward_clusters").query(f"k == {planted.INVESTOR_GROUPS}")
    for clusters in (result("investor_segments"), result("spectral_clusters"), ward):
        assert list(clusters.segment) == [
            int(name[0]) for name in clusters.investor_name
        ]
    assignments = result("exemplar_clusters")
    assert assignments.exemplar.str[0].equals(assignments.investor_name.str[0])
    sweep = result("cluster_method_sweep", "place").query("method == 'kmeans'")
    assert (
        sweep.silhouette.iloc[0] > 0.5
        and sweep.setting.iloc[0] >= planted.INVESTOR_GROUPS
    )


def test_investor_segment_reports(result):
    profile = result("investor_segment_profile").query("share > 0")
    assert list(profile.segment) == [int(category[0]) for category in profile.category]
    inertia_drops = -result("investor_elbow_curve", "k").set_index("k").inertia.diff()
    assert (
        inertia_drops[planted.INVESTOR_GROUPS]
        > 4 * inertia_drops[planted.INVESTOR_GROUPS + 1]
    )
