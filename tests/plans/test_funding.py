import numpy as np
import pytest

from statloom.plans.funding import companies, inputs, jobs, sql
from tests import brute_force
from tests.support import (
    assert_same_rows,
    data_dir,
    rows,
    run_concurrently,
    run_duckdb_sql,
    to_pandas,
    write_table,
)

DATA_DIR = data_dir("sf0.01")


def test_acquisitions_join_companies_on_all_shared_columns(spark, tmp_path):
    statuses = [
        ("match", "acquired"),
        ("match", "closed"),
        ("moved", "acquired"),
        ("alive", "operating"),
        (None, "ipo"),
    ]
    deals = [
        ("match", "far"),
        ("match", None),
        ("match", None),
        ("moved", "far"),
        ("alive", None),
        ("new", None),
    ]
    write_table(
        tmp_path,
        "companies",
        [dict(row_id=i, company_name=n, status=s) for i, (n, s) in enumerate(statuses)],
    )
    acquisitions = [
        dict(row_id=i, company_name=n, company_city=city, price_amount=i)
        for i, (n, city) in enumerate(deals)
    ]
    master = inputs.master(spark, write_table(tmp_path, "acquisitions", acquisitions))
    assert rows(master, "company_name", "origin", "status", "price_amount") == [
        ("alive", "companies", "operating", None),
        ("match", "both", "acquired", 1),
        ("moved", "companies", "acquired", None),
        ("new", "acquisitions", "acquired", 5),
    ]


@pytest.fixture(scope="module")
def features_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("features"))


@pytest.fixture(scope="module")
def features(spark, features_dir):
    return jobs.save_company_features(spark, DATA_DIR, features_dir)["company_features"]


def test_round_summary_reads_saved_features(spark, features, features_dir, tmp_path):
    assert_same_rows(features, run_duckdb_sql(sql.COMPANY_FEATURES, DATA_DIR))
    summary = jobs.summarise_funding_rounds(spark, features_dir, str(tmp_path))[
        "round_summary"
    ]
    assert_same_rows(summary, run_duckdb_sql(sql.ROUND_SUMMARY, DATA_DIR))


def test_outcome_models_beat_majority_baseline_on_test_set(
    spark, features, features_dir, tmp_path
):
    reports = jobs.model_outcomes(spark, features_dir, str(tmp_path))
    predictions = to_pandas(reports["predictions"])
    test_set = predictions[predictions.is_test]
    assert (
        len(predictions) == features.dropna(subset="status").count()
        and 0.26 <= predictions.is_test.mean() <= 0.34
    )
    accuracy = {
        name: (test_set[name] == test_set.status).mean()
        for name in predictions.columns[3:]
    }
    baseline = test_set.status.value_counts(normalize=True).max()
    assert min(accuracy.values()) >= baseline + 0.05
    assert dict(rows(reports["accuracy"], "model", "accuracy")) == pytest.approx(
        accuracy | {"majority": baseline}
    )
    assert (
        dict(rows(reports["class_shares"], "status", "n"))
        == predictions.status.value_counts().to_dict()
    )
    assert to_pandas(reports["confusion_matrix"]).n.sum() == 3 * len(test_set)


def test_search_evaluates_best_candidates_and_reports_validation_curves(
    spark, features, features_dir, tmp_path
):
    reports = jobs.search_outcome_settings(spark, features_dir, str(tmp_path))
    candidates = to_pandas(reports["candidates"], "candidate_no")
    curves = to_pandas(reports["curves"], "setting")
    baseline = to_pandas(features).status.value_counts(normalize=True).max()
    for name, stage in candidates.groupby("stage"):
        hyperparameters = stage[
            ["trees", "max_depth", "min_split", "min_leaf", "bootstrap"]
        ]
        assert list(stage.candidate_no) == list(
            range(1, {"random": 101, "grid": 37}[name])
        )
        assert (
            not hyperparameters.duplicated().any()
            and hyperparameters.max_depth.isna().any()
        )
        test_scores = stage.test_accuracy.dropna()
        assert (
            list(stage.index[stage.best])
            == [stage.mean_accuracy.idxmax()]
            == list(test_scores.index)
        )
        assert stage.test_accuracy.max() > baseline + 0.05
    assert curves.curve.value_counts().to_dict() == {
        "trees": 41,
        "depth": 49,
        "leaf_share": 9,
        "split_share": 9,
    }
    first, last = (
        curves.groupby("curve").train_accuracy.agg(agg_func)
        for agg_func in ("first", "last")
    )
    assert (last > first).to_dict() == {
        "trees": True,
        "depth": True,
        "leaf_share": False,
        "split_share": False,
    }


def test_saved_forest_ranks_prospects_and_beats_constant_baseline(
    spark, features, features_dir, tmp_path
):
    nodes = (
        jobs.save_outcome_forest(spark, features_dir, str(tmp_path))["nodes"]
        .toArrow()
        .to_pylist()
    )
    scored = to_pandas(
        jobs.score_prospects(spark, features_dir, str(tmp_path))["prospects"],
        "company_name",
    )
    features_pdf = to_pandas(features, "company_name")
    assert scored.status.equals(features_pdf.status) and scored.is_test.isna().equals(
        scored.status.isna()
    )
    expected = brute_force.predict_forest_proba(
        nodes, features_pdf.drop(columns="status").fillna(0).to_dict("records")[::20]
    )
    assert scored.p_acquired.values[::20] == pytest.approx(expected[:, 0])
    operating = scored[scored.status == "operating"].sort_values(
        "p_acquired", ascending=False, kind="stable"
    )
    assert list(operating.place) == list(range(1, scored.place.count() + 1))
    test_set = scored[scored.is_test.eq(True)]
    is_acquired = test_set.status == "acquired"
    assert ((test_set.p_acquired - is_acquired) ** 2).mean() <= 0.75 * is_acquired.var(
        ddof=0
    )


def test_compare_categories_lists_and_counts_significant_pairs(spark, tmp_path):
    reports = jobs.compare_categories(spark, DATA_DIR, str(tmp_path), alpha=0.05)
    tests = to_pandas(reports["tests"])
    significant = tests[tests.p_value < 0.05]
    assert rows(reports["summary"]) == [
        (len(tests), len(significant), len(significant) / len(tests))
    ]
    assert list(to_pandas(reports["rejected"], "place").z) == sorted(significant.z)


@pytest.fixture(scope="module")
def clustered(spark):
    """Run the clustering methods that need many small passes concurrently and return a getter for their results."""
    portfolios = inputs.portfolios(spark, DATA_DIR)
    methods = "rank_methods", "exemplars", "ward_clusters", "spectral_clusters"
    futures = run_concurrently(
        lambda method: to_pandas(getattr(portfolios, method)()), methods
    )
    return (
        lambda method, sort_by="investor_name": futures[method]
        .result()
        .sort_values(sort_by, ignore_index=True)
    )


@pytest.fixture(scope="module")
def points():
    matrix = run_duckdb_sql(sql.INVESTOR_CATEGORY_MATRIX, DATA_DIR).sort_by(
        "investor_name"
    )
    return np.array(matrix["indicators"].to_pylist(), dtype=float)


def test_investor_segments_and_reports(spark, points, tmp_path):
    reports = jobs.segment_investors(spark, DATA_DIR, str(tmp_path))
    actual = to_pandas(reports["segments"], "investor_name")
    labels = actual.segment.values
    elbow = dict(rows(reports["elbow"]))
    assert list(actual.segment.unique()) == [0, 1, 2, 3, 4] and list(elbow) == list(
        range(2, 11)
    )
    assert brute_force.nearest_centroid_accuracy(points, labels) >= 0.99
    assert elbow[5] == pytest.approx(brute_force.inertia(points, labels))
    assert elbow[5] <= 1.1 * brute_force.best_kmeans_inertia(points, 5)
    axes = brute_force.principal_axes(points)[1][:2]
    assert actual[["x", "y"]].values == pytest.approx(
        (points - points.mean(axis=0)) @ axes.T
    )
    shares = to_pandas(reports["make_up"], "segment", "category").share.values.reshape(
        5, -1
    )
    assert shares == pytest.approx(
        np.array([points[labels == segment].mean(axis=0) for segment in range(5)])
    )


def test_ward_clusters_are_nested_with_near_exact_inertia(clustered, points):
    labels_by_k = {
        k: cut.segment.values for k, cut in clustered("ward_clusters").groupby("k")
    }
    exact_labels = brute_force.ward_partitions(points)
    for k in range(2, 10):
        inertia = brute_force.inertia(points, labels_by_k[k])
        assert list(dict.fromkeys(labels_by_k[k])) == list(range(k))
        assert inertia <= 1.1 * brute_force.inertia(points, exact_labels[k])
        min_merge_cost = brute_force.ward_merge_costs(points, labels_by_k[k + 1]).min()
        assert inertia - brute_force.inertia(
            points, labels_by_k[k + 1]
        ) == pytest.approx(min_merge_cost)


def test_sweep_scores_match_individual_clustering_results(clustered, points):
    sweep = clustered("rank_methods", "place").set_index(["method", "setting"])
    assert sweep.score.dropna().round(9).is_monotonic_decreasing and len(sweep) == 34
    spectral = clustered("spectral_clusters").segment.values
    assert sweep.silhouette["spectral", 5] == pytest.approx(
        brute_force.silhouettes(points, spectral, power=2).mean()
    )
    assert sweep.silhouette["spectral", 5] > 0.9 * sweep.silhouette["kmeans", 5]

    assignments = clustered("exemplars")
    scores = brute_force.silhouettes(points, assignments.exemplar, power=2)
    assert sweep.silhouette["exemplar", 0.7] == pytest.approx(scores.mean())
    assert set(assignments.exemplar) == set(
        assignments.investor_name[assignments.is_exemplar]
    )
    assert assignments.cluster_size.equals(
        assignments.groupby("exemplar").exemplar.transform("size")
    )
