import numpy as np
import pytest

from statloom.plans.riders import jobs, queries
from tests import brute_force
from tests.support import data_dir, read_pandas, rows, to_pandas

DATA_DIR = data_dir("sf0.01")


def test_predicts_retention_from_json_export(spark, tmp_path):
    riders = read_pandas(DATA_DIR, "riders").convert_dtypes()
    dates = {
        name: riders[name].map(str, na_action="ignore")
        for name in ("signup_date", "last_trip_date")
    }
    riders.assign(**dates).to_json(tmp_path / "riders.json", orient="records", indent=1)
    reports = jobs.model_retention(
        spark, str(tmp_path), str(tmp_path / "out"), file_format="json"
    )

    predictions = to_pandas(reports["predictions"])
    test_set = predictions[predictions.is_test]
    baseline_accuracy = test_set.active.value_counts(normalize=True).max()
    assert (
        len(predictions) == riders.phone.count()
        and 0.27 <= predictions.is_test.mean() <= 0.33
    )
    assert (
        test_set.full_prediction == test_set.active
    ).mean() >= baseline_accuracy + 0.04

    stages = to_pandas(reports["candidates"], "candidate_no").groupby("stage")
    assert stages.size().to_dict() == {"grid": 4, "random": 4}
    for _, stage in stages:
        assert list(stage.index[stage.best]) == [stage.mean_accuracy.idxmax()]
        assert (
            stage.mean_accuracy.max()
            >= predictions.active.value_counts(normalize=True).max()
        )


def test_classifies_premium_riders(spark, tmp_path):
    reports = jobs.classify_riders(spark, DATA_DIR, str(tmp_path))
    (_, n_train, _), (_, n_test, accuracy) = rows(reports["accuracy"])
    assert (
        accuracy >= 0.75
        and abs(n_test - 0.2 * (n_train + n_test)) <= 2 * (n_train + n_test) ** 0.5
    )
    assert reports["penalties"].count() == 5


def test_trimmed_refit_excludes_capped_ratings(spark, rough_dir):
    riders = (
        read_pandas(rough_dir, "riders")
        .dropna(subset=[jobs.RATING, *jobs.RATING_PREDICTORS])
        .assign(intercept=1)
    )
    samples = {
        "all": riders,
        "trimmed": riders[riders[jobs.RATING].between(0, 5, "neither")],
    }
    fits = to_pandas(queries.ols_trimmed_refit(spark, rough_dir)).groupby("fit")
    for name, sample in samples.items():
        fit = fits.get_group(name)
        assert set(fit.n) == {len(sample)}
        assert fit.coefficient.values == pytest.approx(
            np.linalg.lstsq(sample[fit.term], sample[jobs.RATING])[0]
        )


def test_regression_accepts_custom_target_and_predictors(spark, rough_dir, tmp_path):
    saved = jobs.regress_ratings(
        spark, rough_dir, str(tmp_path), "avg_dist", ["trips_in_first_30_days"]
    )
    influence = to_pandas(saved["influence"])
    assert (influence.residual.sum(), influence.leverage.sum()) == pytest.approx(
        (0, 2), abs=1e-9
    )


def test_shapiro_wilk_per_city_and_day_matches_reference(spark, rough_dir):
    riders = read_pandas(rough_dir, "riders")
    groups = riders[riders.avg_dist > 0].groupby(["city", "signup_date"]).avg_dist
    actual = rows(
        queries.normality_test(spark, rough_dir), "city", "signup_date", "n", "w"
    )
    assert len(actual) == groups.ngroups
    for city, day, n, w in actual:
        values = np.log(groups.get_group((city, day)).values)
        is_testable = len(values) >= 3 and np.ptp(values) > 0
        assert (n, w) == (
            len(values),
            (
                pytest.approx(brute_force.shapiro_wilk_statistic(values))
                if is_testable
                else None
            ),
        )


def test_dbscan_rider_clusters_match_reference(spark):
    riders = read_pandas(DATA_DIR, "riders").dropna(subset=["avg_dist", "weekday_pct"])
    expected = brute_force.dbscan(
        list(riders.rider_id), riders[["avg_dist", "weekday_pct"]].values, 0.5 + 1e-9, 5
    )
    assert rows(queries.dbscan_clusters(spark, DATA_DIR)) == [
        (rider, kind, -1 if cluster is None else cluster)
        for rider, (kind, cluster) in sorted(expected.items())
    ]


def test_downcast_tables_use_reported_types(spark, rough_dir, tmp_path):
    saved = jobs.narrow_tables(spark, rough_dir, str(tmp_path))
    for name, column, dtype in rows(saved["narrow_types"]):
        assert dict(saved[name].dtypes)[column] == dtype.replace("category", "string")
    downcast = to_pandas(saved["riders"], "rider_id")
    original = read_pandas(rough_dir, "riders").sort_values("rider_id")
    numeric = original.select_dtypes("number")
    assert downcast[numeric.columns].values == pytest.approx(
        numeric.values, abs=0.0005, nan_ok=True
    )
