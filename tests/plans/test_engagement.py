import json

import pytest

from statloom.plans.engagement import jobs, sql
from tests.support import (
    assert_same_rows,
    data_dir,
    read_pandas,
    run_duckdb_sql,
    to_pandas,
)

DATA_DIR = data_dir("sf0.01")


def test_explain_adoption_from_csv_exports(spark, tmp_path):
    for name, encoding in (("logins", "utf-8"), ("app_users", "latin-1")):
        read_pandas(DATA_DIR, name).convert_dtypes().to_csv(
            tmp_path / f"{name}.csv", index=False, encoding=encoding
        )
    outputs = jobs.explain_adoption(
        spark, str(tmp_path), str(tmp_path / "out"), file_format="csv"
    )
    assert_same_rows(
        outputs["features"], run_duckdb_sql(sql.ADOPTION_FEATURES, DATA_DIR)
    )
    ranking = to_pandas(outputs["ranking"], "place")
    top_row = ranking.iloc[0]
    assert (
        top_row.feature == "days_creation_login"
        and ranking.importance.sum() == pytest.approx(1)
    )
    assert 0.36 <= top_row.test_rows / outputs["features"].count() <= 0.44
    assert top_row.test_accuracy >= top_row.majority_share + 0.05


def test_count_logins_from_parallel_arrays(spark, tmp_path):
    small_data_dir = data_dir("sf0.001")
    timestamps = [
        str(timestamp)
        for timestamp in read_pandas(small_data_dir, "logins").time_stamp.dropna()
    ]
    (tmp_path / "logins.json").write_text(json.dumps({"login_time": timestamps}))
    outputs = jobs.count_logins(
        spark, str(tmp_path), str(tmp_path / "out"), "json", time_field="login_time"
    )
    assert_same_rows(
        outputs["demand"], run_duckdb_sql(sql.LOGIN_DEMAND, small_data_dir)
    )
