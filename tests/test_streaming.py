import json
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from statloom.operators import naive_bayes
from statloom.operators.terms import term_bags
from statloom.sources.outputs import Outputs
from statloom.sources.stored_table import AppendedTable, StoredTable
from statloom.streaming import jobs
from tests.support import rows, write_table


@pytest.fixture
def follow(spark, tmp_path):
    """Write each list of records to a new input file, then process all pending files, one per micro-batch."""
    input_dir = tmp_path / "inbox"

    def run(job, table_name, *batches, **options):
        for records in batches:
            write_table(
                input_dir / str(len(list(input_dir.glob("*")))), table_name, records
            )
        return job(
            spark, str(input_dir), str(tmp_path / "out"), files_per_batch=1, **options
        )

    return run


def crash_after(monkeypatch, sink_class, method_name):
    """Fail the stream once, after the sink writes a batch but before the checkpoint is committed."""
    original = getattr(sink_class, method_name)

    def write_then_fail(*args):
        original(*args)
        monkeypatch.undo()
        raise OSError("stopped")

    monkeypatch.setattr(sink_class, method_name, write_then_fail)
    return pytest.raises(StreamingQueryException, match="stopped")


def logins(user_id, *days):
    return [
        dict(user_id=user_id, time_stamp=day and datetime(2014, 1, day, 0, 7))
        for day in days
    ]


def test_login_counts_include_late_data_and_recover_from_crash(follow, monkeypatch):
    follow(jobs.follow_login_counts, "logins", logins(1, 30, 30, None))
    with crash_after(monkeypatch, StoredTable, "upsert"):
        follow(jobs.follow_login_counts, "logins", logins(None, 1, 30))
    counts = follow(jobs.follow_login_counts, "logins", logins(2, 1))["login_counts"]
    assert rows(counts) == [(datetime(2014, 1, 1), 2), (datetime(2014, 1, 30), 3)]


def test_late_login_triggers_or_backdates_adoption(follow):
    initial = follow(
        jobs.follow_adopted_users,
        "logins",
        logins(1, 11, 13, 15, 18) + logins(2, 1, 3, 5, 9, 9),
    )
    assert rows(initial["adopted_users"]) == [(1, date(2014, 1, 18))]
    updated = follow(
        jobs.follow_adopted_users,
        "logins",
        logins(1, 10) + logins(None, 1, 2, 3, 4),
        logins(2, 2),
    )
    assert rows(updated["adopted_users"]) == [
        (1, date(2014, 1, 15)),
        (2, date(2014, 1, 5)),
    ]


def test_late_stale_response_only_inserts_missing_dates(follow):
    def make_response(file_id, saved_day, *prices):
        body = (
            json.dumps({"dataset_data": {"data": prices}})
            if prices
            else "not JSON, made up for the test"
        )
        return dict(
            file_id=file_id,
            feed="prices",
            subject="T",
            saved_at=datetime(2020, 1, saved_day),
            body=body,
        )

    follow(
        jobs.follow_prices,
        "json_files",
        [
            make_response(1, 5, ["2017-01-02", 1], ["2017-09-01", 1]),
            make_response(2, 5),
        ],
    )
    late_responses = [
        make_response(3, 4, ["2017-01-02", 2], ["2017-01-03", 2]),
        make_response(4, 5, ["2017-09-01"]),
    ]
    tables = follow(jobs.follow_prices, "json_files", late_responses)
    assert rows(tables["prices"], "trade_date", "open_price", "file_id") == [
        (date(2017, 1, 2), 1.0, 1),
        (date(2017, 1, 3), 2.0, 3),
        (date(2017, 9, 1), None, 4),
    ]
    assert rows(tables["unreadable"], "file_id") == [(2,)]


def test_documents_are_scored_exactly_once_after_crash(
    spark, table, follow, tmp_path, monkeypatch
):
    training = table(
        "text string, positive boolean",
        ("good good", True),
        ("good", True),
        ("bad", False),
    )
    options = {"model_dir": str(tmp_path / "model")}
    naive_bayes.train(term_bags(training, "text")).save(
        Outputs(spark, options["model_dir"])
    )
    with crash_after(monkeypatch, AppendedTable, "append"):
        follow(
            jobs.follow_documents,
            "documents",
            [dict(doc_id=1, text="BAD bad news")],
            **options
        )
    scores = follow(
        jobs.follow_documents, "documents", [dict(doc_id=2, text=None)], **options
    )["scores"]
    assert rows(scores, "doc_id", "known_tokens", "predicted") == [
        (1, 2, False),
        (2, 0, True),
    ]


def test_state_partitions_are_configurable_without_changing_session_conf(
    spark, follow, tmp_path
):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    follow(jobs.follow_login_counts, "logins", logins(1, 1), state_partitions=3)
    assert sorted(
        path.name for path in tmp_path.glob("out/login_counts/progress/state/0/[0-9]*")
    ) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
