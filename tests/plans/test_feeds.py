import json
from datetime import date, datetime

from statloom.plans.feeds import jobs, queries
from statloom.streaming.jobs import follow_prices
from tests.support import rows, write_table


def response(file_id, saved_day, body):
    text = (
        body
        if isinstance(body, str | None)
        else json.dumps({"dataset_data": {"data": body}})
    )
    return dict(
        file_id=file_id,
        feed="prices",
        subject="T",
        saved_at=datetime(2020, 1, saved_day),
        body=text,
    )


def test_summarise_prices_keeps_latest_record_and_quarantines_malformed_responses(
    spark, tmp_path
):
    # Responses 3 to 5 are synthetic and intentionally malformed.
    responses = [
        response(
            1,
            9,
            [
                ["2017-01-03", 9, 9, 9, 9],
                ["2017-01-03", "N/A", "2.5", True],
                7,
                ["2017-02-30", 1],
            ],
        ),
        response(
            2,
            8,
            [
                ["2017-01-05", 1, 3, 1, 4, 0, 30],
                ["2017-01-03", 5, 5, 5],
                ["2017-01-02", 2, 2, 2, 10, 0, 1],
            ],
        ),
        response(3, 1, '{"dataset_data": {"data": [["2017-01-09", 1], ["2017-'),
        response(4, 1, '{"error": "too many calls"}'),
        response(5, 1, None),
        response(6, 1, []),
    ]
    outputs = jobs.summarise_prices(
        spark, write_table(tmp_path, "json_files", responses), str(tmp_path / "out")
    )
    assert rows(outputs["history"])[1] == (
        "T",
        date(2017, 1, 3),
        None,
        2.5,
        None,
        None,
        None,
        1,
    )
    assert rows(outputs["summary"]) == [
        ("T", 2017, 3, 2.0, 1.0, 2.0, -6.0, -6.0, 6.0, 15.5, 15.5)
    ]
    assert rows(outputs["unreadable"], "file_id") == [(3,), (4,), (5,)]


def test_summarise_exports_ranks_themes_from_json_directory(spark, tmp_path):
    def make_record(*themes):
        return {
            "countrycode": "É",
            "mjtheme_namecode": [{"code": code, "name": name} for code, name in themes],
        }

    records = [
        make_record(("2", ""), ("10", "Water"), ("7", None)),
        5,
        {},
        make_record(("2", "roads"), ("2", "Roads")),
    ]
    (tmp_path / "a.json").write_text(json.dumps(records, indent=2), "utf-8-sig")
    (tmp_path / "b.json").write_text(
        json.dumps([make_record(("10", ""), ("10", "Water"))])
    )
    # These two files are synthetic and intentionally malformed.
    (tmp_path / "c.json").write_text(json.dumps(records)[:-20])
    (tmp_path / "d.json").write_bytes(b'["\xff"]')
    outputs = jobs.summarise_exports(
        spark, str(tmp_path), str(tmp_path / "_out"), file_format="json"
    )
    assert rows(outputs["top_themes"]) == [
        (1, "10", "Water", 3, 1),
        (2, "2", "Roads", 3, 1),
        (3, "7", None, 1, 0),
    ]
    assert rows(outputs["top_countries"]) == [(1, "É", None, 3)]
    assert [path[-6:] for (path,) in rows(outputs["unreadable"], "file_id")] == [
        "c.json",
        "d.json",
    ]


def test_parses_json_with_duplicate_keys(spark, tmp_path):
    prices = (
        '{"limit": 1, "dataset_data": {"data": [["2017-01-03", 1.5], 7]}, "limit": 2}'
    )
    record = (
        '{"countrycode": "A", "mjtheme_namecode": [{"code": "1", "name": "Water"}]}'
    )
    export = response(
        2, 1, f'[{record}, {{"url": "a", "url": "b", "countrycode": "A"}}]'
    ) | {"feed": "any other"}
    input_dir = write_table(
        tmp_path / "data", "json_files", [response(1, 1, prices), export]
    )
    assert rows(queries.price_history(spark, input_dir), "open_price") == [(1.5,)]
    assert rows(queries.price_summary(spark, input_dir), "highest_open") == [(1.5,)]
    assert rows(
        follow_prices(spark, input_dir, str(tmp_path / "out"))["prices"], "open_price"
    ) == [(1.5,)]
    assert rows(queries.project_themes(spark, input_dir), "theme_name") == [("Water",)]
    assert rows(queries.top_themes(spark, input_dir)) == [(1, "1", "Water", 1, 0)]
    assert rows(queries.top_project_countries(spark, input_dir)) == [(1, "A", None, 2)]
