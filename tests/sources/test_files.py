import json
from datetime import datetime

import pandas as pd
import pytest

from statloom.sources import delimited, json_documents, stata
from tests.support import rows

# Synthetic edge cases, each of which would be altered by a default CSV option.
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "é – ’",
    "#hash",
    '"',
]


def test_csv_round_trip_preserves_strings_and_nulls(spark, table, tmp_path):
    original = table(
        "id int, text string, x double",
        *[(i, text, i / 3) for i, text in enumerate(EDGE_CASE_STRINGS)],
    )
    delimited.write_csv(original, str(tmp_path / "out"))
    assert rows(
        delimited.read_csv(spark, str(tmp_path / "out"), original.schema)
    ) == rows(original)


@pytest.mark.parametrize(
    "encoding, text",
    [("windows-1252", "5 € – Žé’"), ("latin-1", "Ûlmsköv"), ("utf-8", "日本")],
)
def test_csv_encodings(spark, tmp_path, encoding, text):
    (tmp_path / "a.csv").write_text(f"id,text\n1,{text}\n", encoding)
    assert rows(delimited.read_csv(spark, str(tmp_path), encoding=encoding)) == [
        (1, text)
    ]


def test_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header"):
        delimited.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_named_files_support_special_characters_in_names(spark, table, tmp_path):
    names = ["rent", "a.b", "_hidden", "x/y", "50% + more", "é*?[", "%41", "%", ""]
    original = table(
        "kind string, n bigint", *[(name, i) for i, name in enumerate(names * 2)]
    )
    delimited.write_named_files(original, str(tmp_path), "kind")
    assert (tmp_path / "rent.00000.csv").exists()
    combined_df = delimited.read_named_files(
        spark, str(tmp_path), "kind", lambda _: "bigint"
    )
    assert rows(combined_df, "kind", "n") == rows(original)


def test_named_files_are_unioned_by_column_name(spark, tmp_path):
    (tmp_path / "old.csv").write_text("id,jan\n1,10\n")
    (tmp_path / "new.csv").write_text("feb,id,jan\n30,2,20\n", "utf-8-sig")
    combined_df = delimited.read_named_files(
        spark, str(tmp_path), "set", lambda _: "int"
    )
    assert rows(combined_df, "set", "id", "jan", "feb") == [
        ("new", 2, 20, 30),
        ("old", 1, 10, None),
    ]


@pytest.mark.parametrize(
    "written, read", [("utf-8-sig", "utf-8"), ("cp1252", "windows-1252")]
)
def test_sheets_are_unioned_with_line_numbers(spark, tmp_path, written, read):
    (tmp_path / "MN.csv").write_bytes(
        'A 5" title €\r\n\r\n,\r\nx,1,spare\r\n'.encode(written)
    )
    (tmp_path / "CA.csv").write_bytes('"y,\n""z""",2\nlast,3'.encode(written))
    assert rows(
        delimited.read_sheets(spark, str(tmp_path), ["name", "value"], read)
    ) == [
        ("CA", 1, 'y,\n"z"', "2"),
        ("CA", 2, "last", "3"),
        ("MN", 1, 'A 5" title €', None),
        ("MN", 2, None, None),
        ("MN", 3, None, None),
        ("MN", 4, "x", "1"),
    ]


def test_parse_document_returns_null_for_invalid_documents(table):
    # Synthetic documents that are intentionally invalid.
    invalid = [
        "[1] trailing",
        "[1]]",
        "[1],[2]",
        "[1",
        "['1']",
        "[NaN]",
        "[1,]",
        "",
        '{"a": 1}',
        None,
    ]
    bodies = table("body string", *zip([' [1, "x", 3]\n', *invalid]))
    parsed = [
        row[0]
        for row in bodies.select(
            json_documents.parse_document("body", "array<int>")
        ).collect()
    ]
    assert parsed == [[1, None, 3]] + [None] * len(invalid)


def test_duplicate_keys_do_not_affect_json_validation(table):
    valid = '[{"a": [1, "x", {}]}, 7, {"b": 0, "b": 1, "a": 5}, {"a": [2], "a":\n [3]}]'
    # Synthetic documents that are intentionally invalid.
    invalid = [
        f"{valid} x",
        f"{valid}]",
        valid[:-1],
        valid.replace("7", "NaN"),
        valid.replace('"x"', "'x'"),
    ]
    invalid += [valid.replace("7,", "7"), valid.replace("[3]", "[3,]")]
    bodies = table("body string", *zip([valid, *invalid]))
    parsed = bodies.select(
        json_documents.parse_document("body", "array<struct<a: array<int>>>")
    ).toArrow()[0]
    assert parsed.to_pylist() == [
        [{"a": [1, None, None]}, None, {"a": None}, {"a": [3]}]
    ] + [None] * len(invalid)


def test_write_sheets_preserves_line_order_and_text(spark, table, tmp_path):
    lines = [
        (sheet, n + 1, text, "x")
        for sheet in ("a.b", "MN")
        for n, text in enumerate(EDGE_CASE_STRINGS)
        if text != ""
    ]
    reversed_df = table("sheet string, n int, a string, b string", *lines[::-1])
    delimited.write_sheets(reversed_df, str(tmp_path), "sheet", ["n"])
    actual = rows(delimited.read_sheets(spark, str(tmp_path), ["a", "b"]))
    assert [(sheet, text) for sheet, _, text, _ in actual] == [
        (sheet, text) for sheet, _, text, _ in sorted(lines)
    ]


def test_read_json_columns_zips_arrays_into_rows(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps({"id": [1, 2], "at": ["2013-10-20 00:30:00"]}, indent=1)
    )
    (tmp_path / "b.json").write_text(json.dumps({"id": [3]}))
    actual = json_documents.read_json_columns(
        spark, str(tmp_path), "id int, at timestamp_ntz"
    )
    assert rows(actual) == [(1, datetime(2013, 10, 20, 0, 30)), (2, None), (3, None)]


def test_stata_round_trip_across_multiple_files(spark, table, tmp_path):
    records = [(i, "éb"[i % 2], i / 2 if i % 3 else None) for i in range(40)]
    original = table("id int, arm string, outcome double", *records)
    folder = tmp_path / "with space"
    assert stata.write_stata(original, str(folder), "id", rows_per_file=10) == 40
    assert len(list(folder.glob("*.dta"))) == 4
    assert rows(stata.read_stata(spark, str(folder), original.schema)) == rows(original)
    with pytest.raises(FileExistsError):
        stata.write_stata(original, str(folder), "id")


def test_read_stata_handles_different_layouts_and_storage_types(spark, tmp_path):
    pd.DataFrame({"arm": ["a"], "call": pd.array([1], "int8")}).to_stata(
        tmp_path / "a.dta", write_index=False
    )
    pd.DataFrame({"call": [float("nan")], "other": [5], "arm": ["b"]}).to_stata(
        tmp_path / "b.dta", version=117
    )
    assert rows(stata.read_stata(spark, str(tmp_path), "arm string, call double")) == [
        ("a", 1.0),
        ("b", None),
    ]
