"""Test the JSON readers on synthetic records designed to trigger parsing edge cases."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statloom.plans.feeds import jobs
from statloom.sources import json_records
from statloom.sources.json_documents import read_json_records
from statloom.sources.json_records import array_records
from tests.support import rows

SPECIAL_CHAR_TEXT = st.text('"\\,[]{}é😀\n a', max_size=12)
JSON_VALUES = st.recursive(
    SPECIAL_CHAR_TEXT | st.integers() | st.none(),
    lambda child: st.lists(child) | st.dictionaries(SPECIAL_CHAR_TEXT, child),
)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(JSON_VALUES, max_size=5), st.integers(1, 40), st.sampled_from([None, 1])
)
def test_byte_ranges_of_any_size_yield_each_element_once(elements, range_bytes, indent):
    data = json.dumps(elements, indent=indent, ensure_ascii=False).encode()
    file = pa.BufferReader(data)
    in_string = False
    depth = 0
    records = []
    for start in range(0, len(data), range_bytes):
        records += json_records._read_range_records(
            file, "test", start, start + range_bytes, in_string, depth
        )
        tokens = json_records._StructuralTokens.of(
            json_records._read(file, start, start + range_bytes)
        )
        in_string, depth = in_string != tokens.flips(), depth + int(
            tokens.rises(in_string).sum()
        )
    assert list(map(json.loads, records)) == elements


def test_large_json_array_is_split_across_tasks(spark, tmp_path):
    records = [
        {
            "n": n,
            "text": '\\"}, {"é\n' * (n % 7 if n != 500 else 30_000),
            "in": [[n], {}],
        }
        for n in range(3000)
    ]
    (tmp_path / "one 100%.json").write_text(
        "\ufeff" + json.dumps(records, ensure_ascii=False)
    )
    (tmp_path / "none.json").write_text(" [ ]\n")
    (tmp_path / "blank.json").write_text("")
    actual = (
        array_records(spark, str(tmp_path), range_bytes=10_000)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert (
        sorted(
            (json.loads(row.record) for row in actual), key=lambda record: record["n"]
        )
        == records
    )
    assert len({row.task for row in actual}) == 4


def test_large_json_lines_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text(
        "".join(f'{{"n": {n}, "pad": "{"x" * 1000}"}}\r\n\n' for n in range(10_000))
    )
    actual = read_json_records(spark, str(tmp_path), "n int", "lines").withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        rows(actual, "n") == list(zip(range(10_000)))
        and actual.select("task").distinct().count() > 1
    )


@pytest.mark.parametrize(
    "content", ['[{"a": 1}, {"a": "cut', '[{"a": 1}, {"a": 2}', '{"a": [1, 2]}', "[1]]"]
)
def test_invalid_json_array_raises(spark, tmp_path, content):
    (tmp_path / "a.json").write_text(content)
    with pytest.raises(Exception, match="not a complete JSON array"):
        array_records(spark, str(tmp_path), range_bytes=4).collect()


@pytest.mark.parametrize("layout", ["array", "lines"])
def test_load_large_export_applies_schema_and_quarantines_non_objects(
    spark, tmp_path, layout
):
    records = [
        r"""{"record_no": 1, "_id": {"$oid": "a"}, "id": "P1", "project_name": "[\"\u00e9\"]\n}", "totalamt": -5,
            "project_abstract": {"cdata": ""}, "mjtheme_namecode": [{"code": "8"}, {}, null, 3]}""".replace(
            "\n", ""
        ),
        '{"record_no": 2, "totalamt": 1.5, "mjtheme_namecode": [], "project_abstract": 7}',
        '{"record_no": 3, "totalamt": 9223372036854775808, "countryname": "Côte"}',
        '{"record_no": 4, "totalamt": "12"}',
        '{"record_no": 0, "record_no": 5, "totalamt": 9223372036854775807}',
        '"text"',
        '{"a": nothing}',
    ]
    (tmp_path / "export").write_text(
        f"[{','.join(records)}]" if layout == "array" else "\n".join(records)
    )
    saved = jobs.load_large_export(
        spark, str(tmp_path / "export"), str(tmp_path / "out"), layout
    )
    assert rows(saved["projects"].drop("file_id")) == [
        (1, "a", "P1", '["é"]\n}', None, -5, "", ["8", None, None, None]),
        (2, None, None, None, None, None, None, []),
        (3, None, None, None, "Côte", None, None, None),
        (4, None, None, None, None, None, None, None),
        (5, None, None, None, None, 2**63 - 1, None, None),
    ]
    assert rows(saved["unreadable"]) == list(zip(records[-2:]))
