import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statloom.sources import stored_table
from statloom.sources.outputs import Outputs
from statloom.sources.stored_table import AppendedTable, StoredTable, keep_latest
from tests.support import rows

SCHEMA = "id int, value string"


def add_failing_column(df):
    return df.repartition(2).withColumn(
        "value", F.when(F.col("id") < 0, "").otherwise(F.raise_error("stopped"))
    )


def test_publish_overwrites_output_only_on_success(spark, table, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        outputs.path("result")
    outputs.publish("result", table(SCHEMA, (1, "first")))
    with pytest.raises(Exception, match="stopped"):
        outputs.publish("result", add_failing_column(table(SCHEMA, (2, "second"))))
    assert rows(outputs.read("result")) == [(1, "first")]
    outputs.publish("result", table(SCHEMA, (3, "third")))
    assert rows(outputs.read("result")) == [(3, "third")]


def test_upsert_writes_only_batch_rows(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path), SCHEMA, keep_latest(["id"]))
    assert rows(stored.read()) == []
    stored.upsert(0, spark.range(500_000).withColumn("value", F.lit("old")))
    stored.upsert(1, spark.range(499_990, 500_010).withColumn("value", F.lit("new")))
    assert (
        sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*.parquet")
        )
        == 500_020
    )
    assert rows(stored.read().groupBy("value").count()) == [
        ("new", 20),
        ("old", 499_990),
    ]


def test_compaction_merges_small_segments_and_skips_large_segment(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_SEGMENTS", 3)
    stored = StoredTable(spark, str(tmp_path), SCHEMA, keep_latest(["id"]))
    stored.upsert(0, spark.range(50_000).withColumn("value", F.lit("old")))
    large_segment_files = set(stored.read().inputFiles())
    for batch_id, batch in enumerate(
        [[(0, "a"), (1, "a")], [], [(1, "b"), (2, "b")], [(2, "c")]], 1
    ):
        stored.upsert(batch_id, table(SCHEMA, *batch))
    assert rows(stored.read().filter("id < 4")) == [
        (0, "a"),
        (1, "b"),
        (2, "c"),
        (3, "old"),
    ]
    assert (
        large_segment_files < set(stored.read().inputFiles())
        and len(stored.superseded()) == 3
    )


def test_upsert_is_idempotent_across_replays_and_failures(spark, table, tmp_path):
    def concatenate(versions):
        return versions.groupBy("id").agg(
            F.concat_ws("", F.sort_array(F.collect_list("value"))).alias("value")
        )

    stored = StoredTable(spark, str(tmp_path), SCHEMA, concatenate)
    stored.upsert(0, table(SCHEMA, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        stored.upsert(1, add_failing_column(table(SCHEMA, (1, "b"))))
    assert rows(stored.read()) == [(1, "a")]

    for _ in range(2):
        StoredTable(spark, str(tmp_path), SCHEMA, concatenate).upsert(
            1, table(SCHEMA, (1, "b"))
        )
    assert rows(stored.read()) == [(1, "ab")]


def test_append_is_idempotent(spark, table, tmp_path):
    log = AppendedTable(spark, str(tmp_path), SCHEMA)
    assert rows(log.read()) == []
    log.append(0, table(SCHEMA, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        log.append(1, add_failing_column(table(SCHEMA, (2, "b"))))
    for _ in range(2):
        log.append(1, table(SCHEMA, (2, "b")))
    assert rows(log.read()) == [(1, "a"), (2, "b")]
