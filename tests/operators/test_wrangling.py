from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom import workspace
from statloom.operators import batches, features, joins, ranking, reshape
from statloom.operators.series import Series
from tests.support import assert_same_rows, rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_safe_join_matches_null_keys(table):
    left = table("k int, a string", (None, "a"), (1, "b"))
    right = table("k int, b string", (None, "c"), (2, "d"))
    assert rows(joins.join_null_safe(left, right, ["k"], "full")) == [
        (None, "a", "c"),
        (1, "b", None),
        (2, None, "d"),
    ]


def test_join_many_preserves_all_keys(table):
    tables = [
        table("k int, a int", (1, 10), (2, None)),
        table("k int, b string", (2, "x")),
        table("k int", (3,), (3,)),
    ]
    assert rows(joins.join_many(tables, ["k"])) == [
        (1, 10, None),
        (2, None, "x"),
        (3, None, None),
    ]


def test_flag_membership_does_not_duplicate_rows(table):
    flagged = joins.flag_membership(
        table("k int", (1,), (2,), (None,)), table("k int", (1,), (1,)), ["k"], "member"
    )
    assert rows(flagged) == [(None, 0), (1, 1), (2, 0)]


def test_group_aggregates_treat_null_as_a_group(table):
    df = table("g string, x int", ("a", 1), ("a", 3), (None, 5))
    with_means = joins.with_group_aggregates(df, ["g"], mean=F.avg("x"))
    assert rows(with_means) == [(None, 5, 5.0), ("a", 1, 2.0), ("a", 3, 2.0)]
    assert rows(joins.rows_at_max(df, "g")) == [("a", 1), ("a", 3)]


def test_group_aggregates_use_skew_join_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id) as g", "xxhash64(id) as x"
    )
    deviations = (
        joins.with_group_aggregates(df, ["g"], mean=F.avg("x"))
        .groupBy("g")
        .agg(F.expr("max(x - mean)"))
    )
    assert len(deviations.collect()) == 4000 and "skew=true" in get_executed_plan(
        deviations
    )


def test_pair_summaries_emits_each_pair_once_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(joins, "GROUPS_PER_BLOCK", 7)
    assert rows(joins.pair_summaries(spark.range(20), "id")) == list(
        combinations(range(20), 2)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_skewed_lookup_uses_broadcast_and_sort_merge_joins(
    spark, monkeypatch, how
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "HOT_KEYS", 10)
    facts = spark.range(900).selectExpr("id", "if(id % 3 = 0, 7, id % 200) as k")
    lookup = facts.filter("k < 150").groupBy("k").count()
    joined = joins.join_skewed_lookup(facts, lookup, ["k"], "count", how)
    assert "SortMergeJoin" in get_executed_plan(
        joined
    ) and "BroadcastHashJoin" in get_executed_plan(joined)
    assert_same_rows(joined, facts.join(lookup, "k", how))
    assert "Broadcast" not in get_executed_plan(
        facts.join(joins.prepare_lookup(lookup), "k")
    )


def test_top_k_ranks_fewer_than_k_rows(table):
    df = table("g string, x int", ("a", 1), ("b", 3), ("a", 2)).repartition(3)
    assert rows(ranking.top_k(df, 5, [F.desc("x")]), "place", "x") == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]
    assert rows(ranking.top_k_per_group(df, ["g"], 1, [F.desc("x")])) == [
        ("a", 2, 1),
        ("b", 3, 1),
    ]


def test_deduplicate_by_key_keeps_entire_row_including_nulls(table):
    df = table(
        "k int, id int, x string", (1, 1, "old"), (1, 2, None), (None, 3, "no key")
    )
    assert rows(ranking.deduplicate_by_key(df, ["k"], ["id"], last=True)) == [
        (None, 3, "no key"),
        (1, 2, None),
    ]


def test_trim_ends_returns_empty_when_all_rows_are_trimmed(spark):
    assert rows(ranking.trim_ends(spark.range(5), ["id"], 2, 1)) == [(2, 3), (3, 4)]
    assert rows(ranking.trim_ends(spark.range(5), ["id"], 3, 2)) == []


def test_unpivot_and_pivot_round_trip(table):
    wide = table("id int, `a.1` double, `b 2` double", (1, 1.5, None), (2, 2.5, 3.5))
    labels = ["a.1", "b 2"]
    long = reshape.wide_to_long(wide, ["id"], labels)
    assert long.count() == 3
    assert_same_rows(
        reshape.pivot_unique(long, ["id"], "column_name", labels, "value"), wide
    )
    duplicated = long.union(long.withColumn("value", F.col("value") + 1))
    assert rows(
        reshape.pivot_mean(duplicated, ["id"], "column_name", labels, "value")
    ) == [(1, 2.0, None), (2, 3.0, 4.0)]
    with pytest.raises(Exception, match="share a cell"):
        reshape.pivot_unique(
            duplicated, ["id"], "column_name", labels, "value"
        ).collect()


def test_indicator_matrix_enforces_max_items(table, monkeypatch):
    pairs = table(
        "who string, what string",
        ("x", "b"),
        ("x", "b"),
        ("y", "a"),
        ("y", "b"),
        ("z", None),
    )
    matrix, items = reshape.indicator_matrix(pairs, "who", "what")
    assert (rows(matrix), items) == ([("x", [0, 1]), ("y", [1, 1])], ["a", "b"])
    monkeypatch.setattr(reshape, "MAX_ITEMS", 1)
    with pytest.raises(ValueError):
        reshape.indicator_matrix(pairs, "who", "what")


def test_series_expressions(table):
    df = table(
        "k int, t int, x double",
        *[(1, t, x) for t, x in enumerate([100.0, None, 110.0, 0.0, 5.0])],
    )
    series = Series(["k"], "t")
    expected = [
        (series.filled("x"), [100, 100, 110, 0, 5]),
        (series.diff("x"), [None, None, None, -110, 5]),
        (series.pct_change("x"), [None, 0, 0.1, -1, None]),
        (series.running_sum("x"), [100, None, 210, 210, 215]),
        (series.rolling_sum("x", 3), [None, None, None, None, 115]),
        (series.rolling_sum("x", 3, min_rows=2), [None, None, 210, 110, 115]),
        (F.col("x") / series.last("x"), [20, None, 22, 0, 1]),
    ]
    _, *actual = zip(*rows(df.select("t", *[expression for expression, _ in expected])))
    assert [list(values) for values in actual] == [values for _, values in expected]


def test_imputation_scaling_and_label_encoding(table):
    records = (
        (1, 1.0, 0.1, "b"),
        (2, 2.0, 0.1, "a"),
        (3, 9.0, 0.1, None),
        (4, None, None, "b"),
    )
    df = table("id int, x double, flat double, c string", *records)
    assert rows(features.impute_mean(df, ["x"]).filter("id = 4"), "x") == [(4.0,)]
    assert rows(features.impute_median(df, ["x"]).filter("id = 4"), "x") == [(2.0,)]
    scaled = features.standardize(df, {"z": "x", "level": "flat"}, sample=True)
    assert rows(scaled, "id", "z", "level")[2:] == [
        (3, pytest.approx(5 / 19**0.5), 0.0),
        (4, None, None),
    ]
    encoded = features.with_codes(df, features.build_code_table(df, "c", "code"))
    assert rows(encoded, "id", "code") == [(1, 1), (2, 0), (3, -1), (4, 1)]


def test_sum_batches_with_tree_reduction(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 3)
    df = spark.range(0, 8, 1, numPartitions=11)
    actual = batches.sum_batches(
        df, lambda batch: np.array([len(batch), sum(batch["id"].to_pylist())], float)
    )
    assert actual.tolist() == [8, 28]
    assert batches.sum_batches(spark.range(0), lambda batch: np.ones(1)) is None
