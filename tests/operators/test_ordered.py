from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from statloom.operators import ordered
from tests.support import assert_same_rows, rows

# The skewed key "hot" holds half of the rows, so it always spans multiple range partitions.
RECORDS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "z", None]),
        st.none() | st.none() | st.integers(-9, 9),
    ),
    min_size=20,
    max_size=60,
)


@pytest.mark.parametrize("by", [[], ["g"]])
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(records=RECORDS)
def test_scans_match_native_window_functions(table, by, records):
    df = table(
        "id int, g string, x bigint",
        *[(row_id, *record) for row_id, record in enumerate(records)],
    )
    order = [F.desc("id")]
    window = Window.partitionBy(*by).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    running_total = F.when(F.col("x").isNotNull(), F.sum("x").over(window))
    assert_same_rows(
        ordered.running_sum(df, "x", order, "y", by), df.withColumn("y", running_total)
    )
    filled = F.coalesce(
        F.last("x", True).over(window), F.first("x", True).over(unbounded_window)
    )
    assert_same_rows(
        ordered.fill_gaps(df, "x", order, "y", by, backward=True),
        df.withColumn("y", filled),
    )
    numbering_cols = {
        "place": F.row_number().over(window).cast("bigint"),
        "n": F.count("*").over(unbounded_window),
    }
    assert_same_rows(
        ordered.number_rows_by(df, by, order), df.withColumns(numbering_cols)
    )


def test_forward_fills_across_all_null_partitions(spark):
    df = spark.range(100).withColumn("x", F.when(F.col("id") == 3, "seen"))
    assert rows(ordered.fill_gaps(df, "x", ["id"], "y"), "id", "y") == list(
        enumerate([None] * 3 + ["seen"] * 97)
    )


def test_decimal_running_sum_stays_exact_across_partitions(spark):
    step = 10**33 + 1
    df = spark.range(40).withColumn("x", F.lit(Decimal(step)).cast("decimal(38,0)"))
    assert rows(ordered.running_sum(df, "x", ["id"], "y"), "y") == [
        (step * i,) for i in range(1, 41)
    ]


def test_skewed_group_is_scanned_by_multiple_tasks(spark):
    result_df = ordered.running_sum(
        spark.range(20_000).withColumn("g", F.lit("hot")), "id", ["id"], "total", ["g"]
    )
    partition_stats = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("total"), F.max("total"))
        .collect()
    )
    assert len(partition_stats) > 1
    assert max(max_total for *_, max_total in partition_stats) == sum(range(20_000))


def test_empty_input(table):
    df = table("id int, x int")
    assert (
        rows(ordered.number_rows(df, ["id"]))
        == rows(ordered.running_sum(df, "x", ["id"], "y"))
        == []
    )
