"""Incrementally upsert observations into a long-format housing metrics table as records are redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.columns import flag
from statloom.operators.joins import prepare_lookup, join_null_safe
from statloom.operators.ordered import running_sum
from statloom.plans.housing.metrics import (
    pack_month_values,
    get_month_columns,
    explode_month_values,
)
from statloom.sources.stored_table import StoredTable
from statloom.workspace import repartition_small_scan

RECORD_KEY = ["metric", "region_id"]
OBSERVATION_KEY = [*RECORD_KEY, "month_start"]
# Each stored row summarises a run of consecutive updates to one observation: first value, last value and change count.
SCHEMA = """
    metric string, region_id bigint, month_start date, metric_value double, source_row_id bigint, revisions int,
    _first_value double
"""


def _merge_versions(runs: DataFrame) -> DataFrame:
    """Merge each observation's update runs. The window is bounded, with at most one run per table segment."""
    previous_value = F.lag("metric_value").over(
        Window.partitionBy(*OBSERVATION_KEY).orderBy("source_row_id")
    )
    return (
        runs.withColumn("changed", F.col("_first_value") != previous_value)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.min_by("_first_value", "source_row_id").alias("_first_value"),
            F.max_by("metric_value", "source_row_id").alias("metric_value"),
            F.max("source_row_id").alias("source_row_id"),
            (F.sum("revisions") + F.count_if("changed")).cast("int").alias("revisions"),
        )
    )


def get_metric_table(spark: SparkSession, table_dir: str) -> StoredTable:
    return StoredTable(spark, table_dir, SCHEMA, _merge_versions)


def _assign_delivery_numbers(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return (row_id, delivery), numbering pending records per key from 1 and assigning 0 to those already applied.

    Records are applied in order per key, so the highest stored `source_row_id` is that key's high-water mark.
    """
    watermarks_df = target_df.groupBy(*RECORD_KEY).agg(
        F.max("source_row_id").alias("newest")
    )
    joined_df = join_null_safe(
        source_df.select(*RECORD_KEY, "row_id"), watermarks_df, RECORD_KEY, "left"
    )
    pending_flag = 1 - flag(F.col("row_id") <= F.col("newest"))
    return running_sum(
        joined_df, pending_flag, ["row_id"], "delivery", by=RECORD_KEY
    ).select("row_id", "delivery")


def merge_deliveries(source_df: DataFrame, table: StoredTable) -> None:
    """Upsert records in delivery order. Null values do not overwrite stored values.

    Each stored observation tracks its source row, so records already applied are skipped. It is safe to rerun this
    after an interruption or when new records arrive.
    """
    # Sort only the keys and look up only delivery numbers other than 1, to avoid shuffling the monthly values.
    delivery_lookup_df = prepare_lookup(
        _assign_delivery_numbers(source_df, table.read()).filter("delivery != 1")
    )
    month_cols = get_month_columns(source_df)
    packed_df = repartition_small_scan(
        source_df.select(*RECORD_KEY, "row_id", pack_month_values(month_cols)), "row_id"
    )
    numbered_df = packed_df.join(delivery_lookup_df, "row_id", "left").fillna(
        1, ["delivery"]
    )
    updates_df = explode_month_values(
        numbered_df.filter("delivery > 0"), month_cols
    ).withColumnRenamed("row_id", "source_row_id")
    table.upsert_in_turn(
        updates_df.withColumns(
            {"_first_value": F.col("metric_value"), "revisions": F.lit(0)}
        ),
        "delivery",
    )
