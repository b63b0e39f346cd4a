"""Stateful streaming aggregations of login counts and adopted users, upserted into stored tables.

The state store holds one count per window and one set of days per user, so entry size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from statloom.operators.events import window_counts
from statloom.plans.engagement.adoption import adoption_status
from statloom.plans.engagement.demand import WINDOW_MINUTES
from statloom.sources.stored_table import StoredTable, keep_latest
from statloom.streaming.runner import start

COUNT_SCHEMA = "window_start timestamp_ntz, login_count bigint"
ADOPTER_SCHEMA = "user_id bigint, adopted_on date"


def get_login_count_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, f"{folder}/login_counts", COUNT_SCHEMA, keep_latest(["window_start"])
    )


def get_adopter_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, f"{folder}/adopted_users", ADOPTER_SCHEMA, keep_latest(["user_id"])
    )


def _start_upsert_stream(
    updates: DataFrame, table: StoredTable, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch:
            table.upsert(batch_id, batch_df)
        else:
            # This batch was committed before a restart, but Spark only saves its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    return start(updates, folder, upsert_batch, trigger_interval)


def start_login_counts_stream(
    logins: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the running count for each 15-minute window into the login count table."""
    counts = window_counts(logins, "time_stamp", WINDOW_MINUTES, "login_count")
    return _start_upsert_stream(
        counts,
        get_login_count_table(logins.sparkSession, folder),
        f"{folder}/login_counts",
        trigger_interval,
    )


def start_adopted_users_stream(
    logins: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts adopted users. A late login may qualify a user or move their adoption date earlier."""
    adopters = adoption_status(logins).filter("adopted").select("user_id", "adopted_on")
    return _start_upsert_stream(
        adopters,
        get_adopter_table(logins.sparkSession, folder),
        f"{folder}/adopted_users",
        trigger_interval,
    )
