"""Streaming upserts of saved price responses into a daily price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from statloom.plans.feeds.prices import (
    DAY_KEY,
    daily_prices,
    parse_responses,
    unreadable_responses,
)
from statloom.sources.stored_table import AppendedTable, StoredTable, keep_latest
from statloom.streaming.runner import start
from statloom.workspace import materialize, repartition_small_scan

DEAD_LETTER_SCHEMA = (
    "file_id bigint, subject string, saved_at timestamp_ntz, body string"
)
PRICE_SCHEMA = """
    ticker string, trade_date date, open_price double, high_price double, low_price double, close_price double,
    volume double, file_id bigint, saved_at timestamp_ntz
"""


def get_price_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the price table, which keeps each day's most recently saved prices regardless of arrival order."""
    return StoredTable(
        spark,
        f"{folder}/prices",
        PRICE_SCHEMA,
        keep_latest(DAY_KEY, ["saved_at", "file_id"]),
    )


def get_dead_letter_table(spark: SparkSession, folder: str) -> AppendedTable:
    return AppendedTable(spark, f"{folder}/unreadable", DEAD_LETTER_SCHEMA)


def start_prices_stream(
    files: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts prices and dead-letters malformed responses. Older responses never overwrite newer ones."""
    price_table = get_price_table(files.sparkSession, folder)
    dead_letter_table = get_dead_letter_table(files.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses = materialize(
            parse_responses(repartition_small_scan(batch_df, "file_id"))
        )
        dead_letter_table.append(batch_id, unreadable_responses(responses))
        price_table.upsert(batch_id, daily_prices(responses))

    return start(files, f"{folder}/prices", upsert_batch, trigger_interval)
