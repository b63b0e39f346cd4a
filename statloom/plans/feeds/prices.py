"""Daily prices parsed from saved responses. Each response covers one ticker, with one positional array per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, parse_double
from statloom.functions.dates import parse_day
from statloom.operators.ranking import deduplicate_by_key
from statloom.operators.reshape import unnest
from statloom.operators.series import Series
from statloom.sources.json_documents import parse_document

FEED = "prices"
RESPONSE_SCHEMA = "struct<dataset_data: struct<data: array<array<string>>>>"
DAY_KEY = ["ticker", "trade_date"]

# Array index of each field in a daily row; the date is at index 0.
FIELD_POSITIONS = {
    "open_price": 1,
    "high_price": 2,
    "low_price": 3,
    "close_price": 4,
    "volume": 6,
}


def parse_responses(files: DataFrame) -> DataFrame:
    """Parse each price response into a `days` array, keeping the raw `body` only when no array can be parsed."""
    days = parse_document("body", RESPONSE_SCHEMA)["dataset_data"]["data"]
    responses = files.filter(F.col("feed") == FEED).select(
        "file_id", "subject", "saved_at", "body", days.alias("days")
    )
    return responses.withColumn("body", F.when(F.col("days").isNull(), F.col("body")))


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Return responses that are invalid JSON or have no array of daily rows, with the raw body for inspection."""
    return responses.filter(F.col("days").isNull()).drop("days")


def daily_prices(responses: DataFrame) -> DataFrame:
    """Return typed prices deduplicated by ticker and day, keeping the latest saved row with its file_id and saved_at."""
    source_cols = F.col("subject").alias("ticker"), "file_id", "saved_at"
    parsed_prices = unnest(responses, "days", source_cols, "position", "cells").select(
        "ticker",
        parse_day(F.get("cells", 0)).alias("trade_date"),
        *[
            parse_double(F.get("cells", position)).alias(name)
            for name, position in FIELD_POSITIONS.items()
        ],
        "file_id",
        "saved_at",
        "position",
    )
    valid_prices = parsed_prices.filter(all_present("trade_date"))
    return deduplicate_by_key(
        valid_prices, DAY_KEY, ["saved_at", "file_id", "position"], last=True
    ).drop("position")


def yearly_summary(prices: DataFrame) -> DataFrame:
    """Aggregate price extremes, largest close-to-close changes, and mean and median volume per ticker and year.

    A group has at most 366 rows, so an exact in-memory median is safe here.
    """
    previous_close = Series(["ticker", "trade_year"], "trade_date").previous_known(
        "close_price"
    )
    with_year = prices.withColumn("trade_year", F.year("trade_date"))
    return (
        with_year.withColumn("move", F.col("close_price") - previous_close)
        .groupBy("ticker", "trade_year")
        .agg(
            F.count("*").alias("trading_days"),
            F.max("open_price").alias("highest_open"),
            F.min("open_price").alias("lowest_open"),
            F.max(F.col("high_price") - F.col("low_price")).alias("widest_range"),
            F.max("move").alias("max_move"),
            F.min("move").alias("min_move"),
            F.max(F.abs("move")).alias("max_abs_move"),
            F.avg("volume").alias("mean_volume"),
            F.median("volume").alias("median_volume"),
        )
    )
