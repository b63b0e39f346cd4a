"""Streaming jobs. Each processes the available files in `inbox` and returns, or keeps running with `every="1 minute"`."""

from __future__ import annotations

from pyspark.sql import SparkSession

from statloom.operators.naive_bayes import NaiveBayes
from statloom.sources.outputs import Outputs, Tables
from statloom.streaming import logins, prices, texts
from statloom.streaming.runner import read_file_stream


def follow_login_counts(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    files_per_batch: int = 1000,
    every: str | None = None,
    state_partitions: int | None = None,
) -> Tables:
    """Update login counts per 15-minute window as login files arrive."""
    stream = read_file_stream(spark, inbox, "logins", files_per_batch, state_partitions)
    logins.start_login_counts_stream(stream, out_dir, every).awaitTermination()
    return {"login_counts": logins.get_login_count_table(spark, out_dir).read()}


def follow_adopted_users(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    files_per_batch: int = 1000,
    every: str | None = None,
    state_partitions: int | None = None,
) -> Tables:
    """Update the adopted users table as login files arrive."""
    stream = read_file_stream(spark, inbox, "logins", files_per_batch, state_partitions)
    logins.start_adopted_users_stream(stream, out_dir, every).awaitTermination()
    return {"adopted_users": logins.get_adopter_table(spark, out_dir).read()}


def follow_prices(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> Tables:
    """Upsert saved price responses into the daily price table as new files arrive."""
    stream = read_file_stream(spark, inbox, "json_files", files_per_batch)
    prices.start_prices_stream(stream, out_dir, every).awaitTermination()
    return {
        "prices": prices.get_price_table(spark, out_dir).read(),
        "unreadable": prices.get_dead_letter_table(spark, out_dir).read(),
    }


def follow_documents(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    model_dir: str,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> Tables:
    """Score incoming documents with the model saved in `model_dir`."""
    stream = read_file_stream(spark, inbox, "documents", files_per_batch)
    texts.start_scoring_stream(
        stream, NaiveBayes.load(Outputs(spark, model_dir)), out_dir, every
    ).awaitTermination()
    return {"scores": texts.get_score_table(spark, out_dir).read()}
