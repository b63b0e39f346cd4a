"""Streaming document scoring with a saved text model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from statloom.operators.naive_bayes import NaiveBayes
from statloom.sources.stored_table import AppendedTable
from statloom.streaming.runner import start
from statloom.workspace import repartition_small_scan

SCORE_SCHEMA = "doc_id bigint, known_tokens bigint, log_odds double, predicted boolean"


def get_score_table(spark: SparkSession, folder: str) -> AppendedTable:
    return AppendedTable(spark, f"{folder}/scores", SCORE_SCHEMA)


def start_scoring_stream(
    documents: DataFrame,
    model: NaiveBayes,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each incoming document's score to the score table exactly once."""
    score_table = get_score_table(documents.sparkSession, folder)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        score_table.append(
            batch_id,
            model.score(repartition_small_scan(batch_df, "doc_id"), "doc_id", "text"),
        )

    return start(documents, f"{folder}/scores", score_batch, trigger_interval)
