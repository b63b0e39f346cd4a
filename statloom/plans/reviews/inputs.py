"""Load documents and labelled reviews from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.plans.reviews.classifier import KEY, join_labels
from statloom.sources.tables import read_table
from statloom.workspace import repartition_small_scan


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning small inputs to parallelise the expensive tokenisation step."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), KEY)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_labels(
        documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
