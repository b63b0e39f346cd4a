"""Customer jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from statloom.plans.customers import baskets
from statloom.sources.outputs import Outputs, Tables
from statloom.sources.tables import read_tables


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    k: int = baskets.NUM_SEGMENTS,
    seed: int = 0,
) -> Tables:
    """Segment customers by the items they ordered, and report each segment's size and typical items."""
    matrix = baskets.basket_matrix(*read_tables(spark, data_dir, "orders", "lineitem"))
    return Outputs(spark, out_dir).publish_all(
        baskets.segment_customers(matrix, k, seed)
    )
