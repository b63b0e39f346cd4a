"""Customer queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.sparse.matrix import SparseIndicators
from statloom.plans.customers import baskets
from statloom.sources.tables import read_tables


def _load_basket_matrix(spark: SparkSession, data_dir: str) -> SparseIndicators:
    return baskets.basket_matrix(*read_tables(spark, data_dir, "orders", "lineitem"))


def customer_part_segments(
    spark: SparkSession, data_dir: str, k: int = baskets.NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers into k segments by ordered items, adding their coordinates and segment in a 2D PCA projection.

    `jobs.segment_customers` also writes each segment's size and typical items.
    """
    return baskets.segment_customers(_load_basket_matrix(spark, data_dir), k)[
        "segments"
    ]


def customer_part_variance(
    spark: SparkSession, data_dir: str, components: int = 10
) -> DataFrame:
    """Return the variance in customer orders explained by each top principal component."""
    return baskets.component_variances(_load_basket_matrix(spark, data_dir), components)


def ordered_part_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ordered item with its column index in the customer-by-item matrix and its customer count."""
    return baskets.item_dictionary(_load_basket_matrix(spark, data_dir))
