"""Customer segmentation on a binary customer-by-item matrix with one column per ordered item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.clustering.kmeans import kmeans
from statloom.operators.clustering.points import collapse, label_rows, number_segments
from statloom.operators.ranking import top_k_per_group
from statloom.operators.sparse.kmeans import sparse_kmeans
from statloom.operators.sparse.matrix import SparseIndicators, build_sparse_indicators
from statloom.operators.sparse.pca import sparse_components
from statloom.workspace import materialize, run_concurrently, create_local_df

NUM_SEGMENTS = 5
NUM_TYPICAL_ITEMS = 10


def basket_matrix(orders: DataFrame, line_items: DataFrame) -> SparseIndicators:
    """Build a sparse indicator matrix of the parts each customer has ordered."""
    order_lines = line_items.select("l_orderkey", "l_partkey").join(
        orders, F.col("l_orderkey") == F.col("o_orderkey")
    )
    return build_sparse_indicators(order_lines, "o_custkey", "l_partkey")


def item_dictionary(matrix: SparseIndicators) -> DataFrame:
    """Return each ordered item with its zero-based matrix column index and customer count."""
    return matrix.items.selectExpr(
        "name as item_id", "number as item_no", "n as customers"
    )


def component_variances(
    matrix: SparseIndicators, n_components: int, seed: int = 0
) -> DataFrame:
    """Return the explained variance and explained variance ratio of each top principal component.

    The result is empty if there are fewer than two customers.
    """
    n, rows = matrix.n_entities, []
    if n > 1:
        total_var = matrix.items.agg(
            F.sum(F.col("n") * (1 - F.col("n") / n)) / (n - 1)
        ).first()[0]
        variances = sparse_components(
            matrix, n_components, seed=seed
        ).variances.tolist()
        rows = [
            (component, var, var / total_var if total_var else None)
            for component, var in enumerate(variances, 1)
        ]
    schema = "component int, explained_variance double, variance_share double"
    return create_local_df(matrix.items.sparkSession, rows, schema)


def _cluster_2d_projection(coordinates: DataFrame, k: int, seed: int) -> DataFrame:
    projected = materialize(
        coordinates.select("name", F.slice("values", 1, 2).alias("xy"))
    )
    points = collapse(projected, "name", "xy")
    labelled = label_rows(
        projected,
        "xy",
        number_segments(kmeans(points, [min(k, points.count)], seed=seed)),
    )
    return labelled.selectExpr(
        "name", "xy[0] as x", "xy[1] as y", "segment as plane_segment"
    )


def segment_customers(
    matrix: SparseIndicators, k: int = NUM_SEGMENTS, seed: int = 0
) -> dict[str, DataFrame]:
    """Return customer `segments`, segment `sizes` and `typical_items` (each segment's top items by customer count).

    `segment` comes from k-means on all items. `x` and `y` are the first two principal components, and `plane_segment`
    comes from k-means on that projection. Both labels are numbered from 0, ordered by each segment's first customer.
    """
    components = sparse_components(matrix, max(k, 2), seed=seed)
    clusters, projection = run_concurrently(
        matrix.items.sparkSession,
        lambda: sparse_kmeans(components, k, seed),
        lambda: _cluster_2d_projection(components.coordinates(), k, seed),
    )
    assignments = number_segments(
        clusters.members().withColumns({"k": F.lit(k), "point_id": F.col("name")})
    )
    sizes = assignments.groupBy("segment", "cluster").agg(
        F.count("*").alias("customers")
    )
    top_items = top_k_per_group(
        clusters.centres(), ["cluster"], NUM_TYPICAL_ITEMS, [F.desc("takers"), "name"]
    )
    columns = (
        "name as customer_id",
        "n as n_items",
        "segment",
        "x",
        "y",
        "plane_segment",
    )
    shares = "takers / customers as share", f"n / {matrix.n_entities} as overall_share"
    return {
        "segments": assignments.join(projection, "name").selectExpr(*columns),
        "sizes": sizes.drop("cluster"),
        "typical_items": top_items.join(sizes, "cluster").selectExpr(
            "segment", "place", "name as item_id", *shares
        ),
    }
