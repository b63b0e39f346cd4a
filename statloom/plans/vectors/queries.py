"""Embedding queries over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import all_present
from statloom.operators.clustering.metric_density import dbscan_rows
from statloom.operators.clustering.silhouette import silhouettes
from statloom.operators.joins import with_group_aggregates
from statloom.operators.pca import (
    is_complete_vector,
    principal_components,
    variance_table,
)
from statloom.sources.tables import read_table
from statloom.workspace import materialize, create_local_df

DIMENSIONS = 64


def _read_valid_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").filter(
        is_complete_vector("embedding", dimensions)
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's coordinates on the two leading principal components; a plane needs at least three vectors."""
    vectors_df = _read_valid_embeddings(spark, data_dir)
    pca = principal_components(vectors_df, "embedding")
    if pca is None or pca.n < 3:
        return create_local_df(spark, [], "vec_id bigint, x double, y double")
    return vectors_df.withColumn("xy", pca.project("embedding", 2)).selectExpr(
        "vec_id", "xy[0] as x", "xy[1] as y"
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of each principal component."""
    return variance_table(
        spark,
        principal_components(_read_valid_embeddings(spark, data_dir), "embedding"),
    )


def silhouette_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of each labelled vector, with per-label and overall means."""
    labelled_df = _read_valid_embeddings(spark, data_dir).filter(all_present("label"))
    vectors_df = labelled_df.selectExpr(
        "vec_id", "label as cluster", "embedding as vector"
    )
    deduped_df = vectors_df.groupBy("cluster", "vector").agg(
        F.min("vec_id").alias("point_id"), F.count("*").alias("weight")
    )
    weighted_mean = F.sum(F.col("silhouette") * F.col("weight")) / F.sum("weight")
    scores_df = with_group_aggregates(
        materialize(silhouettes(deduped_df)), overall_mean=weighted_mean
    )
    scores_df = vectors_df.join(
        with_group_aggregates(scores_df, ["cluster"], cluster_mean=weighted_mean),
        ["cluster", "vector"],
    )
    return scores_df.selectExpr(
        "vec_id",
        "cluster as label",
        "a",
        "b",
        "silhouette",
        "cluster_mean",
        "overall_mean",
    )


def embedding_dbscan(
    spark: SparkSession,
    data_dir: str,
    radii: Sequence[float] = (0.5, 1.05, 1.15),
    min_points: Sequence[int] = (1, 2, 3, 5),
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Run DBSCAN for every combination of `radii` and `min_points`. Noise points get cluster ID -1."""
    # Add a floating-point tolerance so that points exactly one radius apart still count as neighbours.
    clustered_df = dbscan_rows(
        _read_valid_embeddings(spark, data_dir, dimensions),
        "vec_id",
        "embedding",
        radii,
        min_points,
        slack=1e-9,
    )
    return clustered_df.selectExpr(
        "radius", "min_points", "vec_id", "kind", "coalesce(cluster, -1) as cluster_id"
    )
