"""Cluster investors using binary indicator vectors of the company categories they have invested in."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present
from statloom.operators.clustering.density import dbscan_indicators
from statloom.operators.clustering.exemplars import exemplar_clusters
from statloom.operators.clustering.kmeans import cluster_spread, elbow_curve, kmeans
from statloom.operators.clustering.neighbours import build_knn_graph
from statloom.operators.clustering.points import (
    Points,
    collapse,
    label_rows,
    number_segments,
)
from statloom.operators.clustering.silhouette import mean_squared_silhouette
from statloom.operators.clustering.spectral import NEIGHBOURS, spectral
from statloom.operators.clustering.ward import ward
from statloom.operators.joins import with_group_aggregates
from statloom.operators.pca import principal_components
from statloom.operators.ranking import top_k
from statloom.operators.reshape import indicator_matrix, union_all
from statloom.plans.funding.companies import NAME
from statloom.workspace import map_concurrently, materialize

INVESTOR = "investor_name"
CATEGORY = "company_category_code"
CLUSTER_COUNTS = range(2, 11)


class Portfolios:
    """An investor-by-category indicator `matrix` and its `categories`, with methods for clustering investors."""

    def __init__(self, investments: DataFrame, companies: DataFrame):
        # Deduplicate both sides first so that repeated company rows do not fan out in the join.
        investor_companies = (
            investments.filter(all_present(INVESTOR)).select(INVESTOR, NAME).distinct()
        )
        company_categories = (
            companies.filter(all_present(CATEGORY)).select(NAME, CATEGORY).distinct()
        )
        self.matrix, self.categories = indicator_matrix(
            investor_companies.join(company_categories, NAME), INVESTOR, CATEGORY
        )

    @cached_property
    def points(self) -> Points:
        return collapse(self.matrix, INVESTOR, "indicators")

    def _investors(self, labelled: DataFrame) -> DataFrame:
        return label_rows(self.matrix, "indicators", labelled)

    def segments(
        self, k: int = 5, elbow_ks: Sequence[int] = CLUSTER_COUNTS, seed: int = 0
    ) -> dict[str, DataFrame]:
        """Return k-means `segments` with 2D PCA coordinates, category shares (`make_up`) and the `elbow` curve."""
        k = min(k, self.points.count)
        labelled = number_segments(
            kmeans(self.points, sorted({k, *elbow_ks}), seed=seed)
        )
        selected = labelled.filter(F.col("k") == k)
        components = principal_components(self.points.table, "vector", "weight")
        projected = selected.withColumn(
            "xy", components.project("vector", 2) if components else F.col("vector")
        )
        shares = cluster_spread(selected, ["segment"]).select(
            "*", F.posexplode("centre").alias("axis", "share")
        )
        category = (
            F.lit(self.categories)
            .cast("array<string>")[F.col("axis")]
            .alias("category")
        )
        return {
            "segments": self._investors(projected).selectExpr(
                INVESTOR, "segment", "xy[0] as x", "xy[1] as y"
            ),
            "make_up": shares.select(
                "segment", F.col("size").alias("investors"), category, "share"
            ),
            "elbow": elbow_curve(
                cluster_spread(labelled.filter(F.col("k").isin(*elbow_ks)))
            ),
        }

    def ward_clusters(self, ks: Sequence[int] = CLUSTER_COUNTS) -> DataFrame:
        """Assign each investor a segment for each k using Ward hierarchical clustering."""
        return self._investors(number_segments(ward(self.points, ks))).select(
            "k", INVESTOR, "segment"
        )

    def spectral_clusters(
        self, k: int = 5, gamma: float = 1.0, seed: int = 0
    ) -> DataFrame:
        """Assign investors to k segments using spectral clustering on a Gaussian similarity graph."""
        labelled = spectral(self.points, [min(k, self.points.count)], gamma, seed=seed)
        return self._investors(number_segments(labelled)).select(INVESTOR, "segment")

    def exemplars(
        self, damping: float = 0.7, preference: float | None = None
    ) -> DataFrame:
        """Run affinity propagation and return each investor's `exemplar` and cluster size."""
        labelled = exemplar_clusters(self.points, [damping], preference)
        sized = with_group_aggregates(
            materialize(labelled),
            ["cluster"],
            measure=True,
            cluster_size=F.sum("weight"),
        )
        is_exemplar = (F.col(INVESTOR) == F.col("cluster")).alias("is_exemplar")
        return self._investors(sized).select(
            INVESTOR, F.col("cluster").alias("exemplar"), is_exemplar, "cluster_size"
        )

    def rank_methods(
        self,
        ks: Sequence[int] = CLUSTER_COUNTS,
        dampings: Sequence[float] = (0.5, 0.7, 0.9),
        min_points: Sequence[int] = (2, 5, 20, 50),
    ) -> DataFrame:
        """Rank each clustering method and hyperparameter value by exact mean silhouette, with cluster and noise counts.

        Investors are compared by the Hamming distance between their category vectors. `silhouette` is averaged over
        clustered investors only. The ranking `score` counts noise points as 0, so a method cannot rank higher by
        labelling hard-to-cluster investors as noise. Both metrics are null when there is only one cluster.
        """
        points = self.points
        graph = build_knn_graph(points, NEIGHBOURS) if points.count > 1 else None
        methods = {
            "kmeans": (kmeans, "k", ks),
            "spectral": (partial(spectral, graph=graph), "k", ks),
            "ward": (ward, "k", ks),
            "density": (dbscan_indicators, "min_points", min_points),
            "exemplar": (partial(exemplar_clusters, graph=graph), "damping", dampings),
        }
        trial_keys = ["method", "parameter", "setting"]
        columns = points.table.columns

        def run_method(method: str) -> DataFrame:
            clusterer, parameter, values = methods[method]
            labels = (
                F.lit(method),
                F.lit(parameter),
                F.col(parameter).cast("double"),
                F.col("cluster").cast("string"),
            )
            return materialize(
                clusterer(points, values)
                .select(*labels, *columns)
                .toDF(*trial_keys, "cluster", *columns)
            )

        labelled = union_all(
            map_concurrently(self.matrix.sparkSession, run_method, methods)
        )
        counts = labelled.groupBy(*trial_keys).agg(
            F.count_distinct("cluster").alias("clusters"),
            F.sum("weight").alias("investors"),
            F.expr("sum(if(cluster is null, weight, 0))").alias("noise"),
        )
        scored = counts.join(
            mean_squared_silhouette(labelled, trial_keys), trial_keys, "left"
        )
        scored = scored.withColumn(
            "score", F.expr("silhouette * (investors - noise) / investors")
        )
        n_trials = sum(len(values) for _, _, values in methods.values())
        return top_k(
            scored, n_trials, [F.round("score", 12).desc_nulls_last(), *trial_keys]
        ).select("place", *scored.columns)
