"""Funding queries over the tables in a data directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import profile
from statloom.operators.forest_nodes import load_forest, save_forest
from statloom.operators.ranking import trim_ends
from statloom.operators.reshape import crosstab
from statloom.plans.funding import companies, exploration, inputs
from statloom.sources.tables import read_table, read_tables
from statloom.workspace import materialize, new_scratch_path


def company_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the companies and acquisitions tables into one record per company name."""
    return inputs.master(spark, data_dir)


def company_round_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per company with funding round amounts, dates and days between rounds."""
    return companies.round_history(read_table(spark, data_dir, "rounds"))


def company_round_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the types of each company's first five funding rounds."""
    return companies.round_types(read_table(spark, data_dir, "rounds"))


def investor_round_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each funding round by the mean percentile rank of its investors' cumulative investment."""
    return companies.investor_scores(read_table(spark, data_dir, "investments"))


def company_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each company's founding, funding and acquisition."""
    return companies.milestones(*inputs.master_and_funding(spark, data_dir))


def milestone_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of the days between milestones, by company status."""
    return exploration.duration_quartiles(inputs.master(spark, data_dir))


def milestone_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms and pairwise densities of the days between company milestones."""
    return exploration.duration_distributions(company_milestones(spark, data_dir))


def funding_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each company's declared funding against its recorded funding."""
    return exploration.reconcile_funding(
        *read_tables(spark, data_dir, "companies", "rounds", "investments")
    )


def company_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's status and the 60 numeric features used to train the outcome models."""
    return inputs.features(spark, data_dir)


def round_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount and the distribution of days between rounds, by funding round number.

    This builds only the features it needs; `jobs.summarise_funding_rounds` reads the saved feature table instead.
    """
    return exploration.summarise_rounds(
        companies.funding_records(*inputs.master_and_funding(spark, data_dir))
    )


def funding_by_round_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funding round types by mean amount and by frequency."""
    return exploration.rank_round_types(read_table(spark, data_dir, "rounds"))


def top_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten investors by total amount and the top ten by investment frequency."""
    return exploration.top_k_investors(read_table(spark, data_dir, "investments"))


def top_funding_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by company count and the top ten by investment count."""
    return exploration.top_k_regions(
        *read_tables(spark, data_dir, "companies", "investments")
    )


def crosstab_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate companies by category and status, with each category's share of the total."""
    df = read_table(spark, data_dir, "companies")
    statuses = {status: status for status in exploration.STATUSES}
    return crosstab(
        df, "company_category_code", "status", statuses, other="other_status"
    )


def pairwise_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise z-tests for differences in mean declared funding between company categories.

    `jobs.compare_categories` also lists the significant pairs in z-score order, with their count and share.
    """
    return exploration.compare_categories(read_table(spark, data_dir, "companies"))


def trimmed_ranking(
    spark: SparkSession, data_dir: str, drop_first: int = 81, drop_last: int = 3
) -> DataFrame:
    """Rank companies by declared funding, excluding the lowest `drop_first` and highest `drop_last` rows."""
    declared = exploration.with_declared_total(read_table(spark, data_dir, "companies"))
    df = declared.select("row_id", "company_name", "total_usd", "funding_rounds")
    return trim_ends(df, ["total_usd", "row_id"], drop_first, drop_last).select(
        "place", *df.columns
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and distinct values in every column of the four funding tables."""
    tables = {
        name: read_table(spark, data_dir, name, as_stored=True)
        for name in inputs.TABLES
    }
    return profile.null_profile(tables)


def investor_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's portfolio categories as a binary indicator array."""
    matrix = inputs.portfolios(spark, data_dir).matrix
    return matrix.withColumn("n_categories", F.size(F.array_remove("indicators", 0)))


def investor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign investors to five k-means segments, with PCA coordinates for plotting.

    `jobs.segment_investors` also saves the elbow curve and each segment's category shares.
    """
    return inputs.portfolios(spark, data_dir).segments()["segments"]


def investor_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and the share of its investors that have invested in each category."""
    return inputs.portfolios(spark, data_dir).segments(elbow_ks=())["make_up"]


def investor_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares for 2 to 10 investor segments."""
    return inputs.portfolios(spark, data_dir).segments()["elbow"]


def ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group investors into 2 to 10 clusters using Ward hierarchical clustering."""
    return inputs.portfolios(spark, data_dir).ward_clusters()


def spectral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign investors to five segments using spectral clustering on their similarity graph."""
    return inputs.portfolios(spark, data_dir).spectral_clusters()


def exemplar_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each investor to a cluster exemplar using affinity propagation."""
    return inputs.portfolios(spark, data_dir).exemplars()


def cluster_method_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a hyperparameter sweep over five investor clustering methods and rank the results by mean silhouette."""
    return inputs.portfolios(spark, data_dir).rank_methods()
