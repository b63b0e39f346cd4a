"""Engagement queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from statloom.plans.engagement import adoption, demand, inputs


def adopted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether and when each user logged in on four distinct days within a week."""
    return adoption.adoption_status(inputs.logins(spark, data_dir))


def login_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps between each user's login days and the rolling span of their last four login days."""
    return adoption.login_gaps(inputs.logins(spark, data_dir))


def adoption_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user feature table with adoption labels."""
    return adoption.user_features(
        adopted_users(spark, data_dir), inputs.users(spark, data_dir)
    )


def adoption_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user features by their importance in predicting adoption.

    `jobs.explain_adoption` computes the same ranking from Parquet or CSV exports and writes the result.
    """
    return adoption.rank_predictors(adoption_features(spark, data_dir))


def login_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins per 15-minute window, including empty windows.

    `jobs.count_logins` also accepts logins as CSV or as JSON objects of parallel arrays.
    """
    return demand.login_demand(inputs.logins(spark, data_dir))["demand"]


def login_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins by time of day, in 96 buckets of 15 minutes."""
    return demand.login_demand(inputs.logins(spark, data_dir))["time_of_day"]
