"""Feed queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.plans.feeds import inputs, prices, themes


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per ticker and trading day.

    `jobs.summarise_prices` also writes malformed responses to a separate output.
    """
    return prices.daily_prices(inputs.price_responses(spark, data_dir)).drop("saved_at")


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's yearly price extremes, largest price changes, and mean and median volume."""
    return prices.yearly_summary(price_history(spark, data_dir))


def project_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's themes, with missing names imputed."""
    return themes.fill_theme_names(inputs.project_exports(spark, data_dir))


def top_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent project themes.

    `jobs.summarise_exports` also accepts a directory of JSON files and writes malformed ones to a separate output.
    """
    return themes.leading_themes(inputs.project_exports(spark, data_dir))


def top_project_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most project records."""
    return themes.top_countries(inputs.project_exports(spark, data_dir))
