"""Load the funding tables from a data directory and build the inputs derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.plans.funding.companies import feature_table, master_records
from statloom.plans.funding.investors import Portfolios
from statloom.sources.tables import read_tables

TABLES = ("companies", "acquisitions", "rounds", "investments")


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_records(*read_tables(spark, data_dir, "companies", "acquisitions"))


def master_and_funding(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        master(spark, data_dir),
        *read_tables(spark, data_dir, "rounds", "investments"),
    ]


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(*master_and_funding(spark, data_dir))


def portfolios(spark: SparkSession, data_dir: str) -> Portfolios:
    return Portfolios(*read_tables(spark, data_dir, "investments", "companies"))
