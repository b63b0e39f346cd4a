"""Analysis of binary-outcome trials delivered as Stata files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import quoted
from statloom.sources.stata import read_stata


def read_trial(
    spark: SparkSession, stata_dir: str, arm: str = "arm", outcome: str = "outcome"
) -> DataFrame:
    """Read the given string and numeric fields from every Stata file in `stata_dir` as (arm, outcome)."""
    return read_stata(
        spark, stata_dir, f"{quoted(arm)} string, {quoted(outcome)} double"
    ).toDF("arm", "outcome")


def outcome_rates(records: DataFrame) -> DataFrame:
    """Return each arm's total, missing and positive (outcome 1) counts and its positive rate among non-null outcomes."""
    non_null_count = F.count("outcome")
    positive_count = F.count_if(F.col("outcome") == 1)
    return records.groupBy("arm").agg(
        F.count("*").alias("n"),
        (F.count("*") - non_null_count).alias("n_missing"),
        positive_count.alias("n_yes"),
        F.try_divide(positive_count, non_null_count).alias("rate"),
    )
