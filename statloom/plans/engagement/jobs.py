"""Engagement jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from statloom.plans.engagement import adoption, demand, inputs, trials
from statloom.sources.outputs import Outputs, Tables


def explain_adoption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    file_format: str = "parquet",
    login_days: int = adoption.LOGIN_DAYS,
    span_days: int = adoption.SPAN_DAYS,
    seed: int = 0,
) -> Tables:
    """Label users from Parquet or CSV login data and rank the predictors of adoption."""
    outputs = Outputs(spark, out_dir)
    status = adoption.adoption_status(
        inputs.logins(spark, data_dir, file_format), login_days, span_days
    )
    features = outputs.publish(
        "features",
        adoption.user_features(status, inputs.users(spark, data_dir, file_format)),
    )
    return {
        "features": features,
        "ranking": outputs.publish(
            "ranking", adoption.rank_predictors(features, seed=seed)
        ),
    }


def count_logins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    file_format: str = "parquet",
    time_field: str = "time_stamp",
    minutes: int = demand.WINDOW_MINUTES,
) -> Tables:
    """Count logins per window and by time of day from Parquet, CSV or JSON input."""
    logins = inputs.logins(spark, data_dir, file_format, time_field)
    return Outputs(spark, out_dir).publish_all(demand.login_demand(logins, minutes))


def count_trial_outcomes(
    spark: SparkSession,
    stata_dir: str,
    out_dir: str,
    arm: str = "arm",
    outcome: str = "outcome",
) -> Tables:
    """Count binary outcomes per trial arm from a directory of Stata files."""
    rates = trials.outcome_rates(trials.read_trial(spark, stata_dir, arm, outcome))
    return Outputs(spark, out_dir).publish_all({"outcome_rates": rates})
