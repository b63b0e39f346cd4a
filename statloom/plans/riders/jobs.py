"""Rider jobs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from statloom.operators import logistic, regression
from statloom.operators.forest_tuning import SearchPlan, held_out_reports
from statloom.operators.profile import cast_to_narrow, narrow_types
from statloom.plans.riders import inputs, retention
from statloom.sources.outputs import Outputs, Tables
from statloom.sources.tables import read_table
from statloom.workspace import map_concurrently, create_local_df

RATING = "avg_rating_by_driver"
RATING_PREDICTORS = ("avg_dist", "surge_pct", "weekday_pct")
PREMIUM = "premium_user"
PREMIUM_PREDICTORS = ("avg_dist", "trips_in_first_30_days")


def model_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    file_format: str = "parquet",
    seed: int = 0,
    **search_options,
) -> Tables:
    """Predict retention from Parquet or JSON and save all reports. Pass `search_options` to `SearchPlan.changed`."""
    outputs = Outputs(spark, out_dir)
    riders_df = inputs.riders(spark, data_dir, file_format)
    published = outputs.publish_all(
        retention.predict_retention(
            riders_df, SearchPlan().changed(**search_options), seed
        )
    )
    return published | outputs.publish_all(
        held_out_reports(published["predictions"], "active")
    )


def classify_riders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    label: str = PREMIUM,
    features: Sequence[str] = PREMIUM_PREDICTORS,
    **options,
) -> Tables:
    """Split the data, then tune, refit and score a logistic regression. Pass `options` to `logistic.classify`."""
    tables = logistic.classify(
        inputs.riders(spark, data_dir), "rider_id", label, features, **options
    )
    return Outputs(spark, out_dir).publish_all(tables)


def compare_penalties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    label: str = PREMIUM,
    features: Sequence[str] = PREMIUM_PREDICTORS,
    **options,
) -> Tables:
    """Cross-validate logistic regression regularisation strengths. Pass `options` to `logistic.cross_validate`."""
    tables = logistic.cross_validate(
        inputs.riders(spark, data_dir), "rider_id", label, features, **options
    )
    return Outputs(spark, out_dir).publish_all(tables)


def regress_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    response: str = RATING,
    predictors: Sequence[str] = RATING_PREDICTORS,
) -> Tables:
    """Fit an OLS regression and save its coefficients, per-rider influence measures and residual quantiles."""
    riders_df = inputs.riders(spark, data_dir)
    model = regression.fit_ols(riders_df, response, predictors)
    return Outputs(spark, out_dir).publish_all(
        {
            "coefficients": regression.coefficient_table(spark, model),
            "influence": regression.influence(riders_df, "rider_id", model),
            "residual_quantiles": regression.residual_quantiles(
                riders_df, "rider_id", model
            ),
        }
    )


def narrow_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    tables: Sequence[str] = ("riders", "app_users"),
) -> Tables:
    """Save each table with numeric columns downcast to the smallest safe types, and report the chosen types."""
    outputs = Outputs(spark, out_dir)

    def downcast_table(name: str) -> tuple[DataFrame, list[tuple]]:
        df = read_table(spark, data_dir, name, as_stored=True)
        dtypes = narrow_types(df)
        return outputs.publish(name, cast_to_narrow(df, dtypes)), [
            (name, *item) for item in dtypes.items()
        ]

    published, report_rows = zip(*map_concurrently(spark, downcast_table, tables))
    report_df = create_local_df(
        spark,
        chain(*report_rows),
        "table_name string, column_name string, narrow_type string",
    )
    return {
        **dict(zip(tables, published)),
        "narrow_types": outputs.publish("narrow_types", report_df),
    }
