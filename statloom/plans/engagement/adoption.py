"""User adoption analysis. A user counts as adopted after logging in on enough distinct days within a short window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import clip, flag
from statloom.functions.dates import elapsed_days, from_epoch
from statloom.operators.events import active_days, first_burst
from statloom.operators.features import build_code_table, with_codes
from statloom.operators.forest_votes import Poll
from statloom.operators.forests import RANKING_FOREST, experiment, importance_table
from statloom.operators.series import Series
from statloom.operators.trees import ForestSettings
from statloom.workspace import run_concurrently

LOGIN_DAYS = 4
SPAN_DAYS = 7
TEST_SHARE = 0.4

FEATURES = (
    "days_creation_login",
    "creation_source_code",
    "invited_by_user_id",
    "org_id",
    "enabled_for_marketing_drip",
    "opted_in_to_mailing_list",
)


def adoption_status(
    logins: DataFrame, login_days: int = LOGIN_DAYS, span_days: int = SPAN_DAYS
) -> DataFrame:
    """Return each user's login day count, last login day, adoption flag and adoption date. Supports streaming input."""
    users = active_days(logins, "user_id", "time_stamp")
    return users.withColumn(
        "adopted_on", first_burst("days", login_days, span_days)
    ).select(
        "user_id",
        F.size("days").cast("bigint").alias("login_days"),
        F.array_max("days").alias("last_login_day"),
        F.col("adopted_on").isNotNull().alias("adopted"),
        "adopted_on",
    )


def login_gaps(logins: DataFrame, login_days: int = LOGIN_DAYS) -> DataFrame:
    """Compute the gap since each user's previous login day and the rolling span of their last `login_days` login days.

    The distribution of spans shows how many users would count as adopted for a given `span_days`.
    """
    days = active_days(logins, "user_id", "time_stamp").select(
        "user_id", F.explode("days").alias("login_day")
    )
    history = Series(["user_id"], "login_day")
    gaps = days.withColumn(
        "gap_days", F.datediff("login_day", history.previous("login_day"))
    )
    return gaps.withColumn(
        "span_days", history.rolling_sum("gap_days", login_days - 1).cast("int")
    )


def user_features(status: DataFrame, users: DataFrame) -> DataFrame:
    """Build the label and `FEATURES` columns for every user with an account or a login.

    Falls back to the last login day when the account has no last session time.
    """
    encoded = with_codes(
        users, build_code_table(users, "creation_source", "creation_source_code")
    )
    all_users = encoded.withColumnRenamed("object_id", "user_id").join(
        status, "user_id", "full"
    )
    last_session = F.coalesce(
        from_epoch("last_session_creation_time"),
        F.col("last_login_day").cast("timestamp_ntz"),
    )
    tenure_days = clip(elapsed_days("creation_time", "last_session"), lower=0)
    labelled = all_users.withColumn("last_session", last_session).withColumns(
        {
            "adopted": flag(F.col("adopted")),
            "days_creation_login": F.when(F.col("last_session").isNull(), 0).otherwise(
                tenure_days
            ),
        }
    )
    filled = labelled.fillna({"creation_source_code": -1, "invited_by_user_id": 0})
    return filled.select("user_id", "adopted", "last_session", *FEATURES)


def rank_predictors(
    features: DataFrame, settings: ForestSettings = RANKING_FOREST, seed: int = 0
) -> DataFrame:
    """Train a random forest to predict adoption and return its feature importances with test set metrics."""
    with experiment(features, "user_id", "adopted", FEATURES, TEST_SHARE, seed) as run:
        forest = run.fit(settings)
    spark = features.sparkSession
    test_class_counts = run.rows.filter("is_test").groupBy("adopted").count()
    importances, ((_, accuracy),), (majority_share,) = run_concurrently(
        spark,
        lambda: importance_table(spark, forest),
        lambda: run.accuracies(forest.grown, [Poll(0, settings)]),
        test_class_counts.agg(F.max("count") / F.sum("count")).first,
    )
    return importances.withColumns(
        {
            "test_rows": F.lit(run.test_rows).cast("bigint"),
            "test_accuracy": F.lit(accuracy).cast("double"),
            "majority_share": F.lit(majority_share).cast("double"),
        }
    )
