"""Rider queries over the tables in a data directory: profiling, hypothesis tests, regression and classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import (
    charts,
    features,
    inference,
    logistic,
    permutations,
    profile,
    regression,
    sampling,
)
from statloom.operators.clustering.density import dbscan
from statloom.operators.normality import shapiro_wilk
from statloom.operators.reshape import stack_labelled
from statloom.plans.riders import jobs
from statloom.plans.riders.inputs import riders
from statloom.plans.riders.jobs import (
    PREMIUM,
    PREMIUM_PREDICTORS,
    RATING,
    RATING_PREDICTORS,
)
from statloom.workspace import map_concurrently, new_scratch_path

KEY = "rider_id"
GIVEN_RATING = "avg_rating_of_driver"
EARLY_TRIPS = "trips_in_first_30_days"
RATING_CAP = 5.0
NUMERIC_COLUMNS = (
    "avg_dist",
    RATING,
    GIVEN_RATING,
    "avg_surge",
    "surge_pct",
    EARLY_TRIPS,
    "weekday_pct",
)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.describe(riders(spark, data_dir), NUMERIC_COLUMNS)


def narrow_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write downcast copies of the rider and user tables, and return the smallest safe type for each column."""
    return jobs.narrow_tables(spark, data_dir, new_scratch_path(spark, "narrow"))[
        "narrow_types"
    ]


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns."""
    return profile.correlations(riders(spark, data_dir), NUMERIC_COLUMNS)


def histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram for each numeric column."""
    return charts.histograms(riders(spark, data_dir), NUMERIC_COLUMNS, bins)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D bin counts for a scatter matrix of the numeric columns."""
    return charts.pair_density(riders(spark, data_dir), NUMERIC_COLUMNS)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel density estimate and fitted normal curve of driver ratings for each city."""
    return charts.density_curves(riders(spark, data_dir), GIVEN_RATING, ["city"])


def one_sample_z(
    spark: SparkSession, data_dir: str, stated_mean: float = 4.5
) -> DataFrame:
    """Run a one-sample z-test of each city's mean driver rating against `stated_mean`, and count outliers."""
    return inference.one_sample_z(
        riders(spark, data_dir), GIVEN_RATING, stated_mean, ["city"]
    )


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Shapiro-Wilk normality test on log trip distance for each city and sign-up date."""
    log_dist_df = (
        riders(spark, data_dir)
        .filter(F.col("avg_dist") > 0)
        .withColumn("log_dist", F.log("avg_dist"))
    )
    return shapiro_wilk(log_dist_df, "log_dist", KEY, ["city", "signup_date"])


def bootstrap_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Resample the riders with replacement."""
    return sampling.bootstrap(riders(spark, data_dir), KEY, seed).select(
        KEY, "copy_no", "avg_dist", GIVEN_RATING
    )


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Split riders into a 30% test set and five training folds stratified by premium status."""
    labels_df = riders(spark, data_dir).select(KEY, PREMIUM)
    return sampling.train_test_split(
        labels_df, KEY, PREMIUM, test_share=0.3, folds=5, seed=seed
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores for each rider's distance, surge percentage, early trips and weekday percentage."""
    z_columns = {
        "z_dist": "avg_dist",
        "z_surge": "surge_pct",
        "z_trips": EARLY_TRIPS,
        "z_weekday": "weekday_pct",
    }
    return features.standardize(riders(spark, data_dir), z_columns).select(
        KEY, *z_columns
    )


def ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rider rating on distance, surge percentage and weekday percentage, and return the coefficients.

    Use `jobs.regress_ratings` for a custom response or predictors.
    """
    model = regression.fit_ols(riders(spark, data_dir), RATING, RATING_PREDICTORS)
    return regression.coefficient_table(spark, model).drop("r2", "f")


def ols_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three nested rating regressions to test whether each added predictor group improves the fit."""
    predictor_groups = [["avg_dist"], ["surge_pct", "weekday_pct"], [EARLY_TRIPS]]
    return regression.compare_nested(riders(spark, data_dir), RATING, predictor_groups)


def ols_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's residual and influence measures for the rating regression."""
    riders_df = riders(spark, data_dir)
    return regression.influence(
        riders_df, KEY, regression.fit_ols(riders_df, RATING, RATING_PREDICTORS)
    )


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q plot data for the rating regression's residuals."""
    riders_df = riders(spark, data_dir)
    return regression.residual_quantiles(
        riders_df, KEY, regression.fit_ols(riders_df, RATING, RATING_PREDICTORS)
    )


def ols_trimmed_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rating regression on all riders and on those rated strictly between 0 and `RATING_CAP`."""
    riders_df = riders(spark, data_dir)
    samples = {
        "all": riders_df,
        "trimmed": riders_df.filter((F.col(RATING) > 0) & (F.col(RATING) < RATING_CAP)),
    }
    models = map_concurrently(
        spark,
        lambda df: regression.fit_ols(df, RATING, RATING_PREDICTORS),
        samples.values(),
    )
    tables = {
        name: regression.coefficient_table(spark, model)
        for name, model in zip(samples, models)
    }
    return stack_labelled(tables, "fit").select(
        "fit", "term", "coefficient", "std_error", "n", "r2", "f"
    )


def logistic_fit(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Fit a logistic regression of premium status on distance and early trips, and return the coefficients."""
    model = logistic.fit_logistic(
        riders(spark, data_dir), PREMIUM, PREMIUM_PREDICTORS, c
    )
    return logistic.coefficient_table(spark, model)


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate five regularisation strengths for the premium model on five contiguous folds.

    `jobs.compare_penalties` also saves the mean score for each strength and the best strength.
    """
    return logistic.cross_validate(
        riders(spark, data_dir), KEY, PREMIUM, PREMIUM_PREDICTORS
    )["scores"]


def logistic_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rider's premium probability with a model tuned and fitted on the training split only.

    `jobs.classify_riders` also saves the score for each regularisation strength and the training and test accuracy.
    """
    return logistic.classify(riders(spark, data_dir), KEY, PREMIUM, PREMIUM_PREDICTORS)[
        "predictions"
    ]


def decision_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the premium model's decision surface over a grid of distance and early trips."""
    return logistic.decision_grid(riders(spark, data_dir), PREMIUM, *PREMIUM_PREDICTORS)


def dbscan_clusters(
    spark: SparkSession, data_dir: str, radius: float = 0.5, min_points: int = 5
) -> DataFrame:
    """Cluster riders by distance and weekday percentage with DBSCAN. Noise points get cluster ID -1."""
    # Add a floating-point tolerance so that points exactly one radius apart still count as neighbours.
    clustered_df = dbscan(
        riders(spark, data_dir),
        KEY,
        ["avg_dist", "weekday_pct"],
        radius + 1e-9,
        min_points,
    )
    return clustered_df.select(
        KEY, "kind", F.coalesce("cluster", F.lit(-1)).alias("cluster_id")
    )
