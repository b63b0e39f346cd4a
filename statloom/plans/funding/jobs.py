"""Funding jobs. Jobs that take `features_dir` read the feature table written by `save_company_features`."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.forest_nodes import load_forest, save_forest
from statloom.operators.forest_tuning import SearchPlan, held_out_reports
from statloom.plans.funding import exploration, inputs, outcomes
from statloom.sources.outputs import Outputs, Tables
from statloom.sources.tables import read_table


def _load_features(spark: SparkSession, features_dir: str) -> DataFrame:
    return Outputs(spark, features_dir).read("company_features")


def save_company_features(spark: SparkSession, data_dir: str, out_dir: str) -> Tables:
    """Build and save one feature row per company from the four funding tables."""
    return Outputs(spark, out_dir).publish_all(
        {"company_features": inputs.features(spark, data_dir)}
    )


def summarise_funding_rounds(
    spark: SparkSession, features_dir: str, out_dir: str
) -> Tables:
    """Summarise amounts and days between rounds by funding round number, using the saved features."""
    summary = exploration.summarise_rounds(_load_features(spark, features_dir))
    return Outputs(spark, out_dir).publish_all({"round_summary": summary})


def model_outcomes(
    spark: SparkSession, features_dir: str, out_dir: str, seed: int = 0, **overrides
) -> Tables:
    """Predict company outcomes from the saved features and write all reports.

    `overrides` are passed to `SearchPlan.changed`.
    """
    outputs = Outputs(spark, out_dir)
    features = _load_features(spark, features_dir)
    saved = outputs.publish_all(
        outcomes.predict_outcomes(features, SearchPlan().changed(**overrides), seed)
    )
    return saved | outputs.publish_all(held_out_reports(saved["predictions"], "status"))


def search_outcome_settings(
    spark: SparkSession, features_dir: str, out_dir: str, seed: int = 0, **overrides
) -> Tables:
    """Run the full hyperparameter search on the saved features.

    Reports accuracy by number of trees, depth, leaf size and split size.
    """
    plan = outcomes.FULL_SEARCH.changed(**overrides)
    features = _load_features(spark, features_dir)
    return Outputs(spark, out_dir).publish_all(
        outcomes.tune_in_full(features, plan, seed=seed)
    )


def save_outcome_forest(
    spark: SparkSession, features_dir: str, out_dir: str, seed: int = 0, **settings
) -> Tables:
    """Train the outcome forest on the saved features and save it as a table. `settings` are `ForestSettings` fields."""
    settings = replace(outcomes.PROSPECT_FOREST, **settings)
    features = _load_features(spark, features_dir)
    return {
        "nodes": save_forest(
            outcomes.grow_outcome_forest(features, settings, seed), out_dir
        )
    }


def score_prospects(
    spark: SparkSession, features_dir: str, out_dir: str, forest_dir: str | None = None
) -> Tables:
    """Rank companies using the saved features and the pretrained forest in `forest_dir` (default: `out_dir`)."""
    prospects = outcomes.rank_prospects(
        _load_features(spark, features_dir), load_forest(spark, forest_dir or out_dir)
    )
    return Outputs(spark, out_dir).publish_all({"prospects": prospects})


def compare_categories(
    spark: SparkSession, data_dir: str, out_dir: str, alpha: float = 0.01
) -> Tables:
    """Run pairwise z-tests on declared funding by company category, then list and count the significant pairs."""
    outputs = Outputs(spark, out_dir)
    tests = outputs.publish(
        "tests",
        exploration.compare_categories(read_table(spark, data_dir, "companies"), alpha),
    )
    return {"tests": tests} | outputs.publish_all(exploration.rejection_reports(tests))


def segment_investors(
    spark: SparkSession, data_dir: str, out_dir: str, k: int = 5, seed: int = 0
) -> Tables:
    """Segment investors by portfolio categories, and report the elbow curve and each segment's category shares."""
    return Outputs(spark, out_dir).publish_all(
        inputs.portfolios(spark, data_dir).segments(k, seed=seed)
    )
