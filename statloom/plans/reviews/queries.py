"""Text analysis queries over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from statloom.operators import naive_bayes, terms
from statloom.plans.reviews import classifier, inputs
from statloom.plans.reviews.classifier import KEY, MIN_DOCUMENTS
from statloom.sources.tables import read_tables

# English words that are too common to be informative.
STOP_WORDS = ("and", "for", "in", "is", "it", "of", "that", "the", "to", "with")


def _train_model(
    spark: SparkSession, data_dir: str
) -> tuple[naive_bayes.NaiveBayes, DataFrame]:
    tokenised_df = classifier.tokenise(inputs.reviews(spark, data_dir))
    return naive_bayes.train(tokenised_df, min_documents=MIN_DOCUMENTS), tokenised_df


def reviewer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and positive rate for each source."""
    return classifier.compute_source_positive_rates(
        classifier.join_labels(*read_tables(spark, data_dir, "documents", "labels"))
    )


def bag_of_words(
    spark: SparkSession, data_dir: str, min_documents: int | float = MIN_DOCUMENTS
) -> DataFrame:
    """Build the sparse document-term count matrix."""
    return terms.bag_of_words(
        inputs.documents(spark, data_dir), KEY, "text", min_documents
    )


def tfidf(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for each document."""
    return terms.tfidf(inputs.documents(spark, data_dir), KEY, "text", stop_words)


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Naive Bayes model on all labelled documents and return its per-term parameters."""
    return _train_model(spark, data_dir)[0].as_table()


def naive_bayes_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated log-likelihood for each smoothing value."""
    return classifier.tune_smoothing(
        classifier.tokenise(inputs.reviews(spark, data_dir))
    )


def predictive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most predictive terms for each class."""
    return _train_model(spark, data_dir)[0].predictive_terms(10)


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five documents with the largest prediction error in each class."""
    model, tokenised_df = _train_model(spark, data_dir)
    return naive_bayes.worst_errors(
        model.score_bags(tokenised_df, [KEY, "positive"]), KEY, 5
    )


def review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled document with a model tuned and trained on the training split only.

    `jobs.train_review_classifier` also saves the accuracy, the confusion matrix and the model for `score_documents`.
    """
    return classifier.train_classifier(inputs.reviews(spark, data_dir)).predictions
