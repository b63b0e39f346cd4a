"""Tune and train a review classifier from documents and quality labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, is_true
from statloom.operators import naive_bayes
from statloom.operators.evaluation import confusion_matrix
from statloom.operators.ordered import number_rows
from statloom.operators.sampling import contiguous_folds, held_out
from statloom.operators.terms import term_bags
from statloom.workspace import materialize

KEY = "doc_id"
MIN_DOCUMENTS = 3
ALPHAS = (0.1, 1.0, 5.0, 10.0, 50.0)
FOLDS = 5


def join_labels(documents_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Inner-join documents with non-null text to their labels, setting `positive` when quality is 1."""
    binary_labels_df = labels_df.select(
        KEY, is_true(F.col("quality") == 1).alias("positive")
    )
    return documents_df.filter(all_present("text")).join(binary_labels_df, KEY)


def compute_source_positive_rates(
    reviews_df: DataFrame, review_count_threshold: int = 100
) -> DataFrame:
    """Compute each source's review count and positive rate, ranking sources above the count threshold by that rate."""
    source_stats_df = (
        reviews_df.filter(all_present("source"))
        .groupBy("source")
        .agg(
            F.count("*").alias("reviews"),
            (F.count_if("positive") / F.count("*")).alias("positive_rate"),
        )
    )
    flagged_df = source_stats_df.withColumn(
        "prolific", F.col("reviews") > review_count_threshold
    )
    ranked_df = number_rows(
        flagged_df,
        [F.desc("prolific"), F.desc("positive_rate"), "source"],
        "prolific_place",
    )
    return ranked_df.withColumn(
        "prolific_place", F.when(F.col("prolific"), F.col("prolific_place").cast("int"))
    )


def tokenise(reviews_df: DataFrame) -> DataFrame:
    """Convert labelled reviews to bags of words, materialised once for tuning, training and scoring."""
    return materialize(term_bags(reviews_df.select(KEY, "positive", "text"), "text"))


def tune_smoothing(
    bags_df: DataFrame,
    alphas: Sequence[float] = ALPHAS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Cross-validate each smoothing value on contiguous folds of the tokenised documents."""
    return naive_bayes.tune_smoothing(
        contiguous_folds(bags_df, KEY, FOLDS), KEY, alphas, FOLDS, min_documents
    )


@dataclass(frozen=True)
class ReviewClassifier:
    """A trained `model`, its smoothing `tuning` results and its `predictions` for all labelled documents."""

    model: naive_bayes.NaiveBayes
    tuning: DataFrame
    predictions: DataFrame

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Score new rows of (doc_id, text)."""
        return self.model.score(documents_df, KEY, "text")


def train_classifier(
    reviews_df: DataFrame,
    test_share: float = 0.3,
    alphas: Sequence[float] = ALPHAS,
    min_documents: int = MIN_DOCUMENTS,
    seed: int = 0,
) -> ReviewClassifier:
    """Hold out a test set, then tune and fit the classifier on the training set only."""
    bags_df = tokenise(reviews_df).withColumn(
        "is_test", held_out(KEY, test_share, seed)
    )
    train_df = bags_df.filter(~F.col("is_test"))
    tuning_df = tune_smoothing(train_df, alphas, min_documents)
    best_alpha = next((row.alpha for row in tuning_df.collect() if row.best), 1.0)
    model = naive_bayes.train(train_df, best_alpha, min_documents)
    scores_df = model.score_bags(bags_df, [KEY, "positive", "is_test"]).withColumn(
        "alpha", F.lit(best_alpha)
    )
    return ReviewClassifier(
        model,
        tuning_df,
        scores_df.select(KEY, "positive", "is_test", "alpha", "log_odds", "predicted"),
    )


def build_prediction_reports(predictions_df: DataFrame) -> dict[str, DataFrame]:
    """Return the training and test `accuracy` and the test set `confusion_matrix`."""
    correct = (F.col("predicted") == F.col("positive")).cast("double")
    return {
        "accuracy": predictions_df.groupBy("is_test").agg(
            F.count("*").alias("n"), F.avg(correct).alias("accuracy")
        ),
        "confusion_matrix": confusion_matrix(
            predictions_df.filter("is_test"), "positive", "predicted"
        ),
    }
