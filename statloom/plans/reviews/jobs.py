"""Text classification jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from statloom.operators import naive_bayes
from statloom.plans.reviews import classifier, inputs
from statloom.sources.outputs import Outputs, Tables


def train_review_classifier(
    spark: SparkSession, data_dir: str, out_dir: str, **options
) -> Tables:
    """Tune, train and save the classifier with its predictions and reports. Pass `options` to `train_classifier`."""
    outputs = Outputs(spark, out_dir)
    result = classifier.train_classifier(inputs.reviews(spark, data_dir), **options)
    published = outputs.publish_all(
        {"predictions": result.predictions, "tuning": result.tuning}
    )
    published["model"] = result.model.save(outputs)
    return published | outputs.publish_all(
        classifier.build_prediction_reports(published["predictions"])
    )


def save_text_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    alpha: float = 1.0,
    min_documents: int = classifier.MIN_DOCUMENTS,
) -> Tables:
    """Train a Naive Bayes model on all labelled documents with smoothing `alpha`, and save it for scoring."""
    model = naive_bayes.train(
        classifier.tokenise(inputs.reviews(spark, data_dir)), alpha, min_documents
    )
    return {"model": model.save(Outputs(spark, out_dir))}


def score_documents(
    spark: SparkSession, data_dir: str, out_dir: str, model_dir: str
) -> Tables:
    """Score new documents with the model saved in `model_dir`."""
    model = naive_bayes.NaiveBayes.load(Outputs(spark, model_dir))
    scores_df = model.score(inputs.documents(spark, data_dir), classifier.KEY, "text")
    return Outputs(spark, out_dir).publish_all({"scores": scores_df})
