import numpy as np
import pytest

from statloom import workspace
from statloom.operators import joins, terms
from statloom.plans.reviews import classifier, jobs, queries, sql
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_pandas,
    rows,
    run_duckdb_sql,
    to_pandas,
    write_table,
)


def best_alpha(training):
    def cv_log_likelihood(alpha):
        total = 0.0
        for fold in np.array_split(training.index, classifier.FOLDS):
            train = training.drop(fold)
            model = brute_force.fit_naive_bayes(
                list(train.text), list(train.positive), alpha, classifier.MIN_DOCUMENTS
            )
            total -= np.logaddexp(
                0,
                training.text[fold].map(model)
                * np.where(training.positive[fold], -1, 1),
            ).sum()
        return total

    return max(classifier.ALPHAS, key=cv_log_likelihood)


def test_classifier_tuning_and_training_exclude_test_set(spark, rough_dir, tmp_path):
    saved = jobs.train_review_classifier(spark, rough_dir, str(tmp_path))
    predictions = to_pandas(saved["predictions"], "doc_id").merge(
        read_pandas(rough_dir, "documents")
    )
    training = predictions[~predictions.is_test]
    alpha = best_alpha(training)
    model = brute_force.fit_naive_bayes(
        list(training.text), list(training.positive), alpha, classifier.MIN_DOCUMENTS
    )
    assert set(predictions.alpha) == {alpha}
    assert predictions.log_odds.values == pytest.approx(predictions.text.map(model))
    accuracy = (
        (predictions.predicted == predictions.positive)
        .groupby(predictions.is_test)
        .mean()
    )
    assert dict(rows(saved["accuracy"], "is_test", "accuracy")) == pytest.approx(
        accuracy.to_dict()
    )
    assert to_pandas(saved["confusion_matrix"]).n.sum() == predictions.is_test.sum()

    new_texts = [training.text.iloc[0].swapcase(), "zzzunknown", None]
    folder = write_table(
        tmp_path / "new",
        "documents",
        [dict(doc_id=i, text=text) for i, text in enumerate(new_texts)],
    )
    scores = jobs.score_documents(spark, folder, folder, model_dir=str(tmp_path))[
        "scores"
    ]
    assert to_pandas(scores, "doc_id").log_odds.values == pytest.approx(
        [model(text or "") for text in new_texts]
    )


@pytest.mark.parametrize(
    "name", ["bag_of_words", "tfidf", "naive_bayes_tune", "worst_errors"]
)
def test_results_match_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, rough_dir, monkeypatch, name
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(joins, "HOT_KEYS", 1000)
    assert_same_rows(
        getattr(queries, name)(spark, rough_dir),
        run_duckdb_sql(getattr(sql, name.upper()), rough_dir),
    )


def test_min_document_frequency_accepts_fraction(table):
    documents = table(
        "id int, text string",
        (1, "bb aa Bb"),
        (2, "bb cc aa"),
        (3, "bb"),
        (4, ""),
        (5, None),
    )
    assert rows(terms.bag_of_words(documents, "id", "text", 0.5).where("id < 3")) == [
        (1, "aa", 0, 1),
        (1, "bb", 1, 2),
        (2, "aa", 0, 1),
        (2, "bb", 1, 1),
    ]
