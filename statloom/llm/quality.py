"""Score document quality with hierarchical empirical Bayes.

A logistic classifier scores each text's surface features. Each document contributes an observation (`vote`) to its
site: its label if available, otherwise the predicted probability. Host means are shrunk towards the corpus mean, and
path means towards their host's, using beta priors whose strengths are estimated from the variance between hosts and
between paths. The result replaces the classifier's base rate as the document's prior.

Texts are read once and never shuffled. Site totals use partial aggregation, so even very large hosts are cheap.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import as_column, clip, linear_combination
from statloom.functions.distributions import sigmoid
from statloom.llm import buffers
from statloom.operators.batches import as_vectors
from statloom.operators.joins import join_skewed_lookup
from statloom.operators.logistic import NO_FOLD, fit_many
from statloom.workspace import materialize

FEATURES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_word_share",
    "distinct_word_share",
    "repeated_word_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)
# A prior counts as at least one observation. Sites that differ only by sampling noise are completely pooled.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1e9
_PROBABILITY_EPSILON = 1e-6

_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)


def _compute_surface_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of `FEATURES` per text."""
    data, offsets = buffers.flatten(texts)
    starts, ends = buffers.words(data)
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)
    per_word = 1 / np.maximum(n_words, 1)
    per_byte = 1 / np.maximum(buffers.sum_segments(ends - starts, word_offsets), 1)
    # Put the text index in the high bits so that the same word gets different keys in different texts.
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    word_keys = text_indices << np.uint64(40) | buffers.hash_spans(
        data, starts, ends
    ) >> np.uint64(24)

    def count_adjacent_duplicates(values: np.ndarray) -> np.ndarray:
        return buffers.sum_segments(
            np.diff(values, prepend=~values[:1]) == 0, word_offsets
        )

    bin_indices = np.repeat(256 * np.arange(len(texts)), np.diff(offsets)) + data
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log(per_word / per_byte),
            np.log1p(n_words / byte_counts[:, ord("\n")]),
            buffers.sum_segments(ends - starts <= 3, word_offsets) * per_word,
            (n_words - count_adjacent_duplicates(np.sort(word_keys))) * per_word,
            count_adjacent_duplicates(word_keys) * per_word,
            *[
                byte_counts[:, list(byte_class)].sum(axis=1) * per_byte
                for byte_class in _BYTE_CLASSES
            ],
        ]
    )


def surface_features(text: Column | str) -> Column:
    """Compute the `FEATURES` of the full text as an array. None of them depends on the language's vocabulary."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return as_vectors(
            np.vstack(
                [
                    _compute_surface_features(texts[chunk])
                    for chunk in buffers.iter_chunk_slices(buffers.byte_lengths(texts))
                ]
            )
        )

    return features(text)


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host (lower-cased, without "www.") and top-level directory, or nulls if it is malformed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def _logit(probability: Column) -> Column:
    clipped = clip(probability, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
    return F.log(clipped / (1 - clipped))


def _fit_text_classifier(doc_features: DataFrame) -> tuple[Column, float]:
    """Fit the classifier and return a text's log-likelihood ratio for good quality, and the labels' base log-odds."""
    n_positive, n_negative = doc_features.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    base_log_odds = math.log((n_positive + 1) / (n_negative + 1))
    model = fit_many(doc_features, "label", FEATURES, [1.0], standardize=True)[
        1.0, NO_FOLD
    ]
    return (
        linear_combination(model.intercept - base_log_odds, model.weights, FEATURES)
        if model
        else F.lit(0.0)
    ), base_log_odds


def estimate_prior_strength(
    group_stats: DataFrame, parent_mean: Column, n_parents: int
) -> float:
    """Estimate the weight of the parent mean as a pseudo-count, given (n, votes, squares) per group.

    This is the ratio of within-group variance to the variance of the true group means, both estimated by the
    method of moments for a one-way random-effects model.
    """
    n, mean = F.col("n"), F.col("votes") / F.col("n")
    n_groups, n_votes, ss_within, ss_between, size_correction = group_stats.agg(
        F.count("*"),
        F.sum(n),
        F.sum(F.col("squares") - n * mean**2),
        F.sum(n * (mean - parent_mean) ** 2),
        F.sum(n / F.col("parent_n") * n),
    ).first()
    if n_groups <= n_parents or n_votes <= n_groups:
        return STRONGEST_PRIOR
    var_within = max(ss_within, 0.0) / (n_votes - n_groups)
    var_between = (ss_between - (n_groups - n_parents) * var_within) / (
        n_votes - size_correction
    )
    return (
        min(max(var_within / var_between, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if var_between > _PROBABILITY_EPSILON**2
        else STRONGEST_PRIOR
    )


def _with_site_posteriors(docs: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior means of `vote` for each row's host and path."""
    aggregations = (
        F.count("*").alias("n"),
        F.sum("vote").alias("votes"),
        F.sum(F.col("vote") ** 2).alias("squares"),
    )
    path_stats = materialize(docs.groupBy("host", "path").agg(*aggregations))
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            *[F.sum(name).alias(name) for name in ("n", "votes", "squares")]
        )
    )
    n_hosts, n_votes, global_mean = host_stats.agg(
        F.count("*"), F.sum("n"), F.sum("votes") / F.sum("n")
    ).first()
    global_mean = F.lit(global_mean).cast("double")
    parent_stats = host_stats.selectExpr(
        "host", "n as parent_n", "votes as parent_votes"
    )
    path_stats = materialize(
        join_skewed_lookup(path_stats, parent_stats, ["host"], "parent_n", "inner")
    )
    host_strength = estimate_prior_strength(
        host_stats.withColumn("parent_n", F.lit(n_votes or 1)), global_mean, 1
    )
    path_strength = estimate_prior_strength(
        path_stats, F.col("parent_votes") / F.col("parent_n"), n_hosts
    )

    def compute_posterior_mean(
        vote_sum: Column, n: Column, prior_mean: Column, strength: float
    ) -> Column:
        return (vote_sum + strength * prior_mean) / (n + strength)

    docs_with_stats = join_skewed_lookup(
        docs, path_stats, ["host", "path"], "n", "inner"
    )
    vote = F.col("vote")
    host_posterior = compute_posterior_mean(
        F.col("parent_votes") - vote, F.col("parent_n") - 1, global_mean, host_strength
    )
    path_posterior = compute_posterior_mean(
        F.col("votes") - vote, F.col("n") - 1, host_posterior, path_strength
    )
    return docs_with_stats.withColumns(
        {"host_posterior": host_posterior, "path_posterior": path_posterior}
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Score `docs` (doc_id, text) with a model trained on `labels` (doc_id, quality 0 or 1).

    Returns one row per input row: doc_id, host, path, text_probability (the classifier alone), host_posterior,
    path_posterior, score (the probability of good quality) and kept (score >= threshold). A document's own label
    affects its score only as one of the classifier's training rows. Other input columns are ignored.

    A null host or path is treated as "". A null or blank text scores 0. Null labels and conflicting labels for the same
    document are ignored. Unless both classes are present, text features provide no evidence and only sites count.
    Duplicate rows are each counted and returned, and empty input returns no rows. Long texts are processed in full, in
    linear time and using about 15 bytes of memory per byte.
    """
    is_positive = F.col("quality") > 0
    resolved_labels = labels.groupBy("doc_id").agg(
        F.when(F.min(is_positive) == F.max(is_positive), F.min(is_positive)).alias(
            "label"
        )
    )
    site_columns = [
        F.coalesce(as_column(level).cast("string"), F.lit("")) for level in (host, path)
    ]
    feature_vectors = docs.select(
        "doc_id", *site_columns, surface_features("text")
    ).toDF("doc_id", "host", "path", "x")
    feature_columns = [
        F.col("x")[index].alias(name) for index, name in enumerate(FEATURES)
    ]
    doc_features = materialize(
        feature_vectors.select("doc_id", "host", "path", *feature_columns).join(
            resolved_labels, "doc_id", "left"
        )
    )

    log_likelihood_ratio, base_log_odds = _fit_text_classifier(doc_features)

    def predict_probability(prior_log_odds: Column | float) -> Column:
        return F.when(
            F.col("log_words") > 0, sigmoid(log_likelihood_ratio + prior_log_odds)
        ).otherwise(0.0)

    vote = F.coalesce(F.col("label").cast("double"), predict_probability(base_log_odds))
    scored_docs = _with_site_posteriors(doc_features.withColumn("vote", vote)).select(
        "doc_id",
        "host",
        "path",
        predict_probability(base_log_odds).alias("text_probability"),
        "host_posterior",
        "path_posterior",
        predict_probability(_logit(F.col("path_posterior"))).alias("score"),
    )
    return scored_docs.withColumn("kept", F.col("score") >= threshold)
