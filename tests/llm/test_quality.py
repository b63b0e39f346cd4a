import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.llm import quality
from statloom.llm.inputs import read_corpus
from statloom.sources.tables import read_table
from tests import brute_force
from tests.llm.corpus import generate_text
from tests.support import data_dir, rows, to_pandas

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_recall_and_accuracy_on_held_out_documents(spark):
    docs = read_corpus(spark, data_dir("sf0.01"))
    labels = read_table(spark, data_dir("sf0.01"), "labels")
    scored = quality.score_quality(
        docs, labels.where("doc_id % 2 = 0"), "source", "lang"
    )
    held_out = to_pandas(scored.join(labels.where("doc_id % 2 = 1"), "doc_id"))
    assert held_out.kept[held_out.quality == 1].mean() > 0.97
    assert (held_out.kept == (held_out.quality == 1)).mean() > 0.93


def test_site_influence_grows_with_sample_size(table):
    """All texts are identical, so the site is the only signal that distinguishes the unlabelled documents."""
    labels_by_site = {
        "good.test/a": [1] * 60,
        "bad.test/a": [0] * 60,
        "new.test/a": [0],
        "both.test/news": [1] * 30,
    }
    labels_by_site |= {
        "both.test/ads": [0] * 30,
        "noisy.test/a": [0, 1] * 20,
        "unseen.test/a": [],
    }
    pages = [
        (site, label)
        for site, labels in labels_by_site.items()
        for label in [*labels, None]
    ]
    docs = table(
        "doc_id bigint, url string",
        *[(n, f"https://WWW.{site}/{n}") for n, (site, _) in enumerate(pages)],
    )
    labels = table(LABELS_SCHEMA, *[(n, label) for n, (_, label) in enumerate(pages)])
    scored = quality.score_quality(
        docs.withColumn("text", F.lit(generate_text(0, 30))),
        labels,
        *quality.extract_host_and_path("url"),
    )
    scores = {
        f"{row.host}/{row.path}": row.score
        for row in scored.collect()
        if pages[row.doc_id][1] is None
    }
    assert (
        scores["bad.test/a"]
        < 0.05
        < scores["new.test/a"]
        < scores["unseen.test/a"]
        < 0.95
        < scores["good.test/a"]
    )
    assert scores["unseen.test/a"] == pytest.approx(0.5, abs=0.02)
    assert scores["both.test/ads"] < 0.1 and scores["both.test/news"] > 0.9


def strength_by_moments(soft_labels, group_keys, parent_keys):
    by_group = soft_labels.groupby(group_keys)
    by_parent = soft_labels.groupby(parent_keys)
    within_variance = ((soft_labels - by_group.transform("mean")) ** 2).sum() / (
        len(soft_labels) - by_group.ngroups
    )
    between_sum_squares = (
        (by_group.transform("mean") - by_parent.transform("mean")) ** 2
    ).sum()
    divisor = (
        len(soft_labels)
        - (by_group.transform("size") / by_parent.transform("size")).sum()
    )
    return max(
        within_variance
        * divisor
        / (
            between_sum_squares
            - (by_group.ngroups - by_parent.ngroups) * within_variance
        ),
        1,
    )


def test_posteriors_and_scores_match_row_by_row_reference(table):
    rng = np.random.default_rng(0)
    hosts = rng.integers(0, 6, 400)
    paths = rng.integers(0, 3, 400)
    is_positive = rng.random(400) < 0.05 + 0.1 * hosts + 0.2 * paths
    doc_rows = [
        (
            n,
            generate_text(n, int(rng.integers(5, 40 + 20 * is_positive[n]))),
            f"{hosts[n]}",
            f"{paths[n]}",
        )
        for n in range(400)
    ]
    docs = table("doc_id bigint, text string, site string, folder string", *doc_rows)
    labels = table(LABELS_SCHEMA, *enumerate(is_positive[:300] * 1))
    actual = to_pandas(quality.score_quality(docs, labels, "site", "folder"), "doc_id")

    x = np.vstack(
        to_pandas(
            docs.select("doc_id", quality.surface_features("text").alias("x")), "doc_id"
        ).x
    )
    x = (x - x[:300].mean(axis=0)) / np.maximum(x[:300].std(axis=0), 1e-9)
    expected_text_probability = brute_force.predict_logistic_proba(
        x, brute_force.fit_logistic(x[:300], is_positive[:300], 1)
    )
    assert actual.text_probability.values == pytest.approx(
        expected_text_probability, abs=1e-3
    )
    soft_labels = actual.text_probability.mask(actual.doc_id < 300, is_positive * 1.0)
    prior_strengths = [
        strength_by_moments(soft_labels, *keys)
        for keys in ((hosts, 0 * hosts), ([hosts, paths], hosts))
    ]
    base_odds = (is_positive[:300].sum() + 1) / (301 - is_positive[:300].sum())
    for row in actual.itertuples():
        host_mask = (actual.host == row.host) & (actual.doc_id != row.doc_id)
        path_mask = host_mask & (actual.path == row.path)
        host_posterior = (
            soft_labels[host_mask].sum() + prior_strengths[0] * soft_labels.mean()
        ) / (host_mask.sum() + prior_strengths[0])
        path_posterior = (
            soft_labels[path_mask].sum() + prior_strengths[1] * host_posterior
        ) / (path_mask.sum() + prior_strengths[1])
        odds = (
            row.text_probability
            / (1 - row.text_probability)
            / base_odds
            * path_posterior
            / (1 - path_posterior)
        )
        assert (row.host_posterior, row.path_posterior, row.score) == pytest.approx(
            (host_posterior, path_posterior, odds / (1 + odds))
        )


def test_recovers_known_prior_strength(table):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 3000)
    positive_counts = rng.binomial(sizes, rng.beta(0.7 * 12, 0.3 * 12, len(sizes)))
    group_stats = [
        (int(n), float(n_positive), float(n_positive), int(sizes.sum()))
        for n, n_positive in zip(sizes, positive_counts)
    ]
    groups = table(
        "n bigint, votes double, squares double, parent_n bigint", *group_stats
    )
    assert quality.estimate_prior_strength(
        groups, F.lit(positive_counts.sum() / sizes.sum()), 1
    ) == pytest.approx(12, rel=0.15)


def test_surface_features_match_hand_computed_values(texts):
    (actual,) = (
        texts("Aa Aa ##\nlonger 12.").select(quality.surface_features("text")).first()
    )
    expected = [
        np.log(6),
        np.log(3),
        np.log(3.5),
        4 / 5,
        4 / 5,
        1 / 5,
        2 / 15,
        2 / 15,
        1 / 15,
        2 / 15,
    ]
    assert actual == pytest.approx(expected) and len(actual) == len(quality.FEATURES)


@pytest.mark.parametrize(
    "labels", [[], [(7, 1), (6, 0), (4, 0), (4, 1), (5, None), (None, 1)]]
)
def test_scores_every_edge_case_row(awkward, table, labels):
    scored = quality.score_quality(
        awkward, table(LABELS_SCHEMA, *labels), "source", "lang"
    ).collect()
    assert len(scored) == awkward.count() and all(0 <= row.score <= 1 for row in scored)
    assert {(row.score, row.kept) for row in scored if row.doc_id in (1, 2, 3)} == {
        (0.0, False)
    }
    assert [(row.host, row.path) for row in scored if row.doc_id == 6] == [("", "")]


def test_empty_input_returns_no_scores(empty, table):
    assert (
        rows(quality.score_quality(empty, table(LABELS_SCHEMA), "source", "lang")) == []
    )
