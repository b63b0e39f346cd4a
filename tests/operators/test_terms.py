import math
from collections import Counter

import pytest

from statloom import workspace
from statloom.operators import joins, terms
from tests.support import assert_same_rows, rows, count_shuffled_rows

WEIGHTS_SCHEMA = "id int, term string, tf bigint, df bigint, weight double"


def expected_weights(documents, stop_words):
    bags = [
        (key, Counter(text.lower().split()))
        for key, text in documents
        if text is not None
    ]
    doc_freq = Counter(term for _, bag in bags for term in bag)
    term_counts = [
        (key, term, tf)
        for key, bag in bags
        for term, tf in bag.items()
        if term not in stop_words
    ]
    raw_weights = [
        (key, term, tf, tf * (math.log((1 + len(bags)) / (1 + doc_freq[term])) + 1))
        for key, term, tf in term_counts
    ]
    squared_norms = Counter()
    for key, _, _, weight in raw_weights:
        squared_norms[key] += weight**2
    return [
        (key, term, tf, doc_freq[term], weight / math.sqrt(squared_norms[key]))
        for key, term, tf, weight in raw_weights
    ]


@pytest.mark.parametrize("broadcast_bytes", [workspace.MAX_BROADCAST_BYTES, 1000])
def test_common_terms_are_not_shuffled_as_rows(table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEYS", 50)
    monkeypatch.setattr(terms, "HOT_KEYS", 50, raising=False)
    common_text = " ".join(f"word{i}" for i in range(15))
    documents = [(doc_id, f"{common_text} pair{doc_id // 2}") for doc_id in range(200)]
    weights_df = terms.tfidf(table("id int, text string", *documents), "id", "text")
    assert count_shuffled_rows(weights_df) < 4 * len(documents)
    assert_same_rows(
        weights_df, table(WEIGHTS_SCHEMA, *expected_weights(documents, []))
    )


def test_tfidf_partition_count_scales_with_row_count(spark, table, monkeypatch):
    monkeypatch.setattr(terms, "ROWS_PER_TASK", 2)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    documents_df = table(
        "id int, text string",
        *[(doc_id, f"all own{doc_id}") for doc_id in range(num_partitions)],
    )
    assert (
        terms.tfidf(documents_df, "id", "text").rdd.getNumPartitions() == num_partitions
    )


@pytest.mark.parametrize(
    "hot_keys, broadcast_bytes", [(500_000, 2**20), (5, 2**20), (5, 60), (1, 0)]
)
def test_rows_with_duplicate_or_null_keys_share_l2_norm(
    table, monkeypatch, hot_keys, broadcast_bytes
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(terms, "HOT_KEYS", hot_keys, raising=False)
    documents = [
        *[(1, "aa bb Aa the")] * 2,
        *[(2, "aa cc"), (2, "dd été"), (2, None)],
        *[(None, "aa ÉTÉ été"), (None, "cc ee aa")],
        *[(3, ""), (4, None), (5, "the the"), (6, "only")],
    ]
    weights_df = terms.tfidf(
        table("id int, text string", *documents), "id", "text", ["the"]
    )
    assert_same_rows(
        weights_df, table(WEIGHTS_SCHEMA, *expected_weights(documents, ["the"]))
    )


@pytest.mark.parametrize("documents", [[], [(1, None)], [(1, ""), (2, "a ?")]])
def test_documents_without_terms_produce_no_rows(table, documents):
    documents_df = table("id int, text string", *documents)
    assert (
        rows(terms.tfidf(documents_df, "id", "text"))
        == rows(terms.bag_of_words(documents_df, "id", "text"))
        == []
    )
