import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from statloom.llm import lexical
from statloom.llm.lexical import Bm25, rank_documents
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.support import rows

QUERIES_SCHEMA = "query_id bigint, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_ranking(docs, queries, k, k1=20, b=50):
    doc_terms = [
        (doc_id, Counter(terms(text))) for doc_id, text, *_ in docs if terms(text)
    ]
    total_length = sum(tf.total() for _, tf in doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    terms_by_query, results = defaultdict(set), []
    for query_id, text in queries:
        terms_by_query[query_id].update(terms(text))

    def score_term(term, tf):
        idf = math.floor(
            1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * tf.total() * len(doc_terms) // total_length
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))

    for query_id, query_terms in terms_by_query.items():
        scores = [
            (sum(score_term(term, tf) for term in query_terms & tf.keys()), doc_id)
            for doc_id, tf in doc_terms
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1] is None, pair[1]))[
            :k
        ]
        results += [
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
            if score
        ]
    return Counter(results)


def generate_skewed_text(seed, n_words):
    rng = random.Random(seed)
    word_ids = [int(rng.paretovariate(0.4)) for _ in range(n_words)]
    return " ".join(
        f"{rng.choice('wW')}{word_id}{rng.choice(['', 'É', '_x'])}"
        for word_id in word_ids
    )


DOCS = [
    (n, generate_skewed_text(n if n % 3 else 0, 40 + n % 3 * (n % 50)))
    for n in range(400)
]
QUERY_ROWS = [(n, generate_skewed_text(n, 1 + n)) for n in range(40)]


@pytest.mark.parametrize(
    "k, width, scoring", [(5, 1024, Bm25()), (50, 2, Bm25()), (500, 64, Bm25(12, 75))]
)
def test_ranking_with_ties_matches_reference_at_any_sketch_width(
    table, k, width, scoring
):
    docs_df = table("doc_id bigint, text string", *DOCS).repartition(3)
    ranked_df = rank_documents(
        docs_df, table(QUERIES_SCHEMA, *QUERY_ROWS), k, scoring, width
    )
    assert Counter(rows(ranked_df)) == reference_bm25_ranking(
        DOCS, QUERY_ROWS, k, scoring.k1_tenths, scoring.b_percent
    )


def test_ranking_is_independent_of_query_block_and_shard_size(
    spark, table, monkeypatch
):
    monkeypatch.setattr(lexical, "QUERY_BLOCK_BYTES", 5000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        actual = rows(
            rank_documents(
                table("doc_id bigint, text string", *DOCS).coalesce(2),
                table(QUERIES_SCHEMA, *QUERY_ROWS),
                7,
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter(actual) == reference_bm25_ranking(DOCS, QUERY_ROWS, 7)


def test_sketches_upper_bound_scores_and_prune_most_documents():
    queries = lexical._QueryBlock(
        pa.table(list(zip(*QUERY_ROWS)), ["query_id", "text"])
    )
    texts = [generate_skewed_text(1000 + n, 60) for n in range(500)]
    (shard_batch,) = lexical._build_shards(
        queries.vocabulary, [pa.record_batch({"doc_id": range(500), "text": texts})]
    )
    statistics = lexical._CorpusStatistics(
        500, 40_000, np.arange(len(queries.vocabulary)) + 1
    )
    shard = lexical._Shard(shard_batch.to_struct_array()[0], statistics, Bm25(), 256)
    bounds = shard.bounds(queries, 0, len(QUERY_ROWS))
    scores = np.array(
        [
            shard.scores(np.arange(500), query_terms)
            for query_terms in np.split(queries.terms, queries.offsets[1:-1])
        ]
    )
    assert (bounds >= scores).all() and (
        bounds >= np.sort(scores)[:, [-5]]
    ).mean() < 0.15


def test_handles_edge_case_documents_and_queries(table, awkward, empty):
    query_rows = [
        (1, None),
        (2, "?!"),
        (3, "X"),
        (3, "ÜNÏ Ünï 😀"),
        (None, generate_text(9, 5)),
        (5, "z" * 200_000),
        (6, "unheard"),
    ]
    query_rows += [(7, generate_text(7, 80))] * 2 + [(8, generate_text(5, 3000))]
    queries_df = table(QUERIES_SCHEMA, *query_rows).withColumn("score", F.lit("mine"))
    assert Counter(
        rows(rank_documents(awkward, queries_df, 3))
    ) == reference_bm25_ranking(make_edge_case_rows(), query_rows, 3)
    assert (
        rows(rank_documents(empty, queries_df))
        == rows(rank_documents(awkward, table(QUERIES_SCHEMA)))
        == []
    )
    assert rows(rank_documents(awkward, table(QUERIES_SCHEMA, (1, None)))) == []
