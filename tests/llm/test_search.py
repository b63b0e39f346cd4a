import math
import random
from collections import Counter

import pytest

from statloom.llm import search
from tests.support import rows

SPARSE_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def brute_force_top_k(queries, corpus, k):
    def sum_weights_by_term(terms, weights):
        return Counter(
            {
                term: sum(w for t, w in zip(terms, weights) if t == term)
                for term in terms
            }
        )

    results = []
    for query_id, *query_vector in queries:
        query_weights = sum_weights_by_term(*query_vector)
        scores = [
            (-sum(query_weights[t] * w for t, w in zip(*doc_vector)), doc_id)
            for doc_id, *doc_vector in corpus
            if doc_id != query_id
        ]
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("bounds", [(100, 100), (100, 10**6), (10**6, 10**6)])
def test_top_k_matches_brute_force_regardless_of_partitioning(table, bounds):
    rng = random.Random(0)
    corpus = []
    for doc_id in range(200):
        size = rng.randint(0, 8)
        corpus.append(
            (
                doc_id,
                rng.choices(range(30), range(30), k=size),
                rng.choices(range(-2, 3), k=size),
            )
        )
    corpus += [(200 + n, [29, 28], [2, 2]) for n in range(100)]
    actual = search.exact_top_k(
        table(SPARSE_SCHEMA, *corpus[::7]),
        table(SPARSE_SCHEMA, *corpus),
        5,
        True,
        *bounds
    )
    assert rows(actual) == brute_force_top_k(corpus[::7], corpus, 5)


def test_invalid_vectors_are_excluded_and_quantization_rounds_down(table):
    valid_rows = [(0, [0.5, -0.001]), (5, []), (6, [1.0, 1.0, 9.0])]
    invalid_rows = [
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan]),
        (4, [math.inf]),
        (None, [1.0]),
    ]
    dense_df = table(
        "id bigint, vector array<float>, terms string",
        *[(*row, "mine") for row in valid_rows + invalid_rows]
    )
    sparse_df = search.quantize(dense_df.unionAll(dense_df), "id", "vector")
    actual = search.exact_top_k(
        sparse_df.filter("id = 0"), sparse_df, 5, exclude_self=True
    )
    assert rows(actual) == [(0, 1, 6, 128 * 256 - 256), (0, 2, 5, 0)]


def test_malformed_rows_and_empty_input_return_no_results(table):
    valid_df = table(SPARSE_SCHEMA, (1, [1], [1]))
    malformed_df = table(
        SPARSE_SCHEMA, (2, None, [1]), (3, [1], [None]), (4, [1, 2], [1])
    )
    assert (
        rows(search.exact_top_k(valid_df, malformed_df))
        == rows(search.exact_top_k(table(SPARSE_SCHEMA), valid_df))
        == []
    )


def test_raises_on_score_overflow(table):
    large_weight_df = table(SPARSE_SCHEMA, (1, [1], [2**32]))
    with pytest.raises(Exception, match="beyond 64 bits"):
        search.exact_top_k(large_weight_df, large_weight_df).collect()
