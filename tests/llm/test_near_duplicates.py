from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from statloom import workspace
from statloom.llm import hyperminhash
from statloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import perturb_text, generate_text
from tests.support import rows


def shingles(text):
    words = text.encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_classes(texts):
    shingle_sets, class_ids = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 75 * len(a | b):
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), class_id, doc_id == class_id)
        for doc_id, class_id in enumerate(class_ids)
    ]


def make_adversarial_corpus():
    """Build a large cluster with outliers, a transitive chain, a shared passage, exact duplicates and threshold pairs."""
    base = generate_text(1, 150)
    passage = generate_text(2, 70)
    chain = generate_text(3, 300).split()
    outlier = perturb_text(base, 999, 6)
    texts = [perturb_text(base, seed, 1 + seed % 7) for seed in range(120)]
    texts += [perturb_text(outlier, seed, 1) for seed in range(200, 215)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 10)]
    texts += [
        f"{passage} {generate_text(300 + seed, 12 + seed % 30)}" for seed in range(100)
    ] + [texts[-1].upper()] * 60
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    return [*texts, "A b", "a  B", "a b c", "É", "é"]


@pytest.mark.parametrize("block_documents, broadcast_bytes", [(16, 0), (1024, 2**24)])
def test_clusters_match_brute_force_regardless_of_block_size(
    texts, monkeypatch, block_documents, broadcast_bytes
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", broadcast_bytes)
    corpus = make_adversarial_corpus()
    assert rows(
        cluster_near_duplicates(texts(*corpus), block_documents=block_documents)
    ) == brute_force_duplicate_classes(corpus)


@pytest.mark.parametrize("size", [4, 40, 400, 4000])
def test_jaccard_estimates_are_unbiased_and_threshold_pairs_share_an_lsh_band(size):
    pools = np.random.default_rng(size).integers(0, 2**64, (150, size), np.uint64)
    hash_sets = [subset for pool in pools for subset in (pool, pool[: size * 3 // 4])]
    sizes = np.array([len(hashes) for hashes in hash_sets])
    registers = hyperminhash.build_sketches(
        np.concatenate(hash_sets), np.concatenate([[0], np.cumsum(sizes)])
    )
    probabilities = hyperminhash.leading_zero_probabilities(sizes)
    superset_indices = range(0, len(hash_sets), 2)
    overlap_estimates = [
        hyperminhash.estimate_jaccard(registers, probabilities, i, np.array([i + 1]))[0]
        for i in superset_indices
    ]
    assert np.mean(overlap_estimates) == pytest.approx(0.75, abs=0.01) and min(
        overlap_estimates
    ) > hyperminhash.min_candidate_estimate(0.75)
    disjoint_estimates = [
        hyperminhash.estimate_jaccard(
            registers, probabilities, i, np.arange(i + 2, len(hash_sets))
        )
        for i in superset_indices
    ]
    assert np.concatenate(disjoint_estimates).mean() == pytest.approx(0, abs=5e-5)
    assert hyperminhash.max_band_width(0.75) == 5
    assert (
        (registers[::2, :255] == registers[1::2, :255])
        .reshape(150, 51, 5)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_shingles_do_not_cross_document_boundaries():
    corpus = ["a b", "", "c d e", None, "a b c d e a b c d e", "a b"]
    hashes, offsets = hyperminhash.compute_shingle_sets(pa.array(corpus), 5)
    assert (
        np.diff(offsets).tolist() == [1, 0, 1, 0, 5, 1]
        and hashes[0] == hashes[-1]
        and len(set(hashes)) == 7
    )


def test_drops_only_duplicates_from_edge_case_rows(awkward):
    expected = sorted(
        {row for row in rows(awkward) if row[0] != 8},
        key=lambda row: (row[0] is not None, row[0]),
    )
    assert rows(drop_near_duplicates(awkward)) == expected


def test_empty_input_returns_no_rows(empty):
    assert rows(drop_near_duplicates(empty)) == []
