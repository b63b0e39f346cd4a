"""Cluster near-duplicate documents using HyperMinHash, verifying matches against their full shingle sets.

1. Sketch every text in one pass. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Split the sketch registers into LSH bands. Documents that match in a band share a bucket.
3. Within buckets, link documents into candidate clusters using the collision-corrected Jaccard estimate.
4. Recompute shingles only for texts that have a candidate match, and verify links within each candidate cluster.

Bucket sizes are not capped and pairs are never expanded into rows; see `linking`. The false negative rate is about two
in a million for a pair exactly at the 75% threshold, and about one in a billion at 80%. There are no false positives,
barring a 64-bit hash collision.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm import buffers, hyperminhash
from statloom.llm.linking import Test, link_within_groups
from statloom.operators.clustering.components import connected_components
from statloom.operators.joins import prepare_lookup, join_skewed_lookup
from statloom.workspace import materialize

BLOCK_DOCUMENTS = 1024
# When sizing verification blocks, a document gets one unit of weight per this many shingles, with a minimum of one.
_SHINGLES_PER_WEIGHT_UNIT = 2048
# Fixed memory overhead of sketching a text, expressed as the equivalent number of input bytes.
_SKETCH_OVERHEAD = 1024


def _shingle_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in buffers.iter_chunk_slices(
            buffers.byte_lengths(batch["text"]) + _SKETCH_OVERHEAD
        ):
            yield batch["id"][chunk], *hyperminhash.compute_shingle_sets(
                batch["text"][chunk], width
            )


def _sketches(texts: DataFrame, width: int) -> DataFrame:
    """Return (id, n_shingles, digest, registers, row). Identical non-empty shingle sets have the same digest."""

    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, offsets in _shingle_batches(width, batches):
            digests = [
                hashlib.sha256(hashes[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ]
            registers = [
                row.tobytes() for row in hyperminhash.build_sketches(hashes, offsets)
            ]
            sizes = np.diff(offsets)
            yield pa.record_batch(
                {
                    "id": ids,
                    "n_shingles": sizes,
                    "digest": digests,
                    "registers": registers,
                }
            )

    sketches = texts.mapInArrow(
        sketch_texts, "id bigint, n_shingles bigint, digest binary, registers binary"
    )
    indexed_sketches = sketches.withColumn("row", F.monotonically_increasing_id())
    is_eligible = (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    digest = F.when(is_eligible, F.col("digest")).otherwise(F.unhex(F.hex("row")))
    return materialize(
        indexed_sketches.withColumns(
            {"digest": digest, "registers": F.when(is_eligible, F.col("registers"))}
        )
    )


def _build_shingle_table(texts: DataFrame, width: int, wanted: DataFrame) -> DataFrame:
    """Return (id, shingles) for the ids in `wanted`."""

    def shingle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, offsets in _shingle_batches(width, batches):
            shingle_sets = pa.ListArray.from_arrays(
                offsets.astype(np.int32), hashes.view(np.int64)
            )
            yield pa.record_batch({"id": ids, "shingles": shingle_sets})

    selected_texts = texts.join(
        prepare_lookup(wanted.select("id").distinct()), "id", "left_semi"
    )
    return selected_texts.mapInArrow(shingle_texts, "id bigint, shingles array<bigint>")


def _assign_lsh_buckets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return (group, id, n_shingles) for buckets with at least two documents, deduplicating buckets by membership."""
    band_width = hyperminhash.max_band_width(threshold)
    band_bytes = band_width * hyperminhash.REGISTER_BYTES
    band_starts = F.lit(
        [
            1 + band * band_bytes
            for band in range(hyperminhash.NUM_BUCKETS // band_width)
        ]
    )
    bucket_key = F.xxhash64(
        "start", F.substr("registers", "start", F.lit(band_bytes))
    ).alias("group")
    bands = sketches.withColumn("start", F.explode(band_starts)).select(
        bucket_key, "id", "n_shingles", "row"
    )
    bucket_stats = bands.groupBy("group").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("company")
    )
    buckets = (
        bucket_stats.filter("n > 1")
        .groupBy("n", "company")
        .agg(F.min("group").alias("group"))
    )
    members = join_skewed_lookup(
        bands, materialize(buckets.select("group", "n")), ["group"], "n", "inner"
    )
    return materialize(members.select("group", "id", "n_shingles"))


def _prune_large_buckets(
    members: DataFrame,
    get_shingles: Callable[[DataFrame], DataFrame],
    percent: int,
    size_threshold: int,
) -> DataFrame:
    """Remove members of groups larger than `size_threshold` that provably have no match in their group.

    A shingle unique to one member of a large group cannot be in any intersection, and counting those takes linear
    time. This eliminates buckets of otherwise unrelated documents that share boilerplate text.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("n"), F.min("n_shingles").alias("smallest")
    )
    large_groups = materialize(group_stats.filter(F.col("n") > size_threshold))
    if large_groups.isEmpty():
        return members
    members_with_stats = join_skewed_lookup(
        members, large_groups, ["group"], "n", "left"
    )
    doc_shingles = get_shingles(
        members_with_stats.filter(F.col("n").isNotNull())
    ).select("id", F.explode("shingles").alias("shingle"))
    unshared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(F.min("id").alias("id"), F.max("id").alias("last"))
        .filter("id = last")
    )
    unshared_counts = unshared_shingles.groupBy("id").agg(F.count("*").alias("private"))
    n_shingles = F.col("n_shingles")
    n_shared = n_shingles - F.coalesce("private", F.lit(0))
    can_match = (100 * n_shared >= percent * n_shingles) & (
        (100 + percent) * n_shared >= percent * (n_shingles + F.col("smallest"))
    )
    return materialize(
        members_with_stats.join(unshared_counts, "id", "left")
        .filter(F.col("n").isNull() | can_match)
        .select(members.columns)
    )


def _make_estimated_jaccard_test(percent: int, tile: pa.RecordBatch) -> Test:
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint16
    ).reshape(len(tile), -1)
    probabilities = hyperminhash.leading_zero_probabilities(
        tile["n_shingles"].to_numpy()
    )
    min_estimate = hyperminhash.min_candidate_estimate(percent / 100)
    return lambda query, candidates: candidates[
        hyperminhash.estimate_jaccard(registers, probabilities, query, candidates)
        >= min_estimate
    ]


def _make_exact_jaccard_test(percent: int, tile: pa.RecordBatch) -> Test:
    prefilter = _make_estimated_jaccard_test(percent, tile)
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    hashes = tile["shingles"].flatten().to_numpy().view(np.uint64)
    offsets = buffers.sizes_to_offsets(sizes)

    def find_matches(query: int, candidates: np.ndarray) -> np.ndarray:
        query_hashes = hashes[offsets[query] : offsets[query + 1]]
        candidates = prefilter(query, candidates)
        if not len(query_hashes) or not len(candidates):
            return candidates[:0]
        candidate_hashes = hashes[
            buffers.concat_ranges(offsets[candidates], sizes[candidates])
        ]
        is_shared = (
            query_hashes.take(
                np.searchsorted(query_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        n_shared = buffers.sum_segments(
            is_shared, buffers.sizes_to_offsets(sizes[candidates])
        )
        return candidates[
            100 * n_shared
            >= percent * (len(query_hashes) + sizes[candidates] - n_shared)
        ]

    return find_matches


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster `docs` (doc_id, text) by linking pairs whose shingle sets have Jaccard similarity of at least `percent`.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id in the connected component) and
    kept (whether component_id equals doc_id). `block_documents` bounds the work per task without affecting the result.

    A null or blank text has no shingles and matches nothing. A row with a null id is excluded from matching: it has no
    component and is kept. Each id should identify one text; duplicate rows get the same result. Other columns are
    ignored, and empty input returns no rows. Long texts are shingled in full, using about 15 bytes of memory per byte.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    get_shingles = partial(_build_shingle_table, texts, shingle_words)
    sketches = _sketches(texts, shingle_words)
    digest_groups = sketches.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("n")
    )
    duplicate_groups = materialize(digest_groups.filter("n > 1"))
    flagged_sketches = join_skewed_lookup(
        sketches.filter(F.col("registers").isNotNull()),
        duplicate_groups,
        ["digest"],
        "n",
        "left",
    )
    representatives = flagged_sketches.filter("original is null or id = original")
    signatures = representatives.select("id", "n_shingles", "registers")

    bucket_members = _prune_large_buckets(
        _assign_lsh_buckets(representatives, percent / 100),
        get_shingles,
        percent,
        block_documents,
    )
    memberships = bucket_members.select(
        "group", "id", F.lit(1 / block_documents).alias("weight")
    )
    candidate_edges = link_within_groups(
        memberships, signatures, partial(_make_estimated_jaccard_test, percent)
    ).distinct()
    candidates = materialize(
        signatures.join(
            prepare_lookup(connected_components(candidate_edges).toDF("id", "group")),
            "id",
        )
    )

    pruned_candidates = _prune_large_buckets(
        candidates, get_shingles, percent, block_documents
    )
    weight = (
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT, F.lit(1.0))
        / block_documents
    )
    candidate_shingles = materialize(
        pruned_candidates.drop("group")
        .dropDuplicates(["id"])
        .join(get_shingles(pruned_candidates), "id")
    )
    memberships = pruned_candidates.select("group", "id", weight.alias("weight"))
    verified_edges = link_within_groups(
        memberships, candidate_shingles, partial(_make_exact_jaccard_test, percent)
    )

    clusters = prepare_lookup(connected_components(verified_edges).toDF("id", "least"))
    clustered_duplicates = duplicate_groups.withColumnRenamed("original", "id").join(
        clusters, "id", "left"
    )
    duplicate_groups = materialize(
        clustered_duplicates.select(
            "digest", "n", F.coalesce("least", "id").alias("least_copy")
        )
    )
    clustered_docs = join_skewed_lookup(
        sketches.join(clusters, "id", "left"), duplicate_groups, ["digest"], "n", "left"
    )
    component_id = F.coalesce("least_copy", "least", "id")
    is_kept = component_id.eqNullSafe(F.col("id"))
    return clustered_docs.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return the unchanged rows of `docs` that `cluster_near_duplicates` keeps, deduplicated by non-null doc_id."""
    clusters = cluster_near_duplicates(docs, shingle_words, percent).filter(
        F.col("doc_id").isNotNull()
    )
    id_stats = clusters.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicates = materialize(id_stats.filter("not kept or n > 1"))
    keyed_docs = docs.select("doc_id", F.struct("*").alias("document"))
    deduplicated = keyed_docs.join(
        prepare_lookup(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    if not (repeated_ids := duplicates.filter("kept").select("doc_id")).isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(
                prepare_lookup(repeated_ids), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduplicated.select("document.*")
