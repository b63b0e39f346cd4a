"""Exact top-k keyword search using hashed max-sketches (Bruch, Nardini, Ingber and Liberty, 2023).

A document's impacts (per-term scores) are hashed to the coordinates of a small sketch, and each coordinate stores the
maximum. Looking up a query's terms in the sketch gives an upper bound on the document's score. Documents are rescored
exactly in descending order of that bound, until it drops below the current k-th best score.

Queries are processed in blocks of bounded size. For each block, one corpus scan materializes sharded postings for the
query terms, Spark aggregates their statistics, and each task searches its own shards. Only each task's top k results
per query are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm import buffers
from statloom.operators.batches import as_single_row_batch, iter_rows
from statloom.operators.ranking import top_k_per_group
from statloom.operators.reshape import union_all
from statloom.workspace import materialize

SKETCH_WIDTH = 1024
QUERY_BLOCK_BYTES = 2**22
SHARD_BYTES = 2**24
# Per-row overhead counted towards those sizes, which also limits the number of rows in a block or shard.
_QUERY_BYTES, _DOCUMENT_BYTES = 256, 2048
_QUERIES_PER_LOOKUP = 16
_TERMS_PER_LOOKUP = 512
_CELLS_PER_RESCORING = 2**20

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IN_TERM = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_SHARD = """doc_ids array<bigint>, lengths array<bigint>, sizes binary, terms binary, counts binary,
    frequencies array<struct<term: int, documents: bigint>>"""


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. Scoring uses integer arithmetic so that results do not depend on summation order.

    `k1_tenths` controls term frequency saturation, and `b_percent` controls document length normalization.
    """

    k1_tenths: int = 20
    b_percent: int = 50


def _tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens in order, and the token count of each text."""
    data, offsets = buffers.flatten(texts)
    in_term = _IN_TERM[data]
    starts, ends = buffers.find_runs(in_term)
    parts = [
        None,
        pa.py_buffer(buffers.sizes_to_offsets(ends - starts)),
        pa.py_buffer(_LOWER_CASE[data[in_term]]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), parts), np.diff(
        np.searchsorted(starts, offsets)
    )


class _QueryBlock:
    """A block of queries. `terms[offsets[q] : offsets[q + 1]]` holds query q's distinct `vocabulary` indices."""

    def __init__(self, rows: pa.Table):
        ids = pc.dictionary_encode(
            rows["query_id"].combine_chunks(), null_encoding="encode"
        )
        tokens, lengths = _tokenize_texts(rows["text"].combine_chunks())
        tokens = pc.dictionary_encode(tokens)
        self.ids = ids.dictionary
        self.vocabulary = tokens.dictionary
        pairs = np.unique(
            np.repeat(ids.indices.to_numpy().astype(np.int64), lengths) << 32
            | tokens.indices.to_numpy()
        )
        self.owners = pairs >> 32
        self.terms = pairs & 0xFFFFFFFF
        self.offsets = np.searchsorted(self.owners, np.arange(len(self.ids) + 1))


def _pack_array(numbers: np.ndarray) -> bytes:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0))).tobytes()


def _unpack_array(packed: pa.Scalar, count: int) -> np.ndarray:
    data = packed.as_buffer()
    return np.frombuffer(data, f"<u{data.size // count if count else 1}").astype(
        np.int64
    )


def _build_shards(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard with its document lengths and the postings and document frequencies of query terms."""

    def build_postings(texts: pa.Array) -> tuple[np.ndarray, ...]:
        tokens, lengths = _tokenize_texts(texts)
        terms = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
        doc_indices = np.repeat(np.arange(len(texts)), lengths)
        pairs, counts = np.unique(
            (doc_indices << 32 | terms)[terms >= 0], return_counts=True
        )
        return (
            lengths,
            np.bincount(pairs >> 32, minlength=len(texts)),
            pairs & 0xFFFFFFFF,
            counts,
        )

    for batch in batches:
        for rows in buffers.iter_chunk_slices(
            buffers.byte_lengths(batch["text"]) + _DOCUMENT_BYTES, SHARD_BYTES
        ):
            ids, texts = batch["doc_id"][rows], batch["text"][rows]
            chunks = (
                build_postings(texts[span])
                for span in buffers.iter_chunk_slices(buffers.byte_lengths(texts))
            )
            lengths, sizes, terms, counts = map(np.concatenate, zip(*chunks))
            doc_freqs = np.bincount(terms)
            present = np.flatnonzero(doc_freqs)
            freqs = pa.StructArray.from_arrays(
                [present.astype(np.int32), doc_freqs[present]], ["term", "documents"]
            )
            packed = {
                "sizes": _pack_array(sizes),
                "terms": _pack_array(terms),
                "counts": _pack_array(counts),
            }
            yield as_single_row_batch(
                doc_ids=ids, lengths=lengths, **packed, frequencies=freqs
            )


@dataclass(frozen=True)
class _CorpusStatistics:
    """The number of documents with at least one token, the total token count, and each query term's IDF weight."""

    documents: int
    length: int
    weights: np.ndarray

    @classmethod
    def of(cls, shards: DataFrame, n_terms: int) -> _CorpusStatistics:
        sizes = F.expr("size(array_remove(lengths, 0L))"), F.expr(
            "aggregate(lengths, 0L, (sum, n) -> sum + n)"
        )
        n_docs, n_tokens = (
            value or 0 for value in shards.agg(*map(F.sum, sizes)).first()
        )
        doc_freqs = (
            shards.select(F.inline("frequencies"))
            .groupBy("term")
            .agg(F.sum("documents").alias("n"))
            .toArrow()
        )
        ratios = [
            (2 * n_docs + 2) / (2 * doc_freq + 1)
            for doc_freq in doc_freqs["n"].to_pylist()
        ]
        weights = np.zeros(n_terms, np.int64)
        weights[doc_freqs["term"].to_numpy()] = [
            math.floor(1000 * math.log(ratio)) for ratio in ratios
        ]
        return cls(n_docs, n_tokens, weights)

    def damping(self, lengths: np.ndarray, scoring: Bm25) -> np.ndarray:
        """Return each document's length term for the BM25 denominator. Uses Python integers to avoid overflow."""
        b, (unique_lengths, inverse) = scoring.b_percent, np.unique(
            lengths, return_inverse=True
        )
        norms = [
            100 - b + b * n * self.documents // self.length
            for n in unique_lengths.tolist()
        ]
        return scoring.k1_tenths * np.array(norms, np.int64)[inverse]


class _Shard:
    """The exact impacts for a shard of documents, and a sketch matrix with one column per document."""

    def __init__(
        self,
        row: pa.StructScalar,
        statistics: _CorpusStatistics,
        scoring: Bm25,
        width: int,
    ):
        ids = row["doc_ids"].values
        sizes = _unpack_array(row["sizes"], len(ids))
        terms, counts = (
            _unpack_array(row[name], sizes.sum()) for name in ("terms", "counts")
        )
        doc_indices = np.repeat(np.arange(len(ids)), sizes)
        length_norms = statistics.damping(row["lengths"].values.to_numpy(), scoring)[
            doc_indices
        ]
        self.names = np.column_stack(
            [ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()]
        )
        self._keys = doc_indices << 32 | terms
        self._impacts = statistics.weights[terms] * (
            10**9 * counts // (1000 * counts + length_norms)
        )
        # Quantize impacts to 16 bits, rounding up. Each term hashes to two coordinates; the smaller value is its bound.
        self._unit = self._impacts.max(initial=0) // 0xFFFF + 1
        quantized = (-(-self._impacts // self._unit)).astype(np.uint16)
        hashes = buffers.mix(
            np.arange(1, 2 * len(statistics.weights) + 1, dtype=np.uint64)
        )
        self._coordinates = (hashes % np.uint64(width)).astype(np.int64).reshape(2, -1)
        self._sketches = np.zeros((width, len(ids)), np.uint16)
        for coordinates in self._coordinates:
            np.maximum.at(
                self._sketches.ravel(),
                coordinates[terms] * len(ids) + doc_indices,
                quantized,
            )
        self._ceilings = np.zeros(len(statistics.weights), np.uint16)
        np.maximum.at(self._ceilings, terms, quantized)

    def bounds(self, queries: _QueryBlock, first: int, last: int) -> np.ndarray:
        """Return an upper bound on every document's score for each query in the range [first, last)."""
        sums = np.zeros((last - first, len(self.names)))
        for start in range(
            queries.offsets[first], queries.offsets[last], _TERMS_PER_LOOKUP
        ):
            pairs = slice(start, min(start + _TERMS_PER_LOOKUP, queries.offsets[last]))
            terms, columns = np.unique(queries.terms[pairs], return_inverse=True)
            query_matrix = np.zeros((len(sums), len(terms)))
            query_matrix[queries.owners[pairs] - first, columns] = 1
            term_bounds = np.minimum(*self._sketches[self._coordinates[:, terms]])
            sums += query_matrix @ np.minimum(
                term_bounds, self._ceilings[terms, None]
            ).astype(float)
        return sums.astype(np.int64) * self._unit

    def scores(self, documents: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return the exact scores of the given documents for one query."""
        lookup_keys = documents[:, None] << 32 | terms
        positions = np.minimum(
            np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
        )
        return np.where(
            self._keys[positions] == lookup_keys, self._impacts[positions], 0
        ).sum(axis=1)


def _update_top_k(
    top_k: np.ndarray, k: int, shard: _Shard, terms: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Merge a shard's documents into a query's top k, stored as (score, id is null, id) rows."""

    def get_threshold() -> int:
        return top_k[-1, 0] if len(top_k) == k else 1

    candidates = np.flatnonzero(bounds >= get_threshold())
    candidates = candidates[np.argsort(-bounds[candidates])]
    step = max(k, 32)
    while len(candidates) and bounds[candidates[0]] >= get_threshold():
        batch, candidates = np.split(
            candidates, [min(step, 1 + _CELLS_PER_RESCORING // len(terms))]
        )
        scored = np.column_stack([shard.scores(batch, terms), shard.names[batch]])
        merged = np.vstack([top_k, scored[scored[:, 0] >= get_threshold()]])
        top_k, step = (
            merged[np.lexsort((merged[:, 2], merged[:, 1], -merged[:, 0]))[:k]],
            step + step // 2,
        )
    return top_k


def _search_shards(
    queries: _QueryBlock,
    statistics: _CorpusStatistics,
    scoring: Bm25,
    k: int,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k across a task's shards. The score threshold carries over to prune later shards."""
    top_k = [np.empty((0, 3), np.int64)] * len(queries.ids)
    for row in (row for row in iter_rows(batches) if row["terms"].as_buffer().size):
        shard = _Shard(row, statistics, scoring, width)
        for first in range(0, len(top_k), _QUERIES_PER_LOOKUP):
            bounds = shard.bounds(
                queries, first, min(first + _QUERIES_PER_LOOKUP, len(top_k))
            )
            for query, query_bounds in enumerate(bounds, first):
                terms = queries.terms[
                    queries.offsets[query] : queries.offsets[query + 1]
                ]
                top_k[query] = _update_top_k(
                    top_k[query], k, shard, terms, query_bounds
                )
    scores, is_null, ids = np.vstack(top_k).T.copy()
    query_ids = queries.ids.take(
        np.repeat(np.arange(len(top_k)), list(map(len, top_k)))
    )
    yield pa.record_batch(
        {
            "query_id": query_ids,
            "doc_id": pa.array(ids, mask=is_null > 0),
            "score": scores,
        }
    )


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    scoring: Bm25 = Bm25(),
    sketch_width: int = SKETCH_WIDTH,
) -> DataFrame:
    """Return the top k `docs` (doc_id, text) for each of `queries` (query_id, text) as (query_id, rank, doc_id, score).

    A term is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. Query terms are
    deduplicated. Only positive scores are returned, and ties are broken by doc_id, nulls last. The result is exact for
    any `sketch_width`; a narrower sketch only increases the number of documents to rescore.

    Null or empty texts have no terms and match nothing. Long texts are not truncated and need tens of bytes of memory
    per input byte. Duplicate documents are counted and ranked separately. Queries with the same id, including null, are
    merged into one query with all their terms. The result is empty if either input is empty. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    queries = queries.select("query_id", "text")
    total_bytes = (
        queries.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _QUERY_BYTES)
        ).first()[0]
        or 0
    )
    n_blocks = math.ceil(total_bytes / QUERY_BLOCK_BYTES) if k > 0 else 0
    results = [
        queries.limit(0).selectExpr(
            "query_id", "bigint(null) as doc_id", "bigint(null) as score"
        )
    ]
    for block_index in range(n_blocks):
        rows = queries.filter(
            F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == block_index
        ).toArrow()
        if rows.num_rows:
            block = _QueryBlock(rows)
            shards = materialize(
                docs.mapInArrow(partial(_build_shards, block.vocabulary), _SHARD)
            )
            search = partial(
                _search_shards,
                block,
                _CorpusStatistics.of(shards, len(block.vocabulary)),
                scoring,
                k,
                sketch_width,
            )
            # Materialize the results so this block's queries can be released before the next block is collected.
            results.append(
                materialize(
                    shards.drop("frequencies").mapInArrow(search, results[0].schema)
                )
            )
    ranked = top_k_per_group(
        union_all(results),
        ["query_id"],
        k,
        [F.desc("score"), F.asc_nulls_last("doc_id")],
        "rank",
    )
    return ranked.select("query_id", "rank", "doc_id", "score")
