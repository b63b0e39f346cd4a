"""Exact top-k inner product search with term-at-a-time scoring.

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task takes one shard and
one block, builds an inverted index of the shard, and accumulates each query's weighted postings into a dense score
array. Partial selection keeps the top k per shard, and a second step merges the shard results. A (query, corpus row)
pair is only emitted as a Spark row if it is in a shard's top k.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.columns import as_column, finite
from statloom.llm import buffers

POSTINGS_PER_TASK = 2**20
# Queries are not indexed, so a task can hold more of them, and each extra block replicates the corpus once more.
QUERY_TERMS_PER_TASK = 2**22
# Terms in more than this fraction of a shard's rows are stored as dense columns, which avoids fancy indexing.
_DENSITY_THRESHOLD = 0.25

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantize(
    vectors: DataFrame, key: Column | str, vector: Column | str, scale: int = 256
) -> DataFrame:
    """Convert dense vectors to sparse integer rows (id, terms, weights), mapping each index to floor(scale * x).

    Rows are dropped if the id or vector is null, or if the vector contains a null, NaN or infinity.
    """
    df = vectors.select(
        as_column(key).cast("bigint").alias("id"), as_column(vector).alias("vector")
    )
    valid = df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: finite(x).isNotNull())
    )
    entries = F.transform(
        "vector",
        lambda x, term: F.struct(
            term.alias("term"), F.floor(x.cast("double") * scale).alias("weight")
        ),
    )
    sparse = valid.select(
        "id", F.filter(entries, lambda entry: entry["weight"] != 0).alias("cells")
    )
    return sparse.select(
        "id", F.col("cells.term").alias("terms"), F.col("cells.weight").alias("weights")
    )


def _to_csr_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse rows to CSR arrays: row offsets, flattened terms and flattened weights."""
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    offsets = buffers.sizes_to_offsets(terms.value_lengths().to_numpy())
    return offsets, terms.flatten().to_numpy(), weights.flatten().to_numpy()


def _max_norm(table: pa.Table) -> float:
    offsets, _, weights = _to_csr_arrays(table)
    return math.sqrt(buffers.sum_segments(weights.astype(float) ** 2, offsets).max())


def _build_inverted_index(shard: pa.Table) -> Postings:
    offsets, terms, weights = _to_csr_arrays(shard)
    row_indices = np.repeat(np.arange(len(shard)), np.diff(offsets))
    order = np.argsort(terms, kind="stable")
    unique_terms, term_starts = np.unique(terms[order], return_index=True)
    postings = {}
    for term, entries in zip(unique_terms.tolist(), np.split(order, term_starts[1:])):
        rows, row_starts = np.unique(row_indices[entries], return_index=True)
        postings[term] = rows, np.add.reduceat(weights[entries], row_starts)
        if len(rows) > _DENSITY_THRESHOLD * len(shard):
            dense_weights = np.zeros(len(shard), weights.dtype)
            dense_weights[rows] = postings[term][1]
            postings[term] = slice(None), dense_weights
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the k highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > kth_score)
    return np.concatenate(
        [above, np.flatnonzero(scores == kth_score)[: k - len(above)]]
    )


def _search_shard(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    schema = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()})
    if not len(queries) or not len(shard):
        return schema.empty_table()
    if _max_norm(queries) * _max_norm(shard) >= 2**63:
        raise OverflowError(
            "These weights can give scores beyond 64 bits; quantize with a smaller scale."
        )
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    postings = _build_inverted_index(shard)
    offsets, terms, weights = _to_csr_arrays(queries)
    results = []
    for query_id, start, end in zip(queries["id"].to_pylist(), offsets, offsets[1:]):
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(terms[start:end].tolist(), weights[start:end].tolist()):
            if term in postings:
                rows, posting_weights = postings[term]
                scores[rows] += weight * posting_weights
        top_indices = _top_k_indices(scores, k)
        results.append(
            (np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices])
        )
    return pa.table([np.concatenate(column) for column in zip(*results)], schema=schema)


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(id) as id",
        *[f"cast({c} as array<bigint>) as {c}" for c in ("terms", "weights")],
    )
    is_complete = F.forall(F.concat("terms", "weights"), F.isnotnull) & (
        F.size("terms") == F.size("weights")
    )
    return typed.filter(F.col("id").isNotNull() & is_complete)


def _deduplicate_by_id(table: pa.Table) -> pa.Table:
    """Keep the row with the lowest `version` for each id."""
    if not len(table):
        return table
    table = table.sort_by("version")
    return table.take(np.unique(table["id"].to_numpy(), return_index=True)[1])


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    exclude_self: bool = False,
    postings_per_task: int = POSTINGS_PER_TASK,
    query_terms_per_task: int = QUERY_TERMS_PER_TASK,
) -> DataFrame:
    """Return (query_id, rank, id, score) for each query's top k corpus rows by inner product, or all rows if fewer.

    Both inputs contain sparse integer rows (id, terms, weights); other columns are ignored. Ties are broken by lowest
    id. A row that shares no terms with the query, including an empty row, scores 0 and is still ranked. With
    `exclude_self`, the corpus row with the same id as the query is excluded.

    Rows containing a null, or whose terms and weights differ in length, are dropped. Weights of a repeated term within
    a row are summed. Rows are deduplicated by id, choosing one by content hash. The result is empty if either input is.
    `postings_per_task` and `query_terms_per_task` limit the shard and block sizes and do not affect the result.
    """
    queries, corpus = _filter_valid_rows(queries), _filter_valid_rows(corpus)
    num_blocks, num_shards = (
        max(1, math.ceil((df.agg(F.sum(F.size("terms") + 1)).first()[0] or 0) / limit))
        for df, limit in ((queries, query_terms_per_task), (corpus, postings_per_task))
    )
    num_shards = max(
        num_shards, corpus.sparkSession.sparkContext.defaultParallelism // num_blocks
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = df.withColumns(
            {
                bucket_col: F.pmod(F.xxhash64("id"), num_buckets),
                "version": F.xxhash64("terms", "weights"),
            }
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        tiles = replicated.withColumn(
            "tile", (F.col("block") * num_shards + F.col("shard")).cast("bigint")
        ).drop(bucket_col, replica_col)
        return tiles.repartition(
            min(4 * num_blocks * num_shards, 100_000), "tile"
        ).groupBy("tile")

    search = partial(_search_shard, k + exclude_self)
    candidates = (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(corpus, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            lambda block, shard: search(
                _deduplicate_by_id(block), _deduplicate_by_id(shard)
            ),
            "query_id bigint, id bigint, score bigint",
        )
    )
    if exclude_self:
        candidates = candidates.filter("query_id != id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )
