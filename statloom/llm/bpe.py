"""Byte-level BPE encoding and decoding. Each distinct word in the corpus is encoded only once.

1. Split each block of texts into pre-tokens, called words here. Store a layout that maps each position to an index
   into the block's distinct words, and hash-partition those words into shards.
2. Each shard receives its words from all blocks, encodes each word once, and emits the token ids keyed by block.
3. Join the token ids to their block's layout and reassemble the documents in position order.

Words are shuffled once per block rather than once per occurrence, so frequent words do not create hot keys. Words are
packed into one row per (block, shard) and layouts are compressed, which keeps the shuffle about as large as the input.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import buffers
from statloom.operators.joins import total
from statloom.workspace import get_shuffle_partitions, create_local_df

# Pre-tokenisation pattern used by the 50,000-token byte-level vocabularies.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
MAX_TOKENS = 2**20
BLOCK_POSITIONS = 2**23
BLOCK_WORDS = 2**19

# A row holds either a block's layout and the shard of each of its words, or the words that a block sends to a shard.
# Block keys are non-negative and shard keys are negative. The partition id is the key modulo the partition count, so
# each task gets one shard and the blocks of one input partition. Hash partitioning would distribute them unevenly.
_PRETOKENIZED_SCHEMA = (
    "key int, block int, words array<binary>, layout binary, shards array<int>"
)
_ENCODED_SHARD_SCHEMA = "key int, shard int, sizes array<int>, ids array<int>"
_ENCODED_DOC_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "token_ids": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to token id (also the merge rank), plus the pre-tokenisation pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = PRETOKENIZE_PATTERN

    def __post_init__(self):
        if (
            any(bytes([byte]) not in self.ranks for byte in range(256))
            or max(self.ranks.values()) >= MAX_TOKENS
        ):
            raise ValueError(
                f"A vocabulary needs a token for every byte, and ids below {MAX_TOKENS}."
            )


def load_vocabulary(
    path: str | None = None, pattern: str = PRETOKENIZE_PATTERN
) -> Vocabulary:
    """Load a vocabulary from a file of "base64 rank" lines. Defaults to `DEFAULT_RANKS_FILE` in $TOKENIZER_DIR."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    entries = (line.split() for line in lines if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging adjacent pairs, lowest rank first, then leftmost. A heap keeps this O(n log n)."""
    if word in ranks:
        return [ranks[word]]
    get_rank, size = ranks.get, len(word)
    end = [*range(1, size + 1), -1]
    prev_start = list(range(-1, size))
    merges = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, stop = heapq.heappop(merges)
        middle = end[start]
        if end[middle] != stop:
            continue
        end[start], end[middle], prev_start[stop] = stop, -1, start
        if start and (rank := get_rank(word[prev_start[start] : stop])) is not None:
            heapq.heappush(merges, (rank, prev_start[start], stop))
        if stop < size and (rank := get_rank(word[start : end[stop]])) is not None:
            heapq.heappush(merges, (rank, start, end[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(end) if stop > 0]


def _to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def _blocks(
    pattern: str, positions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Table, list[bytes]]]:
    """Yield each block's (doc_id, slots) layout and its distinct words. `slots` holds indices into the word list."""
    pretokenize = regex.compile(pattern).findall
    rows = (
        row
        for batch in batches
        for row in zip(batch["doc_id"].to_pylist(), batch["text"])
    )
    while True:
        doc_ids, offsets, slots, word_to_slot = (
            [],
            [0],
            array("i"),
            defaultdict(count().__next__),
        )
        for doc_id, text in rows:
            slots.extend(
                map(
                    word_to_slot.__getitem__,
                    pretokenize(text.as_py() or "", concurrent=False),
                )
            )
            doc_ids.append(doc_id)
            offsets.append(len(slots))
            if (
                len(slots) + len(doc_ids) >= positions
                or len(word_to_slot) >= BLOCK_WORDS
            ):
                break
        if not doc_ids:
            return
        layout = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "slots": _to_list_array(offsets, np.frombuffer(slots, np.int32)),
        }
        yield pa.table(layout), [word.encode() for word in word_to_slot]


def _serialize_layout(layout: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        layout,
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=True,
    )
    return sink.getvalue().to_pybytes()


def _pretokenize_batches(
    pattern: str, positions: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    field_types = (
        pa.int32(),
        pa.int32(),
        pa.list_(pa.binary()),
        pa.binary(),
        pa.list_(pa.int32()),
    )
    schema = pa.schema(zip(("key", "block", "words", "layout", "shards"), field_types))
    block_ids = count(TaskContext.get().partitionId(), n_shards)
    for block_id, (layout, words) in zip(
        block_ids, _blocks(pattern, positions, batches)
    ):
        shards = (
            np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % n_shards
        ).astype(np.int32)
        yield pa.record_batch(
            [[block_id], [block_id], [None], [_serialize_layout(layout)], [shards]],
            schema=schema,
        )
        unique_shards, sizes = np.unique(shards, return_counts=True)
        words_by_shard = _to_list_array(
            buffers.sizes_to_offsets(sizes),
            pa.array(words, pa.binary()).take(np.argsort(shards, kind="stable")),
        )
        if nulls := [None] * len(unique_shards):
            yield pa.record_batch(
                [
                    (~unique_shards).tolist(),
                    [block_id] * len(unique_shards),
                    words_by_shard,
                    nulls,
                    nulls,
                ],
                schema=schema,
            )


def _encode_shard(
    ranks: Mapping[bytes, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache = {}
    for batch in batches:
        if batch["words"].null_count:
            continue
        occurrences = batch["words"].flatten().dictionary_encode()
        words = occurrences.dictionary.to_pylist()
        cache.update(
            (word, encode_word(word, ranks)) for word in words if word not in cache
        )
        ids = pa.array([cache[word] for word in words], pa.list_(pa.int32())).take(
            occurrences.indices
        )
        offsets = buffers.sizes_to_offsets(batch["words"].value_lengths().to_numpy())
        yield pa.record_batch(
            {
                "key": batch["block"],
                "shard": ~batch["key"].to_numpy(),
                "sizes": _to_list_array(offsets, ids.value_lengths()),
                "ids": _to_list_array(ids.offsets.to_numpy()[offsets], ids.values),
            }
        )


def _reassemble_documents(parts: pa.Table, answers: pa.Table) -> pa.Table:
    if parts["layout"].null_count:
        return _ENCODED_DOC_SCHEMA.empty_table()
    shards, answers = parts["shards"][0].values.to_numpy(), answers.sort_by("shard")
    sizes, ids = (
        answers[name].combine_chunks().flatten().to_numpy() for name in ("sizes", "ids")
    )
    inverse_order = np.argsort(np.argsort(shards, kind="stable"))
    starts = buffers.sizes_to_offsets(sizes)[inverse_order]
    sizes = sizes[inverse_order]
    layout = pq.ParquetFile(pa.BufferReader(parts["layout"][0].as_buffer()))
    encoded = []
    for batch in layout.iter_batches(256, use_threads=False):
        slots = batch["slots"].flatten().to_numpy()
        offsets = buffers.sizes_to_offsets(sizes[slots])[
            buffers.sizes_to_offsets(batch["slots"].value_lengths().to_numpy())
        ]
        token_ids = _to_list_array(
            offsets, ids[buffers.concat_ranges(starts[slots], sizes[slots])]
        )
        encoded.append(
            pa.record_batch([batch["doc_id"], token_ids], schema=_ENCODED_DOC_SCHEMA)
        )
    return pa.Table.from_batches(encoded, _ENCODED_DOC_SCHEMA)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_positions: int = BLOCK_POSITIONS
) -> DataFrame:
    """Encode each (doc_id, text) row of `docs` as (doc_id, token_ids). Special tokens are treated as plain text.

    Null or empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows with duplicate or null ids
    are all encoded and returned. Other columns are ignored, and empty input returns no rows. `block_positions` bounds
    task memory without affecting the result. A text that exceeds it is still held in memory and encoded in full.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession), texts.rdd.getNumPartitions()
    )
    pretokenize = partial(
        _pretokenize_batches, vocabulary.pattern, block_positions, n_partitions
    )
    ranks = vocabulary.ranks

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_shard(ranks, batches)

    # Sort so that a retried task produces the same blocks. Both uses of `pretokenized` read the same shuffle output.
    pretokenized = (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(pretokenize, _PRETOKENIZED_SCHEMA)
        .repartitionById(n_partitions, "key")
    )
    encoded_shards = (
        pretokenized.groupBy("key")
        .applyInArrow(encode_shard, _ENCODED_SHARD_SCHEMA)
        .repartitionById(n_partitions, "key")
    )
    cogrouped = pretokenized.groupBy("key").cogroup(encoded_shards.groupBy("key"))
    return cogrouped.applyInArrow(
        _reassemble_documents, "doc_id bigint, token_ids array<int>"
    )


def build_token_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Build an (id, bytes) lookup table covering every id up to the maximum; bytes is null for unused ids."""
    tokens = {rank: token for token, rank in vocabulary.ranks.items()}
    return create_local_df(
        spark,
        [(rank, tokens.get(rank)) for rank in range(max(tokens) + 1)],
        "id int, bytes binary",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any existing column of that name.

    The token table, bounded by `MAX_TOKENS`, is sent to every task and ids are looked up within each row, which avoids
    a shuffle. A null array decodes to null, and a null or unknown id to U+FFFD. Rows are decoded independently.
    """
    entry = F.struct("id", F.col("bytes").cast("string").alias("bytes"))
    tokens_by_id = total(
        build_token_table(encoded.sparkSession, vocabulary),
        F.sort_array(F.collect_list(entry))["bytes"],
    )
    with_lookup = encoded.select(
        F.struct("*").alias("row"), tokens_by_id.alias("by_id")
    )
    tokens = F.transform("row.token_ids", lambda token_id: F.get("by_id", token_id))
    decoded = F.array_join(tokens, "", "\ufffd").cast("binary")
    return with_lookup.select(
        F.col("row").withField("decoded", decoded).alias("row")
    ).select("row.*")
