"""Language identification that labels the spans of mixed-language text.

A word is a run of letters in a single script. Languages that don't use that script are excluded, and the rest are
scored on the word's character n-grams. The Viterbi algorithm then finds the highest-scoring language sequence, with a
penalty for each switch, so that an isolated foreign word does not start a new span but a foreign sentence does.

The model is a fixed-size table per language. Training takes one pass with a small shuffle; inference needs no shuffle.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.randomness import uniform
from statloom.llm import buffers
from statloom.llm.paths import compute_forward_scores, viterbi
from statloom.workspace import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 200
LANGUAGE_ID_SCHEMA = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)

# Unicode ranges for each script. Letters outside these ranges are grouped into one catch-all script.
SCRIPTS = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
_N_SCRIPTS = len(SCRIPTS) + 2
_COMBINING_MARK_FLAG = 0x80

_NGRAM_ORDERS = 4
_BUCKET_BITS = 16
_SMOOTHING = 0.1
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_FRACTION = 0.01
# Per-word penalties relative to the best language: the cap for candidate languages, and the fixed cost for all others.
_WORST_WORD, _RULED_OUT = 6.0, 1000.0


@cache
def _build_script_table() -> np.ndarray:
    """Map code points to 1-based script IDs, with `_COMBINING_MARK_FLAG` set on marks and 0 for non-word characters."""
    scripts = np.full(sys.maxunicode + 1, _N_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    categories = np.frombuffer(
        "".join(map(unicodedata.category, map(chr, range(len(scripts))))).encode(), "S1"
    )[::2]
    return np.select(
        [categories == b"L", categories == b"M"],
        [scripts, scripts | _COMBINING_MARK_FLAG],
        0,
    ).astype(np.uint8)


@dataclass(frozen=True)
class _WordFeatures:
    """Word positions for a batch of texts, plus the script and hashed n-grams of each distinct word."""

    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    distinct: np.ndarray
    scripts: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray


def _extract_word_features(texts: pa.Array, script_table: np.ndarray) -> _WordFeatures:
    lowered = pc.utf8_lower(texts.fill_null(""))
    code_points = np.frombuffer(
        buffers.flatten(lowered)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = buffers.sizes_to_offsets(pc.utf8_length(lowered).to_numpy() + 1)
    classes = script_table[code_points]
    edges = np.flatnonzero(
        np.diff(classes & (_COMBINING_MARK_FLAG - 1), prepend=np.uint8(0))
    )
    is_word_start = classes[edges[:-1]] > 0
    if (classes >= _COMBINING_MARK_FLAG).any():
        is_word_start &= (
            buffers.sum_segments(classes[: edges[-1]] < _COMBINING_MARK_FLAG, edges) > 0
        )
    starts = edges[:-1][is_word_start]
    ends = edges[1:][is_word_start]

    xor_folded = (code_points ^ code_points >> 16).astype(np.uint16).view(np.uint8)
    encoded_words = pc.dictionary_encode(
        pa.array(buffers.hash_spans(xor_folded, 2 * starts, 2 * ends))
    )
    word_ids = encoded_words.indices.to_numpy()
    unique_indices = np.empty(len(encoded_words.dictionary), np.int64)
    unique_indices[word_ids] = np.arange(len(word_ids))

    # Distinct words are stored zero-terminated. N-grams extend backwards from each position and stop at a terminator.
    sizes = (ends - starts)[unique_indices] + 1
    ngram_offsets = buffers.sizes_to_offsets(sizes)
    chars = code_points[buffers.concat_ranges(starts[unique_indices], sizes)]
    chars[ngram_offsets[1:] - 1] = 0
    ngrams = np.empty((_NGRAM_ORDERS, len(chars)), np.intp)
    hash_state = chars
    in_word = np.ones(len(chars), bool)
    for order in range(_NGRAM_ORDERS):
        hash_state = (hash_state ^ hash_state >> 15) * np.uint32(
            0x9E3779B1
        ) + np.uint32(0x85EBCA6B)
        ngrams[order] = hash_state >> (32 - _BUCKET_BITS)
        prev_chars = np.roll(chars, order + 1) * in_word
        hash_state = hash_state + prev_chars
        in_word = prev_chars > 0

    bounds = np.searchsorted(starts, offsets)
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(bounds))
    scripts = classes[starts[unique_indices]] & (_COMBINING_MARK_FLAG - 1)
    return _WordFeatures(
        bounds, relative_starts, ends - starts, word_ids, scripts, ngrams, ngram_offsets
    )


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log-probabilities and scripts for each language, ordered by descending language frequency."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    written_in: np.ndarray

    def word_scores(self, words: _WordFeatures) -> np.ndarray:
        """Score each distinct word under each language, relative to the word's best-scoring language."""
        scores = np.stack(
            [
                buffers.sum_segments(row[words.grams].sum(axis=0), words.gram_offsets)
                for row in self.log_probabilities
            ]
        )
        is_candidate = self.written_in[:, words.scripts]
        best = scores.max(axis=0, where=is_candidate, initial=np.finfo(np.float32).min)
        relative_scores = np.where(
            is_candidate,
            np.maximum((scores - best) / _NGRAM_ORDERS, -_WORST_WORD),
            -_RULED_OUT,
        )
        return relative_scores * is_candidate.any(axis=0)


def _count_features(
    script_table: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (lang, feature, n) counts for one partition. Features are the n-gram buckets, followed by the scripts."""
    totals = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in buffers.iter_chunk_slices(buffers.byte_lengths(texts)):
                words = _extract_word_features(texts[rows], script_table)
                word_counts = np.bincount(words.distinct)
                weights = np.tile(
                    np.repeat(word_counts, np.diff(words.gram_offsets)), _NGRAM_ORDERS
                )
                ngram_counts = np.bincount(
                    words.grams.ravel(), weights, 2**_BUCKET_BITS
                )
                counts = np.concatenate(
                    [ngram_counts, np.bincount(words.scripts, word_counts, _N_SCRIPTS)]
                ).astype(np.int64)
                totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        features = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(features)),
                "feature": features,
                "n": counts[features],
            }
        )


def fit_languages(
    examples: DataFrame, max_examples: int | None = 20_000, seed: int = 0
) -> LanguageModel:
    """Train a model on the rows of `examples` (doc_id, text, lang) that have both a text and a language.

    Languages with more than `max_examples` rows are downsampled to about that many using `seed`; None disables sampling.
    """
    labelled = examples.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull()
    )
    lang_counts = collect_at_most(
        labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    lang_counts.sort(key=lambda row: (-row["count"], row["lang"]))
    counts = np.zeros((len(lang_counts), 2**_BUCKET_BITS + _N_SCRIPTS))
    if lang_counts:
        lang_index = (
            F.array_position(F.lit([lang for lang, _ in lang_counts]), F.col("lang"))
            - 1
        ).cast("int")
        sample_fraction = F.lit(
            [(max_examples or n_rows) / n_rows for _, n_rows in lang_counts]
        )[lang_index]
        sampled = labelled.filter(
            uniform("doc_id", seed=seed, purpose="language") < sample_fraction
        )
        partial_counts = sampled.select(
            lang_index.alias("lang"), F.make_valid_utf8("text").alias("text")
        ).mapInArrow(
            partial(_count_features, _build_script_table()),
            "lang int, feature bigint, n bigint",
        )
        lang, feature, n = (
            column.to_numpy()
            for column in partial_counts.groupBy("lang", "feature")
            .sum("n")
            .toArrow()
            .columns
        )
        counts[lang, feature] = n
    has_features = counts.any(axis=1)
    ngram_counts, script_counts = np.split(
        counts[has_features], [2**_BUCKET_BITS], axis=1
    )
    smoothed = ngram_counts + _SMOOTHING
    return LanguageModel(
        tuple(
            row["lang"]
            for row, is_trained in zip(lang_counts, has_features)
            if is_trained
        ),
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32),
        script_counts
        >= _MIN_SCRIPT_FRACTION * script_counts.sum(axis=1, keepdims=True),
    )


class _Spans(NamedTuple):
    """Single-language spans, with letter counts (total and in the language's scripts) and per-language scores."""

    owners: np.ndarray
    states: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    letters: np.ndarray
    known: np.ndarray
    scores: np.ndarray

    @classmethod
    def of_words(
        cls,
        words: _WordFeatures,
        states: np.ndarray,
        scores: np.ndarray,
        model: LanguageModel,
    ) -> _Spans:
        text_ids = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        in_script_counts = (
            words.lengths * model.written_in[states, words.scripts[words.distinct]]
        )
        return cls(
            text_ids,
            states,
            words.starts,
            words.starts + words.lengths,
            words.lengths,
            in_script_counts,
            scores,
        ).merged()

    def merged(self) -> _Spans:
        """Merge adjacent spans that belong to the same text and language."""
        edges = np.flatnonzero(
            np.diff(self.owners * len(self.scores) + self.states, prepend=-1, append=-1)
        )
        first, last = edges[:-1], edges[1:] - 1
        sums = (
            np.add.reduceat(values, first, axis=-1)
            for values in (self.letters, self.known, self.scores)
        )
        return _Spans(
            self.owners[first],
            self.states[first],
            self.starts[first],
            self.ends[last],
            *sums,
        )


@dataclass(frozen=True)
class _LanguageDetector:
    """Applies a model to texts in chunks of about `chunk_bytes` bytes."""

    model: LanguageModel
    script_table: np.ndarray
    penalty: float
    chunk_bytes: int

    def identify(self, texts: pa.Array) -> pa.Array:
        sizes = buffers.byte_lengths(texts)
        order = np.argsort(sizes)
        short_rows, long_rows = np.split(order, [(sizes <= self.chunk_bytes).sum()])
        chunks = (
            texts.take(short_rows[rows])
            for rows in buffers.iter_chunk_slices(sizes[short_rows], self.chunk_bytes)
        )
        predictions = [
            self._verdicts(self._spans(chunk), len(chunk)) for chunk in chunks
        ]
        predictions += [
            self._verdicts(self._spans_in_pieces(texts[row].as_py()), 1)
            for row in long_rows.tolist()
        ]
        return pa.concat_arrays(predictions).take(np.argsort(order))

    def _read(self, texts: pa.Array) -> tuple[_WordFeatures, np.ndarray]:
        words = _extract_word_features(texts, self.script_table)
        return words, self.model.word_scores(words).take(words.distinct, axis=1)

    def _spans(self, texts: pa.Array) -> _Spans:
        words, scores = self._read(texts)
        return _Spans.of_words(
            words, viterbi(scores, words.bounds, self.penalty), scores, self.model
        )

    def _cuts(self, text: str) -> Iterator[int]:
        """Yield chunk boundaries that don't split a word, including the start and end of the text."""
        yield 0
        for start in range(self.chunk_bytes, len(text), self.chunk_bytes):
            code_points = np.frombuffer(
                text[start : start + self.chunk_bytes].encode("utf-32-le"), np.uint32
            )
            yield from (
                start + np.flatnonzero(self.script_table[code_points] == 0)[:1]
            ).tolist()
        yield len(text)

    def _spans_in_pieces(self, text: str) -> _Spans:
        """Decode a long text in chunks: run a forward pass that keeps only each chunk's initial scores, then backtrack."""
        chunks = list(pairwise(self._cuts(text)))
        checkpoints = [0.0]
        for start, stop in chunks[:-1]:
            words, scores = self._read(pa.array([text[start:stop]]))
            lattice = compute_forward_scores(
                scores, words.bounds, self.penalty, checkpoints[-1]
            )
            checkpoints.append(
                lattice[:, -1:].copy() if lattice.size else checkpoints[-1]
            )
        chunk_spans, next_state = [], None
        for (start, stop), initial_scores in zip(chunks[::-1], checkpoints[::-1]):
            words, scores = self._read(pa.array([text[start:stop]]))
            states = viterbi(
                scores, words.bounds, self.penalty, initial_scores, next_state
            )
            chunk_spans.append(
                _Spans.of_words(
                    replace(words, starts=words.starts + start),
                    states,
                    scores,
                    self.model,
                )
            )
            next_state = states[0] if len(states) else next_state
        return _Spans(
            *(np.concatenate(field, axis=-1) for field in zip(*chunk_spans[::-1]))
        ).merged()

    def _verdicts(self, spans: _Spans, n_texts: int) -> pa.Array:
        n_langs = len(self.model.languages)
        bounds = np.searchsorted(spans.owners, np.arange(n_texts + 1))
        letter_counts = np.bincount(
            spans.owners * n_langs + spans.states, spans.letters, n_texts * n_langs
        ).reshape(-1, n_langs)
        main_lang = letter_counts.argmax(axis=1)
        total_letters = letter_counts.sum(axis=1)

        is_main = spans.states == main_lang[spans.owners]
        logits = buffers.sum_segments(spans.scores * is_main, bounds).astype(float)
        likelihoods = np.exp(logits - logits.max(axis=0))
        confidence = likelihoods[main_lang, np.arange(n_texts)] / likelihoods.sum(
            axis=0
        )
        coverage = buffers.sum_segments(spans.known * is_main, bounds) / np.maximum(
            total_letters, 1
        )

        labels = pa.array([*self.model.languages, UNDETERMINED])
        span_ranges = spans.starts.astype(np.int32), spans.ends.astype(np.int32)
        span_array = pa.StructArray.from_arrays(
            [*span_ranges, labels.take(spans.states)], ["start", "end", "lang"]
        )
        span_array = pa.ListArray.from_arrays(bounds.astype(np.int32), span_array)
        lang = labels.take(np.where(total_letters > 0, main_lang, n_langs))
        return pa.StructArray.from_arrays(
            [lang, coverage * confidence, span_array], ["lang", "score", "spans"]
        )


def detect_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = 12.0
) -> Column:
    """Return a (lang, score, spans) struct column. See `identify_languages` for the field definitions."""
    if not model.languages:
        return F.from_json(
            F.lit(f'{{"lang": "{UNDETERMINED}", "score": 0, "spans": []}}'),
            LANGUAGE_ID_SCHEMA,
        )
    detector = _LanguageDetector(
        model,
        _build_script_table(),
        switch_penalty,
        buffers.CHUNK_BYTES // -(-len(model.languages) // 32),
    )

    @F.arrow_udf(LANGUAGE_ID_SCHEMA)
    def label_spans(texts: pa.Array) -> pa.Array:
        return detector.identify(texts)

    # Mark the UDF nondeterministic so the optimiser doesn't inline it into filters and evaluate it twice.
    return label_spans.asNondeterministic()(F.make_valid_utf8(text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return (doc_id, lang, score, spans) for each row of `docs` (doc_id, text), predicted from the text alone.

    `spans` lists each span's start, end (0-based code point offsets) and language. `lang` is the language with the most
    letters, and `score` is its fraction of all letters multiplied by its probability over those letters.

    Null texts and texts without letters are labelled "und" with score 0 and no spans, as are all texts if the model has
    no languages. Ties go to the language with more training rows, as do texts in scripts that no language uses, which
    score 0. Duplicate rows are preserved, other columns are ignored, and an empty input produces no rows. Long texts
    are processed in two passes, in chunks of about a megabyte split at word boundaries, and get the same spans as
    without chunking. Apart from the text itself, memory grows only with the number of spans and the longest word.
    """
    return docs.select(
        "doc_id", detect_language("text", model, switch_penalty).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least `min_score` in a trained language; "und" rows are always dropped."""
    scored = docs.select(
        F.struct("*").alias("document"), detect_language("text", model).alias("found")
    )
    return scored.filter(
        (F.col("found.score") >= min_score) & (F.size("found.spans") > 0)
    ).select("document.*")
