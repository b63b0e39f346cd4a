import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from statloom.llm import language, paths
from statloom.workspace import create_local_df
from tests.llm.corpus import generate_text
from tests.support import rows

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"one": "aeklmnst", "two": "ouklmprz", "east": "аеиклмнст"}
EXAMPLES_SCHEMA = "doc_id int, lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (n, generate_text(n, 200, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 10 + ["two"])
    ]
    examples += [(100, None, "mute"), (101, "text", None)]
    return language.fit_languages(
        create_local_df(spark, examples, "doc_id bigint, text string, lang string")
    )


@pytest.mark.parametrize("segment_steps", [1, 4, paths.SEGMENT_STEPS])
def test_viterbi_matches_exhaustive_search(monkeypatch, segment_steps):
    monkeypatch.setattr(paths, "SEGMENT_STEPS", segment_steps)
    bounds = np.array([0, 0, 6, 7, 11, 11, 17])
    for seed in range(30):
        scores = np.random.default_rng(seed).normal(0, 2, (3, bounds[-1]))
        actual = paths.viterbi(scores, bounds, 1.5)
        for start, end in pairwise(bounds):
            path_scores = {
                path: scores[list(path), range(start, end)].sum()
                - 1.5 * np.count_nonzero(np.diff(path))
                for path in product(range(3), repeat=end - start)
            }
            assert tuple(actual[start:end]) == max(path_scores, key=path_scores.get)


def test_viterbi_propagates_small_score_differences_across_segments():
    scores = np.zeros((3, 10 * paths.SEGMENT_STEPS))
    scores[:, 0], scores[:, -1] = [-1.0, -1.0, 0.0], [-0.5, 0.0, -0.5]
    assert set(paths.viterbi(scores, np.array([0, scores.shape[1]]), 12.0)) == {2}


@pytest.mark.parametrize("chunk_bytes", [7, 100, 1500])
def test_spans_are_independent_of_chunk_size(model, chunk_bytes):
    rng = np.random.default_rng(0)
    alphabets = [*ALPHABETS.values(), "klm", "漢字", "12😀"]
    mixed_text = " ".join(
        generate_text(n, int(rng.integers(1, 12)), alphabets[rng.integers(6)])
        for n in range(120)
    )
    texts = pa.array(
        [
            mixed_text,
            None,
            "",
            "." * 2000,
            "ma" * 1000,
            f"{' ' * 300}{mixed_text[:500].upper()}{' ' * 300}",
        ]
    )
    unchunked, chunked = (
        language._LanguageDetector(model, language._build_script_table(), 12.0, size)
        .identify(texts)
        .to_pylist()
        for size in (2**20, chunk_bytes)
    )
    assert len(unchunked[0]["spans"]) > 20
    assert chunked == [
        {**result, "score": pytest.approx(result["score"], abs=1e-4)}
        for result in unchunked
    ]


def test_detects_foreign_passage_in_multi_megabyte_text(texts, model):
    padding = " ".join([generate_text(50, 2000, ALPHABETS["one"])] * 200)
    passage = generate_text(51, 20, ALPHABETS["east"])
    result = language.identify_languages(
        texts(f"{padding} {passage} {padding}"), model
    ).first()
    end = len(padding) + 1 + len(passage)
    expected = [
        (0, len(padding), "one"),
        (len(padding) + 1, end, "east"),
        (end + 1, end + 1 + len(padding), "one"),
    ]
    assert len(padding) > 2**20 and [tuple(span) for span in result.spans] == expected


def grams(word):
    """Return the character 1- to 4-grams ending at each position of a word, including the end-of-word boundary."""
    return [
        (size, f"   {word} "[end - size : end])
        for end in range(4, len(word) + 5)
        for size in range(1, 5)
    ]


def test_word_scores_match_reference_ngram_model(table):
    examples = {
        "one": generate_text(1, 25, "aeklm"),
        "two": generate_text(2, 30, "aekls"),
    }
    model = language.fit_languages(
        table(EXAMPLES_SCHEMA, *[(0, *example) for example in examples.items()])
    )
    counts_per_lang = [
        Counter(ngram for word in text.split() for ngram in grams(word))
        for text in examples.values()
    ]
    input_text = generate_text(3, 200, "aeklms")
    words = language._extract_word_features(
        pa.array([input_text]), language._build_script_table()
    )

    def score_word(word, counts):
        return (
            sum(
                math.log((counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**16))
                for ngram in grams(word)
            )
            / 4
        )

    reference = np.array(
        [
            [score_word(word, counts) for word in input_text.split()]
            for counts in counts_per_lang
        ]
    )
    errors = np.abs(
        model.word_scores(words)[:, words.distinct]
        - np.maximum(reference - reference.max(axis=0), -6)
    )
    # The model hashes its n-grams, so collisions cause a few mismatches.
    assert (errors.max(axis=0) < 1e-3).mean() > 0.85


def test_tie_break_prefers_language_with_more_examples(table, texts):
    model = language.fit_languages(
        table(EXAMPLES_SCHEMA, (0, "a", "so so"), (1, "b", "so"), (2, "b", "so"))
    )
    assert rows(language.identify_languages(texts("so"), model), "lang", "score") == [
        ("b", 0.5)
    ]


def test_foreign_passage_starts_span_but_single_same_script_word_does_not(texts, model):
    text_one = generate_text(50, 60, ALPHABETS["one"])
    text_two = generate_text(51, 20, ALPHABETS["two"])
    east_word = generate_text(52, 1, ALPHABETS["east"])
    docs_df = texts(
        f"😀 {text_one}. {text_two}!",
        f"{text_one} zuzopor {text_one}".upper(),
        f"{text_two} {east_word}",
    )
    mixed_lang, isolated_word, mixed_script = sorted(
        language.identify_languages(docs_df, model).collect()
    )
    boundary = 2 + len(text_one)
    assert [tuple(span) for span in mixed_lang.spans] == [
        (2, boundary, "one"),
        (boundary + 2, boundary + 2 + len(text_two), "two"),
    ]
    assert mixed_lang.lang == "one" and mixed_lang.score == pytest.approx(
        0.75, abs=0.05
    )
    assert (isolated_word.lang, isolated_word.score, len(isolated_word.spans)) == (
        "one",
        pytest.approx(1),
        1,
    )
    assert [span.lang for span in mixed_script.spans] == ["two", "east"]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    texts, model
):
    docs_df = texts(None, "", "12 ½ ... 😀", "́", "漢字")
    assert model.languages == ("two", "east", "one")
    expected = [
        (0, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "two", 0.0),
    ]
    assert (
        rows(language.identify_languages(docs_df, model), "doc_id", "lang", "score")
        == expected
    )
    assert rows(language.filter_by_language_score(docs_df, model)) == []


def test_identifies_languages_after_downsampling_majority_language(spark, texts):
    examples = [
        (n, generate_text(n, 30, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["one"] * 300 + ["two"] * 20)
    ]
    model = language.fit_languages(
        create_local_df(spark, examples, "doc_id bigint, text string, lang string"), 20
    )
    docs_df = texts(
        generate_text(900, 20, ALPHABETS["one"]),
        generate_text(901, 20, ALPHABETS["two"]),
    )
    assert rows(language.identify_languages(docs_df, model), "doc_id", "lang") == [
        (0, "one"),
        (1, "two"),
    ]


def test_handles_edge_case_rows_and_empty_input(awkward, empty):
    model = language.fit_languages(awkward)
    assert rows(language.filter_by_language_score(awkward, model)) == [
        row for row in rows(awkward) if row[0] not in (1, 2, 3)
    ]
    assert rows(language.identify_languages(empty, model)) == []
    undetermined_df = language.identify_languages(
        awkward, language.fit_languages(empty)
    )
    assert rows(undetermined_df, "lang", "score") == [("und", 0.0)] * awkward.count()
