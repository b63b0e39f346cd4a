import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statloom.llm import bpe
from tests.llm.corpus import generate_text
from tests.support import rows


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.PRETOKENIZE_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@given(st.text("aeinrstlAé漢", min_size=1, max_size=60))
@settings(deadline=None, max_examples=300)
def test_encode_word_matches_tiktoken(vocabulary, library, word):
    assert bpe.encode_word(word.encode(), vocabulary.ranks) == library.encode_ordinary(
        word
    )


@pytest.mark.parametrize("block_positions", [7, bpe.BLOCK_POSITIONS])
def test_encode_matches_tiktoken_and_round_trips(
    texts, vocabulary, library, block_positions
):
    corpus = [
        "It's  we'LL\n\n  ok\t",
        "<|endoftext|>",
        "😀 漢字 ½\xa0\x1c\x85 x ",
        "",
        *(generate_text(n, n) for n in range(40)),
    ]
    decoded_df = bpe.decode(
        bpe.encode(texts(*corpus), vocabulary, block_positions), vocabulary
    )
    assert rows(decoded_df) == [
        (n, library.encode_ordinary(text), text.encode())
        for n, text in enumerate(corpus)
    ]


def test_encode_reuses_exchange_and_decode_avoids_shuffle(texts, vocabulary):
    decoded_df = bpe.decode(bpe.encode(texts("a b"), vocabulary), vocabulary)
    decoded_df.collect()
    plan = decoded_df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "by_id" not in plan


def test_edge_case_rows_round_trip(awkward, empty, vocabulary):
    decoded_df = bpe.decode(
        bpe.encode(awkward, vocabulary).withColumn("decoded", F.lit(0)), vocabulary
    )
    expected = [
        (doc_id, (text or "").encode())
        for doc_id, text in rows(awkward, "doc_id", "text")
    ]
    assert rows(decoded_df, "doc_id", "decoded") == expected
    assert rows(bpe.decode(bpe.encode(empty, vocabulary), vocabulary)) == []


def test_invalid_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, table, vocabulary
):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert rows(
        bpe.decode(bpe.encode(invalid_utf8_df, vocabulary), vocabulary), "decoded"
    ) == [("a\ufffd".encode(),)]
    token_ids_df = table("token_ids array<int>", (None,), ([-1, None, 10**6],))
    assert rows(bpe.decode(token_ids_df, vocabulary), "decoded") == [
        (None,),
        ("\ufffd".encode() * 3,),
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})
