import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from statloom.llm import bpe, queries, sql
from tests.support import (
    assert_same_rows,
    data_dir,
    read_pandas,
    copy_with_skew_and_nulls,
    run_concurrently,
    run_duckdb_sql,
)

QUERY_NAMES = """
    document_quality nearest_embeddings license_report surrogate_texts duplicate_classes token_round_trip
    archive_round_trip source_mix document_languages page_articles benchmark_matches
""".split()

pytestmark = pytest.mark.filterwarnings("ignore:.*is not set, so anyone")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return copy_with_skew_and_nulls(
        data_dir("sf0.001"), tmp_path_factory.mktemp("rough-corpus")
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    futures = run_concurrently(
        lambda name: getattr(queries, name)(spark, folder).toArrow(), QUERY_NAMES
    )
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def with_documents(results, folder):
    def join_with_documents(name):
        documents = read_pandas(folder, "documents").fillna({"text": ""})
        assert results(name).num_rows == len(documents)
        return documents.merge(
            results(name).to_pandas(),
            on="doc_id",
            suffixes=("", "_out"),
            validate="1:1",
        )

    return join_with_documents


@pytest.mark.parametrize(
    "name",
    [
        "nearest_embeddings",
        "duplicate_classes",
        "archive_round_trip",
        "benchmark_matches",
    ],
)
def test_exact_queries_match_reference_sql(results, folder, name):
    assert_same_rows(results(name), run_duckdb_sql(getattr(sql, name.upper()), folder))


def test_base_notices_match_reference_sql(results, folder):
    expected = run_duckdb_sql(sql.BASE_NOTICE_PLACES, folder)
    assert_same_rows(results("license_report").select(expected.column_names), expected)


def test_page_articles_extracts_text_blocks_from_article_element(results, folder):
    expected = Counter()
    for page in run_duckdb_sql("FROM pages", folder).to_pylist():
        article = (
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
            if page["html"]
            else ""
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert (
        Counter(tuple(row.values())[:4] for row in results("page_articles").to_pylist())
        == expected
    )


def test_token_digests_match_tiktoken(with_documents):
    ranks = bpe.load_vocabulary().ranks
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    for row in with_documents("token_round_trip").itertuples():
        token_ids = reference_encoding.encode_ordinary(row.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), row.text)
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(token_ids),
            *digests,
        ]


def test_source_mix_allocates_full_word_budget(with_documents):
    mix = with_documents("source_mix")
    by_source = mix.groupby("source", dropna=False)
    sources = by_source.agg(
        size=("size", "sum"), given=("source_size", "max"), target=("target", "max")
    )
    assert (mix["size"] == [len(text.encode().split()) for text in mix.text]).all()
    assert (
        sources["size"] == sources.given
    ).all() and sources.target.sum() == pytest.approx(mix["size"].sum())
    assert (sources.target <= 3 * sources.given).all() and (
        mix.taken == mix["size"] * mix.copies
    ).all()


def test_source_mix_meets_targets_from_reference_redistribution(spark):
    folder = data_dir("sf0.1")
    mix = (
        queries.source_mix(spark, folder)
        .toPandas()
        .merge(read_pandas(folder, "documents"))
    )
    sources = mix.groupby("source").agg(
        words=("size", "sum"), target=("target", "max"), taken=("taken", "sum")
    )
    weights = np.arange(len(sources)) % 3 + 1
    is_capped = np.zeros(len(sources), bool)
    for _ in sources.index:
        remaining_budget = sources.words.sum() - 3 * sources.words[is_capped].sum()
        targets = np.where(
            is_capped,
            3 * sources.words,
            remaining_budget * weights / weights[~is_capped].sum(),
        )
        is_capped |= targets > 3 * sources.words.values
    assert sources.target.values == pytest.approx(
        targets
    ) and sources.taken.values == pytest.approx(targets, rel=0.05)


def test_only_documents_with_personal_data_change(with_documents):
    docs = with_documents("surrogate_texts").fillna({"text_out": ""})
    assert ((docs.text != docs.text_out) == (docs.n_replaced > 0)).all() and 0 < (
        docs.n_replaced > 0
    ).mean() < 0.5
    for email in docs.text.str.findall(r"[\w.]+@[\w.]+\w").explode().dropna():
        assert not docs.text_out.str.contains(email, regex=False).any()


def test_every_document_has_quality_score_and_language(with_documents):
    assert with_documents("document_quality").score.between(0, 1).all()
    docs = with_documents("document_languages")
    assert (
        docs.score.between(0, 1).all()
        and ((docs.lang_pred == "und") == (docs.text == "")).all()
    )


def test_language_accuracy_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    predictions = (
        queries.document_languages(spark, folder)
        .toPandas()
        .merge(read_pandas(folder, "documents"))
    )
    assert (
        predictions.held_out
        == [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id]
    ).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97
