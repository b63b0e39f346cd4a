"""Queries that apply the corpus operators to full tables in a data directory and return compact results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import (
    bpe,
    extraction,
    language,
    lexical,
    licenses,
    mixing,
    near_duplicates,
    quality,
    search,
    surrogates,
    warc,
)
from statloom.llm.inputs import read_corpus, get_surrogate_key
from statloom.sources.tables import read_table
from statloom.workspace import materialize, new_scratch_path, repartition_small_scan

# Notice phrases that the licence report counts and locates, mapped to their labels.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _concat_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of good quality from its text and the other documents on its site.

    The documents have no URL, so source is used as the host and language as the path.
    """
    docs = repartition_small_scan(read_corpus(spark, data_dir), "doc_id")
    labels = read_table(spark, data_dir, "labels")
    return quality.score_quality(docs, labels, host="source", path="lang")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top k by integer inner product for each embedding whose id is a multiple of `query_every`."""
    vectors = search.quantize(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbours = search.exact_top_k(
        vectors.filter(F.col("id") % query_every == 0), vectors, k, exclude_self=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence labels, base notice positions and reuse restriction score (0 to 1)."""
    scans = licenses.scan_licenses(
        repartition_small_scan(read_corpus(spark, data_dir), "doc_id"),
        licenses.NOTICE_PHRASES | BASE_NOTICES,
    )
    scans = scans.withColumn(
        "base", F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES))
    )
    return scans.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        _concat_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _concat_sorted_distinct(F.col("labels")).alias("labels"),
        F.col("restriction").alias("score"),
        "expression",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the kinds of PII that were replaced."""
    pseudonymized = surrogates.replace_personal_data(
        read_corpus(spark, data_dir), get_surrogate_key(spark)
    )
    kinds = _concat_sorted_distinct(F.col("replaced.kind"))
    return pseudonymized.select(
        "doc_id", "text", F.size("replaced").alias("n_replaced"), kinds.alias("kinds")
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and `kept` flag, at 75% similarity of five-word shingles."""
    return near_duplicates.cluster_near_duplicates(
        repartition_small_scan(read_corpus(spark, data_dir), "doc_id")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    vocabulary = bpe.load_vocabulary(ranks)
    encoded = bpe.encode(
        repartition_small_scan(read_corpus(spark, data_dir), "doc_id"), vocabulary
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC, using revisit records for duplicate payloads, and report the records read back."""
    archive_dir = new_scratch_path(spark, "archives")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_records(index, archive_dir).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix whose sources are weighted 1, 2, 3, 1, ... in order."""
    size = mixing.word_count("text").alias("size")
    row_id = F.monotonically_increasing_id().alias("row")
    docs = materialize(
        read_corpus(spark, data_dir).select("doc_id", "source", size, row_id)
    )
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs), size=F.col("size"))
    sampled_sizes = (
        mixing.replicate_documents(plan)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    report = plan.select(
        "document.row", "document.doc_id", "size", "source_size", "target", "copies"
    )
    report_with_counts = report.join(sampled_sizes, "row", "left").fillna({"taken": 0})
    return report_with_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out a third of the documents from training."""
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    docs = repartition_small_scan(docs, "doc_id")
    model = language.fit_languages(docs.filter("not held_out"))
    predictions = docs.select(
        "doc_id", "held_out", language.detect_language("text", model).alias("found")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using the content path shared by most pages on its host."""
    pages = extraction.extract_articles(
        repartition_small_scan(read_table(spark, data_dir, "pages"), "page_id")
    )
    n_chars = F.length("article.text").cast("bigint").alias("n_chars")
    return pages.select(
        "page_id",
        "url",
        "article.text",
        n_chars,
        "article.path",
        "article.by_consensus",
    )


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the top k documents by BM25 for each benchmark item, as candidates for test set contamination."""
    items = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id as query_id", "text"
    )
    matches = lexical.rank_documents(
        repartition_small_scan(read_corpus(spark, data_dir), "doc_id"), items, k
    )
    return matches.withColumnRenamed("query_id", "item_id")
