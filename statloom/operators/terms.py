"""Sparse term statistics as long-format (document, term) tables, so the vocabulary need not fit on one machine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.columns import quoted, tokenize
from statloom.operators.joins import HOT_KEYS, prepare_lookup, join_skewed_lookup, total
from statloom.operators.ordered import number_rows
from statloom.workspace import materialize

# Target number of (document, term) rows that each task sorts when summing the weights per document.
ROWS_PER_TASK = 500_000


def term_bags(documents: DataFrame, text: str) -> DataFrame:
    """Replace the text column with `bag`, an array with one (term, n) struct per distinct term.

    Sorting a document's tokens makes duplicates adjacent, so they can be counted within the row without a shuffle.
    """
    tokens_df = documents.withColumn(
        text, F.sort_array(tokenize(text))
    ).withColumnRenamed(text, "_tokens")
    run_ends = "array_compact(transform(_tokens, (token, i) -> if(token = get(_tokens, i + 1), null, i)))"
    bag = "transform(_ends, (last, i) -> struct(_tokens[last] as term, last - coalesce(get(_ends, i - 1), -1L) as n))"
    return (
        tokens_df.withColumn("_ends", F.expr(run_ends))
        .withColumn("bag", F.expr(bag))
        .drop("_tokens", "_ends")
    )


def term_counts(bags: DataFrame) -> DataFrame:
    """Explode `bag` into one (term, n) row per term. A document with no terms keeps one row with a null term."""
    return bags.select("*", F.inline_outer("bag")).drop("bag")


def document_frequencies(documents: DataFrame, text: str) -> DataFrame:
    """Return (term, df), where df is the number of documents that contain the term."""
    terms = documents.select(F.explode(F.array_distinct(tokenize(text))).alias("term"))
    return terms.groupBy("term").agg(F.count("*").alias("df"))


def _stored_terms() -> Column:
    return F.split(F.nullif(F.col("_terms"), F.lit("")), " ").alias("term")


def _materialize_bags(
    documents: DataFrame, key: str, text: str
) -> tuple[DataFrame, DataFrame, Column]:
    """Tokenize once and return the materialized bags, the document frequencies and the count of non-null documents.

    Each bag is stored as space-delimited `_terms` and their `_counts`, which is under half the size of the struct array.
    """
    compact_cols = {"_terms": F.array_join("bag.term", " "), "_counts": F.col("bag.n")}
    bags = materialize(
        term_bags(documents.select(key, text), text)
        .withColumns(compact_cols)
        .drop("bag")
    )
    frequencies = (
        bags.select(F.explode(_stored_terms()).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )
    return bags, frequencies, total(bags, F.count("_counts"))


def _stored_term_counts(bags: DataFrame) -> DataFrame:
    """Return the `term_counts` of bags stored in the compact format."""
    bag = F.arrays_zip(_stored_terms(), F.col("_counts").alias("n"))
    return term_counts(bags.withColumn("bag", bag).drop("_terms", "_counts"))


def bag_of_words(
    documents: DataFrame, key: str, text: str, min_documents: int | float = 1
) -> DataFrame:
    """Return (key, term, term_index, n) for terms in at least `min_documents` (an int count or a float fraction).

    `term_index` is the term's 0-based position in the sorted vocabulary.
    """
    bags, frequencies, n_documents = _materialize_bags(documents, key, text)
    min_doc_freq = (
        n_documents * min_documents
        if isinstance(min_documents, float)
        else min_documents
    )
    vocabulary = number_rows(frequencies.filter(F.col("df") >= min_doc_freq), ["term"])
    matched_df = join_skewed_lookup(
        _stored_term_counts(bags), vocabulary, ["term"], "df", "inner"
    )
    return matched_df.select(key, "term", (F.col("place") - 1).alias("term_index"), "n")


def tfidf(
    documents: DataFrame, key: str, text: str, stop_words: Sequence[str] = ()
) -> DataFrame:
    """Return (key, term, tf, df, weight), where weight is tf * (ln((1 + N) / (1 + df)) + 1), L2-normalized per document.

    Documents are repartitioned by key before being exploded, and their common terms are joined within each partition.
    Only the rare terms are shuffled as individual rows.
    """
    bags, frequencies, n_documents = _materialize_bags(documents, key, text)
    n_rows = bags.agg(F.sum(F.array_size("_counts"))).first()[0] or 0
    n_partitions = max(
        documents.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK
    )
    # Most terms occur in a single document and can be left out of the lookup table.
    shared_terms = materialize(frequencies.filter(F.col("df") > 1))
    # At most HOT_KEYS terms can each account for more than 1 / HOT_KEYS of all rows.
    is_common = F.col("df") > n_rows / HOT_KEYS
    common = prepare_lookup(shared_terms.filter(is_common))
    rare = shared_terms.filter(~is_common)

    def explode_terms(bags_df: DataFrame) -> DataFrame:
        return _stored_term_counts(bags_df).filter(
            F.col("term").isNotNull() & ~F.col("term").isin(*stop_words)
        )

    common_rows = explode_terms(bags.repartition(n_partitions, quoted(key))).join(
        common, "term"
    )
    rare_rows = join_skewed_lookup(
        explode_terms(bags).join(common, "term", "left_anti"),
        rare,
        ["term"],
        "df",
        "left",
    )
    # Both inputs are co-partitioned, so the union preserves their partitioning and the window needs no shuffle.
    rows = common_rows.unionByName(
        rare_rows.fillna(1, ["df"]).repartition(n_partitions, quoted(key))
    )
    weighted = rows.withColumn(
        "raw", F.col("n") * (F.log((n_documents + 1) / (F.col("df") + 1)) + 1)
    )
    # Each window partition holds only the distinct terms of one document.
    l2_norm = F.sqrt(
        F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(quoted(key)))
    )
    return weighted.select(
        quoted(key),
        "term",
        F.col("n").alias("tf"),
        "df",
        (F.col("raw") / l2_norm).alias("weight"),
    )
