"""Training corpus pipeline: language filtering, near-deduplication, PII replacement, source mixing and tokenisation.

    python corpus_pipeline.py DATA OUT

Each stage writes its output as Parquet for the next to read, so losing an executor recomputes at most part of a stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import bpe, language, mixing, near_duplicates, surrogates
from statloom.llm.inputs import read_corpus, get_surrogate_key
from statloom.session import build_session
from statloom.sources.outputs import Outputs
from statloom.workspace import new_scratch_path, repartition_small_scan


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mainly in a language learned from the corpus's own `lang` labels.

    Null texts and texts without letters are dropped. Documents with a null label are still scored on their text.
    Long texts are scored in full, duplicates score the same, extra columns are kept, and empty input returns no rows.
    """
    docs = repartition_small_scan(docs, "doc_id")
    return language.filter_by_language_score(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the lowest id.

    Null texts, texts without words and rows with a null id are always kept. Long texts are compared in full, extra
    columns are kept, and empty input returns no rows.
    """
    return near_duplicates.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`.

    All rows are kept, including duplicates, and null texts stay null. Long texts are scanned in full, extra columns are
    kept, and empty input returns no rows.
    """
    anonymized = surrogates.replace_personal_data(
        docs, get_surrogate_key(spark), report=None
    )
    return anonymized.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match source weights of 1, 2, 3, 1, ..., with the null source ordered last.

    Copies keep their doc_id and extra columns. Null texts have zero weight, long texts are never truncated, duplicate
    rows count separately, and empty input returns no rows.
    """
    return mixing.replicate_documents(
        mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and SHA-256 of the decoded text for each input row.

    Null texts count as empty and long ones are encoded in full. Extra columns are dropped; empty input returns no rows.
    """
    vocabulary = bpe.load_vocabulary()
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    n_tokens = F.size("token_ids").cast("bigint")
    digest = F.sha2("decoded", 256)
    return decoded.select(
        "doc_id",
        "token_ids",
        n_tokens.alias("n_tokens"),
        digest.alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each output under `output_dir` or a scratch path."""
    outputs = Outputs(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = outputs.publish(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for every stage's result")
    request = parser.parse_args()
    run(build_session(), request.input, request.output)
