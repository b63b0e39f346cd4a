"""Inputs for corpus queries and jobs, read from the data directory and the Spark session config."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from statloom.sources.tables import read_table

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.statloom.surrogate.secret"
PUBLIC_TRIAL_KEY = "statloom-public-trial-key"


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table with all its stored columns: doc_id, text, lang, source and n_chars."""
    return read_table(spark, data_dir, "documents", as_stored=True)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for surrogates. If unset, warn and use a public key to keep trials reproducible."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{SURROGATE_KEY_CONF} is not set, so anyone can test guesses at the replaced data.",
            stacklevel=2,
        )
    return key or PUBLIC_TRIAL_KEY
