"""Transformations for project exports: (file_id, body) rows where each body is a JSON array of nested records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import all_present, nullify_placeholders
from statloom.operators.joins import prepare_lookup
from statloom.operators.ranking import most_frequent, top_k
from statloom.operators.reshape import unnest
from statloom.sources.json_documents import parse_document
from statloom.workspace import materialize

EXPORT_SCHEMA = """array<struct<
    id: string, countrycode: string, countryname: string,
    sector1: struct<Name: string>,
    mjtheme_namecode: array<struct<name: string, code: string>>
>>"""


def unreadable_exports(exports: DataFrame) -> DataFrame:
    """Return exports whose body is not a valid JSON array, for inspection."""
    return exports.filter(parse_document("body", EXPORT_SCHEMA).isNull()).select(
        "file_id", "body"
    )


def project_records(exports: DataFrame) -> DataFrame:
    """Explode each valid export into one row per record, with its array position."""
    records = unnest(
        exports,
        parse_document("body", EXPORT_SCHEMA),
        ["file_id"],
        "record_no",
        "record",
    )
    return records.filter(all_present("record")).select(
        "file_id", "record_no", "record.*"
    )


def _theme_entries(exports: DataFrame) -> DataFrame:
    """Explode each record into one row per theme, converting empty names to null."""
    return unnest(
        project_records(exports), "mjtheme_namecode", ["*"], "entry_no", "theme"
    ).select(
        "file_id",
        "record_no",
        "entry_no",
        F.col("id").alias("project_id"),
        "countrycode",
        F.col("sector1.Name").alias("sector_name"),
        F.col("theme.code").alias("theme_code"),
        nullify_placeholders("theme.name", "").alias("theme_name"),
    )


def _most_frequent_names(df: DataFrame, code_col: str, name_col: str) -> DataFrame:
    """Return each code's most frequent name, row count (`n`) and null name count (`unnamed`)."""
    name_counts = df.filter(all_present(code_col)).groupBy(code_col, name_col).count()
    return name_counts.groupBy(code_col).agg(
        most_frequent(name_col, "count").alias(name_col),
        F.sum("count").alias("n"),
        F.sum(F.when(F.col(name_col).isNull(), F.col("count")).otherwise(0)).alias(
            "unnamed"
        ),
    )


def fill_theme_names(exports: DataFrame) -> DataFrame:
    """Return each project's themes, imputing missing names with the most frequent name for the theme code."""
    entries = materialize(_theme_entries(exports))
    name_lookup = _most_frequent_names(entries, "theme_code", "theme_name").selectExpr(
        "theme_code", "theme_name as usual_name"
    )
    fill_exprs = {
        "theme_name": F.coalesce("theme_name", "usual_name"),
        "repaired": F.col("theme_name").isNull() & all_present("usual_name"),
    }
    return (
        entries.join(prepare_lookup(name_lookup), "theme_code", "left")
        .withColumns(fill_exprs)
        .select(*entries.columns, "repaired")
    )


def leading_themes(exports: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k theme codes by entry count, each with its most frequent name and number of imputed entries."""
    themes = _most_frequent_names(_theme_entries(exports), "theme_code", "theme_name")
    n_imputed = (
        F.when(all_present("theme_name"), F.col("unnamed"))
        .otherwise(0)
        .alias("repaired")
    )
    return top_k(themes, k, [F.desc("n"), "theme_code"]).select(
        "place", "theme_code", "theme_name", "n", n_imputed
    )


def top_countries(exports: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k country codes by record count, each with its most frequent name."""
    countries = _most_frequent_names(
        project_records(exports), "countrycode", "countryname"
    )
    return top_k(countries, k, [F.desc("n"), "countrycode"]).select(
        "place", "countrycode", "countryname", "n"
    )
