"""Readers for a JSON array or JSON Lines export of nested project records that is too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.sources.json_documents import parse_document
from statloom.sources.json_records import read_records

RECORD_SCHEMA = """struct<
    file_id: bigint, record_no: int, _id: struct<`$oid`: string>, id: string, project_name: string, countryname: string,
    totalamt: variant, project_abstract: struct<cdata: string>, mjtheme_namecode: array<struct<code: string>>
>"""


def _parse_records(spark: SparkSession, path: str, layout: str) -> DataFrame:
    # The explode is an optimisation barrier: it stops Catalyst from repeating the parse in filters or for each field.
    parsed_record = F.explode_outer(F.array(parse_document("record", RECORD_SCHEMA)))
    return read_records(spark, path, layout).withColumn("project", parsed_record)


def read_projects(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Return one typed row per JSON object record. Missing fields and non-integer amounts become null."""
    projects = (
        _parse_records(spark, path, layout)
        .filter("project is not null")
        .select("project.*")
    )
    return projects.selectExpr(
        "file_id",
        "record_no",
        "_id.`$oid` as object_id",
        "id as project_id",
        "project_name",
        "countryname",
        "if(schema_of_variant(totalamt) = 'BIGINT', try_cast(totalamt as bigint), null) as totalamt",
        "project_abstract.cdata as abstract",
        "mjtheme_namecode.code as theme_codes",
    )


def unreadable_records(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Return the raw text of records that are not valid JSON objects, for inspection."""
    return (
        _parse_records(spark, path, layout).filter("project is null").select("record")
    )
