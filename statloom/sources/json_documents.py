"""Readers and parsers for whole JSON documents, from files or from response bodies stored in a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from statloom.functions.columns import quoted
from statloom.sources.json_records import read_records

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_by_level(text: Column, data_type: DataType) -> Column:
    """Parse one nesting level at a time, reading children as strings so a type mismatch does not affect siblings."""
    if isinstance(data_type, ArrayType):
        elements = F.when(
            text.startswith("["),
            F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS),
        )
        return F.transform(
            elements, lambda element: _parse_by_level(element, data_type.elementType)
        )
    if not isinstance(data_type, StructType):
        return (
            F.try_parse_json(text)
            if isinstance(data_type, VariantType)
            else text.try_cast(data_type)
        )
    raw_fields = F.from_json(
        text,
        StructType([StructField(name, StringType()) for name in data_type.names]),
        _STRICT_JSON_OPTIONS,
    )
    fields = _evaluate_once(
        raw_fields,
        lambda row: F.struct(
            *[_parse_by_level(row[f.name], f.dataType).alias(f.name) for f in data_type]
        ),
    )
    return F.when(text.startswith("{"), fields)


def parse_document(text: Column | str, schema: str) -> Column:
    """Parse a JSON document with the given schema, returning null unless the entire text is valid JSON.

    A value that does not match its declared type becomes null without affecting the rest of the document. For
    duplicate keys, the last value is used.
    """
    # Spark's parsers stop after the first value. Wrapping the text in an envelope makes trailing content a syntax error.
    envelope = F.concat(F.lit('{"values":['), text, F.lit('],"whole":true}'))
    envelope_schema = StructType.fromDDL(f"values array<{schema}>, whole boolean")
    # Variant parsing takes a single pass, but does not support duplicate keys or very large documents.
    parsed = F.coalesce(
        F.try_parse_json(envelope).try_cast(envelope_schema),
        _parse_by_level(envelope, envelope_schema),
    )
    return _evaluate_once(
        parsed,
        lambda p: F.when(p["whole"] & (F.size(p["values"]) == 1), p["values"][0]),
    )


def read_json_records(
    spark: SparkSession, path: str, schema: str | StructType, layout: str = "array"
) -> DataFrame:
    """Read JSON files of any size in the "array" or "lines" layout. A malformed record fails the job."""
    parsed = F.from_json("record", schema, {"mode": "FAILFAST"})
    return (
        read_records(spark, path, layout)
        .select(parsed.alias("record"))
        .select("record.*")
    )


def read_json_columns(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read column-oriented JSON files, each one object of parallel arrays. `schema` describes the output rows."""
    row_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    file_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in row_schema]
    )
    array_cols = [
        F.coalesce(quoted(field.name), F.array().cast(field.dataType)).alias(field.name)
        for field in file_schema
    ]
    documents = spark.read.schema(file_schema).json(
        path, multiLine=True, mode="FAILFAST"
    )
    return documents.select(F.inline(F.arrays_zip(*array_cols)))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `.json` files as unparsed (file_id, body) rows, using the file path as the ID."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    body = F.try_validate_utf8(F.col("content").cast("string"))
    return files.select(
        F.col("path").alias("file_id"), F.ltrim(body, F.lit("\ufeff")).alias("body")
    )
