"""Read and write CSV files with headers, and directories where each file name identifies a dataset."""

from __future__ import annotations

import codecs
import csv
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.functions.columns import quoted, replace_all
from statloom.sources.folders import Folder

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Unquoted empty fields are always null. A `nullValue` that never occurs preserves quoted empty strings.
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\u0000",
    "enforceSchema": False,
}

# Percent-encoding never produces a bare percent sign, so it can safely represent an empty name.
_EMPTY_NAME_PLACEHOLDER = "%"
_SPARK_CHARSETS = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1", "cp1252": "ISO-8859-1"}
_WINDOWS_ONLY_BYTES = bytes(
    code for code in range(0x80, 0xA0) if bytes([code]).decode("cp1252", "ignore")
)

# A record ends at the first line break outside quotes.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r\n?|\n|\z)"


def _resolve_codec(encoding: str) -> str:
    codec = codecs.lookup(encoding).name
    if codec not in _SPARK_CHARSETS:
        raise ValueError(f"Unsupported encoding: {encoding}")
    return codec


def _decode_windows_1252(latin_1_text: Column) -> Column:
    return F.translate(
        latin_1_text,
        _WINDOWS_ONLY_BYTES.decode("latin-1"),
        _WINDOWS_ONLY_BYTES.decode("cp1252"),
    )


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | StructType | None = None,
    encoding: str = "utf-8",
    **options: object,
) -> DataFrame:
    """Read CSV files with a header row, encoded in UTF-8, Latin-1 or Windows-1252.

    Headers are validated against the schema; without one, types are inferred in an extra pass. Multiline fields are
    supported, so each file is read by a single task. If there are none, pass `multiLine=False` to split large files.
    """
    codec = _resolve_codec(encoding)
    reader = spark.read.options(
        **{**READ_OPTIONS, "encoding": _SPARK_CHARSETS[codec], **options}
    )
    reader = (
        reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    )
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    if codec != "cp1252":
        return df
    # Spark has no Windows-1252 decoder, but that code page differs from Latin-1 in only 27 characters.
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: _decode_windows_1252(F.col(quoted(name))) for name in string_columns}
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header to a new directory. Strings and nulls round-trip through `read_csv`."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def file_set_name() -> Column:
    """Return each row's dataset name: its source file name up to the first dot, percent-decoded."""
    url_stem = F.substring_index(F.col("_metadata.file_name"), ".", 1)
    # Spark reports the name as part of a URL, which adds a second layer of percent-encoding.
    file_stem = F.url_decode(replace_all(url_stem, {"+": "%2B"}))
    dataset_name = F.coalesce(
        F.try_url_decode(replace_all(file_stem, {"+": "%2B"})), file_stem
    )
    return F.when(file_stem == _EMPTY_NAME_PLACEHOLDER, "").otherwise(dataset_name)


def _with_file_stems(df: DataFrame, name_column: str) -> DataFrame:
    encoded = replace_all(
        F.url_encode(name_column), {"+": "%20", ".": "%2E", "*": "%2A"}
    )
    stem = (
        F.when(
            F.col(name_column).isNull(),
            F.raise_error(f"A null {name_column} cannot name a file."),
        )
        .when(F.col(name_column) == "", _EMPTY_NAME_PLACEHOLDER)
        .otherwise(F.regexp_replace(encoded, "^_", "%5F"))
    )
    return df.withColumn(name_column, stem)


def _write_by_stem(
    df: DataFrame, folder: str, name_column: str, **options: object
) -> None:
    staging_dir = f"_parts-{uuid.uuid4().hex[:12]}"
    df.write.options(**WRITE_OPTIONS | options).partitionBy(name_column).csv(
        f"{folder}/{staging_dir}"
    )
    target = Folder(df.sparkSession, folder)
    for partition in target.names(staging_dir):
        stem = unquote(partition.split("=", 1)[1])
        for index, part_file in enumerate(target.names(f"{staging_dir}/{partition}")):
            target.rename(
                f"{staging_dir}/{partition}/{part_file}", f"{stem}.{index:05d}.csv"
            )


def write_named_files(df: DataFrame, folder: str, name_column: str) -> None:
    """Write CSV files partitioned by `name_column` and named `<value>.<number>.csv`.

    Large partitions are split across multiple files and tasks. The partition column is not written.
    """
    _write_by_stem(
        _with_file_stems(df, name_column).hint("rebalance", name_column),
        folder,
        name_column,
    )


def write_sheets(
    df: DataFrame, folder: str, name_column: str, order_by: Sequence[str]
) -> None:
    """Write one headerless CSV per sheet, named after it. Rows are sorted by `order_by`, which is then dropped."""
    sorted_df = (
        _with_file_stems(df, name_column)
        .repartition(name_column)
        .sortWithinPartitions(name_column, *order_by)
    )
    _write_by_stem(
        sorted_df.drop(*order_by),
        folder,
        name_column,
        header=False,
        maxRecordsPerFile=0,
    )


def read_named_files(
    spark: SparkSession,
    folder: str,
    name_column: str,
    column_type: Callable[[str], str],
    encoding: str = "utf-8",
) -> DataFrame | None:
    """Union all CSV files in a directory, adding the dataset name as `name_column`. Return None if there are no files.

    Files in a dataset share a header, but headers may differ between datasets. Columns are matched by name, and
    `column_type` maps each name to its data type. Datasets with the same header are read in one scan.
    """
    source = Folder(spark, folder)
    files_by_dataset = defaultdict(list)
    for name in source.names():
        if name.lower().endswith(".csv"):
            files_by_dataset[name.split(".")[0]].append(name)
    files_by_header = defaultdict(list)
    for file_names in files_by_dataset.values():
        header = (
            source.first_line(file_names[0])
            .removeprefix(codecs.BOM_UTF8)
            .decode(encoding)
        )
        if header:
            files_by_header[header] += [f"{source.path}/{name}" for name in file_names]
    dfs = []
    for header, paths in files_by_header.items():
        schema = ", ".join(
            f"{quoted(name)} {column_type(name)}" for name in next(csv.reader([header]))
        )
        dfs.append(
            read_csv(spark, paths, schema, encoding).withColumn(
                name_column, file_set_name()
            )
        )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        if dfs
        else None
    )


def read_sheets(
    spark: SparkSession, folder: str, columns: Sequence[str], encoding: str = "utf-8"
) -> DataFrame:
    """Read a workbook exported as one CSV per sheet into string columns, plus `sheet` and `line_no`.

    No row is treated as a header, so callers can drop preambles by line number. Spark's CSV reader skips empty lines,
    which would shift those numbers, so each file is split into records with a regex instead.
    """
    codec = _resolve_codec(encoding)
    text = F.decode("content", _SPARK_CHARSETS[codec])
    text = (
        _decode_windows_1252(text)
        if codec == "cp1252"
        else F.ltrim(text, F.lit("\ufeff"))
    )
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    )
    records_df = files_df.select(
        file_set_name().alias("sheet"),
        F.posexplode(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN))),
    )
    cells = F.from_csv(
        "col", ", ".join(f"{quoted(name)} string" for name in columns), {"escape": '"'}
    )
    return records_df.withColumn("cells", cells).selectExpr(
        "sheet", "pos + 1 as line_no", "cells.*"
    )
