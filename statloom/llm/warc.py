"""Write, index and read web archives in WARC 1.1 format.

Each task writes one archive, with one gzip member per record, and emits each record's offset, length, URL and digest.
These rows form the index, which is stored as Parquet. To read records, filter the index; the selected byte ranges are
sorted, nearby ranges are coalesced into single reads, and the rest of each archive is skipped.

An archive is moved to its final, content-addressed name only when complete. Task retries are therefore idempotent, and
the index never references a partial file. Archives written by a crawler get the same index from a single streaming
pass over each file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from statloom.llm import buffers
from statloom.operators.joins import join_skewed_lookup
from statloom.sources.folders import Folder, resolve_task_filesystem
from statloom.workspace import materialize, get_shuffle_partitions, create_local_df

MIN_REVISIT_BYTES = 100
DAMAGED_RECORD_TYPE = "damaged"
# Reading through a gap of up to MAX_GAP bytes is cheaper than a second request; MAX_READ caps a coalesced read.
MAX_GAP, MAX_READ = 2**16, 2**23

ByteRange = tuple[str, int, int]
"""A (file name, offset, length) tuple."""

_COMMON_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}
_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
INDEX_SCHEMA = pa.schema(
    {
        **_COMMON_FIELDS,
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        **_LOCATION_FIELDS,
    }
)
RECORD_SCHEMA = pa.schema({**_COMMON_FIELDS, "payload": pa.binary()})

# The standard WARC profile for a revisit whose payload digest matches an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_START = b"\x1f\x8b\x08"
_GZIP_WINDOW = zlib.MAX_WBITS | 16
_SCAN_STEP, _ENTRIES_PER_BATCH = 2**14, 10_000


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]),
        compresslevel=1,
        mtime=0,
    )


def _build_page_record(page: dict, date: str) -> bytes:
    digest = page["payload_digest"]
    is_revisit = page["record_type"] == "revisit"
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or _PLACEHOLDER_URL, safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["refers_to"], digest, date)
        headers["WARC-Refers-To-Page-ID"] = page["refers_to"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    return _build_gzip_member(
        headers,
        http_headers.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"]),
    )


def _write_archive(
    uri: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in buffers.iter_chunk_slices(buffers.byte_lengths(batch["payload"]))
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    (fs, root), partition_id = (
        resolve_task_filesystem(uri),
        TaskContext.get().partitionId(),
    )
    fs.create_dir(root)
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(uri, partition_id),
        "WARC-Date": date,
    }
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    content_hash = hashlib.sha256()
    entries = []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        offset = archive.write(
            _build_gzip_member(
                {**warcinfo, "Content-Type": "application/warc-fields"},
                b"software: statloom\r\n",
            )
        )
        for chunk in chain([first_chunk], chunks):
            records = [_build_page_record(page, date) for page in chunk.to_pylist()]
            offsets = offset + buffers.sizes_to_offsets(
                [len(record) for record in records]
            )
            content_hash.update(data := b"".join(records))
            offset += archive.write(data)
            # Concatenating copies the columns, which would otherwise keep their batch's payloads in memory.
            entries.append(
                (pa.concat_batches([chunk.drop_columns("payload")]).columns, offsets)
            )
    name = f"part-{partition_id:06d}-{content_hash.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, f"{root}/{name}")
    for columns, offsets in entries:
        yield pa.record_batch(
            [
                *columns,
                pa.repeat(name, len(offsets) - 1),
                offsets[:-1],
                offsets[1:] - offsets[:-1],
            ],
            schema=INDEX_SCHEMA,
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) into a new folder, and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a response, and
    the others as revisits that reference it and omit the payload. The index has page_id, url, record_type, refers_to,
    payload_bytes, payload_digest (both of the full payload), file, offset and length.

    Null html becomes an empty payload. In the record, a null or empty URL becomes "about:blank", and characters that
    are invalid in a URI are percent-encoded. A page with a null id becomes a revisit of an identical page that has an
    id. Duplicate rows are all written, with the same record type. Other columns are ignored, and empty input produces
    an empty index. A large page is still a single record, which must fit in a task's memory.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"))
    df = df.withColumns(
        {"size": F.length("payload").cast("bigint"), "digest": F.sha2("payload", 256)}
    )
    # Small payloads use the page id as the join key, so the many empty ones match nothing and do not skew the join.
    is_large = F.col("size") >= min_revisit_bytes
    df = df.withColumn(
        "key",
        F.when(is_large, F.col("digest")).otherwise(F.col("page_id").cast("string")),
    )
    payload_groups = (
        df.where(is_large)
        .groupBy("key")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    )
    joined = join_skewed_lookup(
        df,
        materialize(payload_groups.where("n > 1 and first is not null")),
        ["key"],
        "n",
        "left",
    )
    is_revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(
        F.col("page_id")
    )
    records = joined.select(
        "page_id",
        "url",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(is_revisit, F.col("first")).alias("refers_to"),
        F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index = records.mapInArrow(
        partial(_write_archive, target.uri, date), from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(f"{target.path}/index")
    return read_index(pages.sparkSession, folder)


def read_index(
    spark: SparkSession, folder: str, index_path: str | None = None
) -> DataFrame:
    """Read the index of a folder of archives. Filter or join it to select the records to read."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        index_path or f"{folder}/index"
    )


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int = MAX_GAP, max_read: int = MAX_READ
) -> list[list[ByteRange]]:
    """Deduplicate and sort byte ranges, then group those that can be fetched in a single read."""
    reads = []
    for file, offset, length in sorted(set(ranges)):
        if reads:
            (_, start, _), (last_file, last_offset, last_length) = (
                reads[-1][0],
                reads[-1][-1],
            )
            is_near = (
                file == last_file and offset - last_offset - last_length <= max_gap
            )
            if is_near and offset + length - start <= max_read:
                reads[-1].append((file, offset, length))
                continue
        reads.append([(file, offset, length)])
    return reads


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers, keyed by lowercase name, and its payload (the block minus HTTP headers)."""
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    size = int(headers.get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or not 0 <= size <= len(rest)
        or rest[size:].strip()
    ):
        raise ValueError("A gzip member does not hold exactly one WARC record.")
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, rest[:size].partition(_BLANK_LINE)[2] if is_http else rest[:size]


def _extract_common_fields(headers: dict[str, str]) -> dict[str, object]:
    """Extract the fields shared by the index and record schemas."""
    page_id, refers_to = (
        headers.get(name) for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    return {
        "page_id": int(page_id) if page_id else None,
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "record_type": headers.get("warc-type", "unknown"),
        "refers_to": int(refers_to) if refers_to else None,
    }


def _verify_digest(headers: dict[str, str], payload: bytes | None) -> str | None:
    """Verify the payload against its declared digest and return that in hex, or its SHA-256 if none is declared."""
    algorithm, _, expected = headers.get("warc-payload-digest", "sha256:").partition(
        ":"
    )
    actual = hashlib.new(algorithm.lower().replace("-", ""), payload or b"").hexdigest()
    if not expected:
        return None if payload is None else actual
    expected = expected.rstrip("=").lower()
    if len(expected) != len(actual):
        expected = base64.b32decode(
            expected + "=" * (-len(expected) % 8), casefold=True
        ).hex()
    if payload is not None and expected != actual:
        raise ValueError(
            f"The payload of the record {headers.get('warc-record-id')} does not have its digest."
        )
    return expected


def _decompress_member(archive: io.BufferedReader, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at `offset` and return its content and end offset."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    parts = []
    while not decompressor.eof:
        if not (data := archive.read1(_SCAN_STEP)):
            raise ValueError("The archive ends inside a record.")
        parts.append(decompressor.decompress(data))
    return b"".join(parts), archive.tell() - len(decompressor.unused_data)


def _find_next_member(archive: io.BufferedReader, offset: int) -> int:
    """Return the position of the next gzip magic bytes after `offset`, or the end of the archive if there are none."""
    archive.seek(offset + 1)
    window = b""
    while data := archive.read1(_SCAN_STEP):
        window = window[1 - len(_GZIP_START) :] + data
        if (position := window.find(_GZIP_START)) >= 0:
            return archive.tell() - len(window) + position
    return archive.tell()


def _iter_index_entries(uri: str, file: str) -> Iterator[dict[str, object]]:
    """Yield index entries that together cover every byte of one archive."""
    fs, root = resolve_task_filesystem(uri)
    with io.BufferedReader(fs.open_input_file(f"{root}/{file}"), MAX_READ) as archive:
        offset, size = 0, archive.raw.size()
        while offset < size:
            try:
                record, end = _decompress_member(archive, offset)
                headers, payload = _parse_record(record)
                entry = _extract_common_fields(headers)
                if entry["record_type"] == "revisit":
                    entry["payload_digest"] = _verify_digest(headers, None)
                else:
                    entry |= {
                        "payload_bytes": len(payload),
                        "payload_digest": _verify_digest(headers, payload),
                    }
            except (zlib.error, ValueError):
                entry, end = {"record_type": DAMAGED_RECORD_TYPE}, _find_next_member(
                    archive, offset
                )
            yield entry | {"file": file, "offset": offset, "length": end - offset}
            offset = end


def _index_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for file in batch["file"].to_pylist()
        for entry in _iter_index_entries(uri, file)
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, INDEX_SCHEMA)


def index_archives(
    spark: SparkSession, folder: str, index_path: str | None = None
) -> DataFrame:
    """Index the *.warc.gz files that a crawler wrote into a folder, one gzip member per record, and return the index.

    The index is saved alongside the archives; pass `index_path` if that folder is read-only. All record types are
    indexed, with their declared digest in hex; revisits have null payload_bytes. Byte ranges that are truncated, are
    corrupt or fail digest verification are marked "damaged", and the scan resumes at the next record. A folder with no
    archives produces an empty index.
    """
    source = Folder(spark, folder)
    names = [(name,) for name in source.names() if name.endswith(".warc.gz")]
    files = create_local_df(spark, names, "file string").repartition(max(len(names), 1))
    index = files.mapInArrow(
        partial(_index_files, source.uri), from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(index_path or f"{source.path}/index")
    return read_index(spark, folder, index_path)


def _fetch_records(
    uri: str, ranges: Iterable[ByteRange]
) -> dict[ByteRange, tuple[dict[str, str], bytes]]:
    (fs, root), records = resolve_task_filesystem(uri), {}
    for file, reads in groupby(coalesce_ranges(ranges), lambda read: read[0][0]):
        with fs.open_input_file(f"{root}/{file}") as archive:
            for read in reads:
                start = read[0][1]
                data = archive.read_at(read[-1][1] + read[-1][2] - start, start)
                for _, offset, length in read:
                    member = data[offset - start : offset - start + length]
                    records[file, offset, length] = _parse_record(
                        zlib.decompress(member, _GZIP_WINDOW)
                    )
    return records


def _read_ranges(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in buffers.iter_chunk_slices(batch["size"].to_numpy(), MAX_READ)
    ):
        record_ranges, payload_ranges = (
            list(zip(*(field.to_pylist() for field in chunk[name].flatten())))
            for name in ("own", "full")
        )
        fetched = _fetch_records(
            uri,
            record_ranges
            + [byte_range for byte_range in payload_ranges if byte_range[0]],
        )
        records = []
        for record_range, payload_range in zip(record_ranges, payload_ranges):
            headers = fetched[record_range][0]
            payload = fetched[payload_range][1] if payload_range[0] else None
            _verify_digest(headers, payload)
            records.append(_extract_common_fields(headers) | {"payload": payload})
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_records(
    selected: DataFrame, folder: str, index_path: str | None = None
) -> DataFrame:
    """Read (page_id, url, record_type, refers_to, payload) from the archives for each selected index row.

    A revisit gets the payload of the response it references, even if that response was not selected, or null if it is
    missing from these archives. Every payload is verified against its record's digest. Duplicate index rows produce
    duplicate records, and "damaged" entries are skipped because they are not valid records.
    """
    spark = selected.sparkSession
    location = F.struct(*_LOCATION_FIELDS)
    entries = selected.select(
        "payload_digest",
        "record_type",
        F.col("payload_bytes").alias("size"),
        location.alias("own"),
    )
    revisits = entries.where("record_type = 'revisit'")
    revisit_counts = revisits.groupBy("payload_digest").agg(F.count("*").alias("n"))
    responses = (
        read_index(spark, folder, index_path)
        .where("record_type = 'response'")
        .join(revisit_counts, "payload_digest")
    )
    source_aggs = F.min(location).alias("full"), F.max("payload_bytes").alias("size")
    sources = materialize(responses.groupBy("payload_digest", "n").agg(*source_aggs))
    resolved = join_skewed_lookup(
        revisits.drop("size"), sources, ["payload_digest"], "n", "left"
    ).fillna({"size": 0})
    self_contained = entries.where(
        ~F.col("record_type").isin("revisit", DAMAGED_RECORD_TYPE)
    ).selectExpr("size", "own", "own as full")
    ranges = self_contained.unionByName(resolved.select("size", "own", "full"))
    partitioned = ranges.repartition(
        get_shuffle_partitions(spark),
        F.col("own.file"),
        F.expr(f"own.offset div {MAX_READ}"),
    )
    read_partition = partial(_read_ranges, Folder(spark, folder).uri)
    return partitioned.sortWithinPartitions("own.file", "own.offset").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
