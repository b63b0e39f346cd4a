import base64
import gzip
import hashlib
import re

import pytest

from statloom.llm import warc
from tests.llm.corpus import generate_text
from tests.support import rows

PAGES_SCHEMA = "page_id bigint, url string, html string, payload int"
# The test pages are synthetic; one mimics a record boundary and one attempts header injection through its URL.
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def test_round_trip_preserves_payloads_and_resolves_revisits(table, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    large_html = generate_text(0, 300_000)
    html_by_id = {
        5: at_threshold,
        2: at_threshold,
        None: at_threshold,
        3: below_threshold,
        4: below_threshold,
        6: None,
        7: "",
        8: EMBEDDED_WARC_HEADER,
        9: large_html,
    }
    pages = [
        (page_id, f"http://site.test/{page_id}", html, 0)
        for page_id, html in html_by_id.items()
    ]
    pages += [
        pages[1],
        (10, None, "a", 0),
        (11, "http://site.test/é\r\nWARC-Type: x", "b", 0),
    ]
    index = warc.write_archives(table(PAGES_SCHEMA, *pages), str(tmp_path))
    records = warc.read_records(index, str(tmp_path))
    actual = rows(records, "page_id", "record_type", "refers_to", "payload")
    assert [(page_id, payload) for page_id, *_, payload in actual] == [
        (page_id, (html or "").encode())
        for page_id, html in rows(table(PAGES_SCHEMA, *pages), "page_id", "html")
    ]
    revisits = [record[:3] for record in actual if record[1:3] != ("response", None)]
    assert revisits == [(None, "revisit", 2), (5, "revisit", 2)]
    urls = dict(rows(records, "page_id", "url"))
    assert (urls[10], urls[11]) == (
        "about:blank",
        "http://site.test/%C3%A9%0D%0AWARC-Type:%20x",
    )
    assert rows(
        warc.read_records(index.filter("page_id = 5"), str(tmp_path)), "payload"
    ) == [(at_threshold.encode(),)]


def test_reference_parser_reads_expected_responses_and_revisits(table, tmp_path):
    html_by_id = {
        n
        * 37
        % 300: generate_text(n % 40 if n % 3 else 0, 10 + n % 40 if n % 3 else 50)
        for n in range(300)
    }
    pages = table(
        PAGES_SCHEMA,
        *[(n, f"http://site.test/{n}", html, 0) for n, html in html_by_id.items()],
    ).repartition(3)
    index = warc.write_archives(pages, str(tmp_path))
    first_id_by_html = {}
    records_by_url = {}
    original_ids = {
        n: first_id_by_html.setdefault(html, n) if len(html) >= 100 else n
        for n, html in sorted(html_by_id.items())
    }
    for archive in tmp_path.glob("*.warc.gz"):
        remaining = gzip.decompress(archive.read_bytes()).decode()
        while remaining:
            header, _, remaining = remaining.partition("\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in header.split("\r\n")[1:])
            block = remaining[: int(fields["Content-Length"])]
            remaining = remaining[int(fields["Content-Length"]) + 4 :]
            records_by_url[fields.get("WARC-Target-URI")] = (
                fields["WARC-Type"],
                block.rpartition("\r\n\r\n")[2],
            )
    for n, original_id in original_ids.items():
        assert records_by_url[f"http://site.test/{n}"] == (
            ("response", html_by_id[n]) if original_id == n else ("revisit", "")
        )
    expected = [
        (n, None if original_id == n else original_id, html_by_id[n].encode())
        for n, original_id in original_ids.items()
    ]
    assert (
        rows(warc.read_records(index, str(tmp_path)), "page_id", "refers_to", "payload")
        == expected
    )


def test_index_locates_valid_warc_records_and_only_selected_records_are_read(
    table, tmp_path
):
    pages = [
        (n, f"http://site.test/{n}", generate_text(n % 3, 50), 0) for n in range(4)
    ]
    index = warc.write_archives(table(PAGES_SCHEMA, *pages).coalesce(1), str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.gz")
    content = archive.read_bytes()
    entries = sorted(index.collect())
    decompressed = gzip.decompress(content).decode()
    assert re.findall("WARC-Type: (\\w+)", decompressed) == [
        "warcinfo",
        "response",
        "response",
        "response",
        "revisit",
    ]
    assert (
        re.search("WARC-Refers-To: (\\S+)", decompressed)[1]
        == re.findall("WARC-Record-ID: (\\S+)", decompressed)[1]
    )
    for entry, (_, url, html, _) in zip(entries, pages):
        header, _, block = (
            gzip.decompress(content[entry.offset :][: entry.length])
            .decode()
            .partition("\r\n\r\n")
        )
        assert f"WARC-Target-URI: {url}\r\n" in header and header.endswith(
            f"Content-Length: {len(block) - 4}"
        )
        assert (entry.url, entry.payload_digest) == (
            url,
            hashlib.sha256(html.encode()).hexdigest(),
        )

    # Deliberately corrupt the second record.
    archive.write_bytes(
        content[: entries[1].offset]
        + bytes(entries[1].length)
        + content[entries[2].offset :]
    )
    assert rows(
        warc.read_records(index.filter("page_id != 1"), str(tmp_path)), "page_id"
    ) == [(0,), (2,), (3,)]


def make_crawler_record(record_type, url, payload, digest_of=None):
    """Build a synthetic crawler-style record: gzipped WARC 1.0 with a Base32-encoded SHA-1 digest."""
    digest = base64.b32encode(hashlib.sha1(digest_of or payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    fields = [
        f"warc-type:{record_type}",
        f"WARC-Target-URI: <{url}>",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    fields += [
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(["WARC/1.0", *fields, "", ""]).encode() + block + b"\r\n\r\n",
        mtime=0,
    )


def test_corrupt_records_are_flagged_in_index_and_skipped_on_read(spark, tmp_path):
    small_payload = b"<p>a page</p>"
    large_payload = generate_text(0, 50_000).encode()
    # The third and last gzip members are deliberately truncated, and the fifth has a mismatched digest.
    members = [
        make_crawler_record("response", "a", small_payload),
        make_crawler_record("revisit", "b", b"", digest_of=large_payload),
        make_crawler_record("response", "c", large_payload)[:999],
        make_crawler_record("revisit", "d", b"", digest_of=b"from an earlier crawl"),
        make_crawler_record("response", "e", small_payload, digest_of=b"another page"),
        make_crawler_record("response", "f", EMBEDDED_WARC_HEADER.encode()),
        make_crawler_record("response", "g", small_payload)[:-9],
    ]
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "1.warc.gz").write_bytes(b"".join(members))
    (crawl_dir / "2.warc.gz").write_bytes(
        make_crawler_record("response", "h", large_payload)
    )
    (crawl_dir / "3.warc.gz").touch()
    paths = str(crawl_dir), str(tmp_path / "index")
    index = warc.index_archives(spark, *paths)
    entries = rows(
        index.filter("file = '1.warc.gz'"), "offset", "length", "record_type"
    )
    assert [length for _, length, _ in entries] == [len(member) for member in members]
    assert [
        i for i, entry in enumerate(entries) if entry[2] == warc.DAMAGED_RECORD_TYPE
    ] == [2, 4, 6]
    payloads = dict(rows(warc.read_records(index, *paths), "url", "payload"))
    assert payloads == {
        "a": small_payload,
        "b": large_payload,
        "d": None,
        "f": EMBEDDED_WARC_HEADER.encode(),
        "h": large_payload,
    }


def test_reindexing_written_archives_reproduces_index(spark, table, tmp_path):
    pages = table(
        PAGES_SCHEMA,
        *[
            (n, f"http://site.test/{n}", generate_text(n % 7, 50 * (n % 7)), 0)
            for n in range(30)
        ],
    )
    written_index = warc.write_archives(pages, str(tmp_path))
    rebuilt_index = warc.index_archives(
        spark, str(tmp_path), str(tmp_path / "again")
    ).filter("record_type != 'warcinfo'")
    assert rows(rebuilt_index.drop("payload_bytes")) == rows(
        written_index.drop("payload_bytes")
    )
    assert rows(warc.index_archives(spark, str(tmp_path / "nothing"))) == []


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [
        ("b", 0, 5),
        ("a", 12, 8),
        ("a", 0, 10),
        ("a", 0, 10),
        ("a", 20, 15),
        ("a", 99, 1),
    ]
    assert warc.coalesce_ranges(ranges, max_gap=5, max_read=30) == [
        [("a", 0, 10), ("a", 12, 8)],
        [("a", 20, 15)],
        [("a", 99, 1)],
        [("b", 0, 5)],
    ]


def test_empty_input_writes_empty_index_and_existing_output_is_rejected(
    table, tmp_path
):
    assert (
        rows(
            warc.read_records(
                warc.write_archives(table(PAGES_SCHEMA), str(tmp_path)), str(tmp_path)
            )
        )
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(table(PAGES_SCHEMA), str(tmp_path))
