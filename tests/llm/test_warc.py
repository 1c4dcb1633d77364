import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from strandfront.llm import queries
from strandfront.llm.capture_index import url_key
from strandfront.llm.gzip_members import MemberReader, MemberWriter
from strandfront.llm.warc import WebArchive
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    read_sample_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
COMMON = "<p>é</p>\r\n\r\n" * 200
AT_LIMIT = "é" * 500
BELOW_LIMIT = "x" * 999
PAGE_ROWS = [
    *(
        (page_id, f"https://host{page_id % 7}.example.org/{page_id}", f"page {page_id}")
        for page_id in range(100)
    ),
    *((page_id, "http://hot.example.com/", COMMON) for page_id in range(100, 160)),
    *((200 + i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (300 + i, f"http://example.org:81/{i}", html)
        for i, html in enumerate([AT_LIMIT, BELOW_LIMIT] * 2)
    ),
    (400, "http://example.organic/" + "long" * 1000, "WARC/1.1\r\n" * 300_000),
]


def expected_records(rows):
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1000
    }
    for page_id, payload in sorted(payloads.items()):
        response_id = max_id_by_payload.get(payload, page_id)
        yield (
            (page_id, payload, "response", None)
            if response_id == page_id
            else (page_id, payload, "revisit", response_id)
        )


@pytest.fixture(scope="module")
def pages(spark):
    return with_conflicting_columns(
        spark.createDataFrame(PAGE_ROWS, PAGES_SCHEMA).repartition(3),
        "digest",
        "file",
        "low",
        "key",
    )


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    return WebArchive.write(
        pages,
        str(tmp_path_factory.mktemp("web") / "an archive"),
        file_bytes=5000,
        block_lines=4,
    )


def test_all_pages_round_trip_through_index(pages, archive):
    rows = by_id(archive.read(archive.captures_of(pages)), "page_id")
    assert [
        (row.page_id, row.payload, row.record_type, row.refers_to) for row in rows
    ] == list(expected_records(PAGE_ROWS))
    assert [row.url for row in rows] == [row[1] for row in PAGE_ROWS]
    record_ids = {row.page_id: row.headers["WARC-Record-ID"] for row in rows}
    assert len(set(record_ids.values())) == len(PAGE_ROWS)
    assert all(
        row.headers.get("WARC-Refers-To") == record_ids.get(row.refers_to)
        for row in rows
    )


def test_files_are_valid_warc_with_deduplicated_payloads(archive):
    blocks = []
    for file in Path(archive.folder, "warc").iterdir():
        with gzip.open(file) as stream:
            while version := stream.readline():
                headers = dict(
                    line.rstrip(b"\r\n").split(b": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                blocks.append(stream.read(int(headers[b"Content-Length"])))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    assert len(blocks) == len(PAGE_ROWS)
    assert sum(block.endswith(COMMON.encode()) for block in blocks) == 1


def test_url_and_domain_lookups_return_only_matching_captures(spark, archive):
    urls = [
        "HTTP://www.Host3.example.org:80/10/#top",
        "hot.example.com",
        "http://absent.example/",
        "hot.example.com/",
    ]
    url_captures_df = archive.captures_of(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    assert sorted(row.page_id for row in url_captures_df.collect()) == [
        10,
        *range(100, 160),
    ]
    domain_captures_df = archive.captures_below("example.org")
    assert sorted(row.page_id for row in domain_captures_df.collect()) == [
        *range(100),
        300,
        301,
        302,
        303,
    ]


def test_url_key_reverses_host_and_sorts_query_parameters(spark):
    expected_keys = {
        "https://me@www.Blog.example.com:443/A/b/?z=1&a=2#top": "com,example,blog)/a/b?a=2&z=1",
        "http://example.com:8080": "com,example:8080)/",
        "http://example.com./a b": "com,example)/a%20b",
        None: ")/",
    }
    assert spark.range(1).select(
        *(url_key(lit(url).cast("string")) for url in expected_keys)
    ).first() == tuple(expected_keys.values())


def test_handles_duplicate_rows_and_null_ids(spark, tmp_path, tiny_limits):
    rows = [
        (2, "a", COMMON),
        (2, "a", COMMON),
        (1, "a", COMMON),
        (1, "a", COMMON),
        (None, None, COMMON),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    archive = WebArchive.write(pages, str(tmp_path / "archive"))
    records = archive.read(archive.captures_of(pages)).collect()
    actual = [(row.page_id, row.refers_to, row.payload.decode()) for row in records]
    assert sorted(actual, key=repr) == [(1, 2, COMMON)] * 2 + [
        (2, None, COMMON)
    ] * 2 + [(None, 2, COMMON)]
    record_types = {row.headers["WARC-Record-ID"]: row.record_type for row in records}
    assert len(record_types) == len(rows)
    assert {
        record_types[row.headers["WARC-Refers-To"]] for row in records if row.refers_to
    } == {"response"}


def test_empty_archive_has_no_captures_and_is_not_overwritten(pages, tmp_path):
    archive = WebArchive.write(pages.limit(0), str(tmp_path / "archive"))
    assert archive.read(archive.captures_of(pages)).count() == 0
    with pytest.raises(FileExistsError):
        WebArchive.write(pages, archive.folder)


def test_member_write_is_idempotent_and_truncated_read_raises(tmp_path):
    for _ in range(2):
        writer = MemberWriter(tmp_path.as_uri(), ".gz")
        byte_ranges = [writer.add(b"first"), writer.add(b"second")]
        file_name = writer.finish()
    assert [file.name for file in tmp_path.iterdir()] == [file_name]
    reader = MemberReader(tmp_path.as_uri())
    assert reader.read(file_name, *byte_ranges[1]) == b"second"
    with pytest.raises(zlib.error):
        reader.read(file_name, byte_ranges[1][0], byte_ranges[1][1] - 1)


def test_archive_round_trip_on_sample_pages(spark, sample_tables):
    rows = [tuple(row.values()) for row in read_sample_rows(sample_tables, "pages")]
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *rest)
        for page_id, payload, *rest in expected_records(rows)
    ]
    assert (
        by_id(queries.archive_round_trip(spark, sample_tables), "page_id") == expected
    )
