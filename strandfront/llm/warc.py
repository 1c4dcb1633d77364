"""WARC 1.1 archives of web pages, with a capture index for random access.

An archive is a directory: ``warc`` holds the records, each compressed as a separate gzip member, and ``index`` maps
URLs to the locations of their captures. Records are formatted and parsed by SQL functions; Python only handles
compression, writes and range reads, through ``pyarrow.fs``.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    from_json,
    inline,
    length,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    nullifzero,
    regexp_replace,
    sha1,
    split,
    str_to_map,
    struct,
    substring_index,
    to_json,
    when,
)

from strandfront.arguments import require_positive
from strandfront.llm.capture_index import search_index, url_key, write_index
from strandfront.llm.columns import text_or_empty, with_struct_fields
from strandfront.llm.gzip_members import MemberReader, MemberWriter
from strandfront.llm.streams import map_rows
from strandfront.plans.groups import join_group_summary
from strandfront.plans.lineage import checkpoint, store
from strandfront.plans.ordering import numbered
from strandfront.plans.tasks import get_parallelism
from strandfront.storage import publishing, qualify_path

_METADATA_SCHEMA = "page_id long, url string, record_type string, digest string"
_LOCATION_SCHEMA = "file string, offset long, length long"
_CAPTURE_SCHEMA = (
    f"{_METADATA_SCHEMA}, {_LOCATION_SCHEMA}, original struct<{_LOCATION_SCHEMA}>"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END, _HEAD_END = "\r\n", b"\r\n\r\n"
# Cap the records per file, because a task buffers their metadata until the file name is known.
_RECORDS_PER_FILE = 100_000


@dataclass(frozen=True)
class WebArchive:
    """An indexed WARC archive stored in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: str = "1970-01-01T00:00:00Z",
        revisit_bytes: int = 1000,
        file_bytes: int = 1 << 30,
        block_lines: int = 3000,
    ) -> "WebArchive":
        """Write and index one record per row of ``page_id``, ``url`` and ``html``; other columns are ignored.

        The payload is the untruncated HTML in UTF-8, with null treated as empty. Identical payloads of at least
        ``revisit_bytes`` are deduplicated: the largest id gets the response record, and the others get revisit records
        without a payload. Null ids sort first, duplicate rows get distinct record ids, and a null URL is recorded
        as ``about:blank``. Empty input produces an empty archive. Fails if ``folder`` already exists.
        """
        require_positive(file_bytes=file_bytes, block_lines=block_lines)
        with publishing(pages.sparkSession, folder) as staging_dir:
            records = _build_records(pages, captured_at, revisit_bytes)
            captures = _with_original_locations(
                store(_write_records(records, f"{staging_dir}/warc", file_bytes))
            )
            entries = captures.select(
                url_key(col("url")).alias("key"), to_json(struct("*")).alias("entry")
            )
            write_index(store(entries), f"{staging_dir}/index", block_lines)
        return cls(pages.sparkSession, folder)

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Look up captures and their record locations by the ``url_key`` of each ``url``. Each capture appears once."""
        keys = store(urls.select(url_key(col("url")).alias("low")).distinct())
        return self._captures(keys.withColumn("high", col("low")))

    def captures_below(self, domain: str) -> DataFrame:
        """Return the captures of a domain and all its subdomains."""
        host = substring_index(url_key(lit(domain)), ")", 1)
        prefixes = self.spark.range(1).select(
            explode(array(*(concat(host, lit(sep)) for sep in "),:")))
        )
        return self._captures(
            prefixes.toDF("low").withColumn("high", concat("low", lit("\U0010ffff")))
        )

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch the records of ``captures`` using range reads.

        The result has ``page_id``, ``url``, ``record_type``, the WARC ``headers`` and the full ``payload``. A revisit's
        payload is read from the original response record, whose page id is returned as ``refers_to``.
        """
        root = qualify_path(self.spark, f"{self.folder}/warc")

        def fetch_records(rows: Iterable[tuple]) -> Iterator[tuple]:
            with closing(MemberReader(root)) as reader:
                for *location, original, url in rows:
                    header, payload = _split_record(reader.read(*location))
                    yield url, header, *(
                        _split_record(reader.read(*original.values()))
                        if original
                        else (None, payload)
                    )

        locations = store(
            captures.select("file", "offset", "length", "original", "url")
        )
        sorted_locations = locations.repartitionByRange(
            get_parallelism(locations), "file", "offset"
        ).sortWithinPartitions("file", "offset")
        records = map_rows(
            sorted_locations,
            fetch_records,
            "url string, head string, original_head string, payload binary",
        )
        headers = _parse_header_fields("head")
        original_headers = _parse_header_fields("original_head")
        return records.select(
            headers["WARC-Page-ID"].cast("long").alias("page_id"),
            "url",
            headers["WARC-Type"].alias("record_type"),
            original_headers["WARC-Page-ID"].cast("long").alias("refers_to"),
            headers.alias("headers"),
            "payload",
        )

    def _captures(self, key_ranges: DataFrame) -> DataFrame:
        entries = search_index(key_ranges, f"{self.folder}/index")
        return entries.select(
            "key",
            inline(array(from_json("entry", _CAPTURE_SCHEMA, {"mode": "FAILFAST"}))),
        )


def _build_records(pages: DataFrame, captured_at: str, revisit_bytes: int) -> DataFrame:
    """Build the metadata and serialized WARC record for each page."""
    payloads = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    payloads = with_struct_fields(
        payloads, struct(sha1("payload")), ["digest"]
    ).withColumn("record_id", _record_id())
    duplicate_hashes = checkpoint(
        pages.groupBy(_page_hash()).count().filter("count > 1").drop("count")
    )
    by_digest = payloads.filter(length("payload") >= revisit_bytes).groupBy("digest")
    responses = by_digest.agg(
        F.max(struct("page_id", "record_id")).alias("response"),
        count("*").alias("count"),
    )
    joined = join_group_summary(
        _disambiguate_record_ids(payloads, duplicate_hashes),
        responses.filter("count > 1").drop("count"),
        ["digest"],
        "left",
    )

    is_revisit = expr("response IS NOT NULL AND NOT response.page_id <=> page_id")
    record_type = when(is_revisit, "revisit").otherwise("response")
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": record_type,
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": captured_at,
            "WARC-Target-URI": coalesce(
                regexp_replace("url", r"[\x00-\x20]", "%20"), lit("about:blank")
            ),
            "WARC-Page-ID": col("page_id"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("response.record_id")),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": length(http_header) + length(body),
        },
    )
    record = concat(warc_header, http_header, body, lit(_HEAD_END))
    return joined.select(
        "page_id",
        "url",
        record_type.alias("record_type"),
        "digest",
        record.alias("record"),
    )


def _disambiguate_record_ids(
    payloads: DataFrame, duplicate_hashes: DataFrame
) -> DataFrame:
    """Assign a new ``record_id`` to each duplicate row after the first. Only pages in ``duplicate_hashes`` are shuffled."""
    if duplicate_hashes.isEmpty():
        return payloads
    hashed = payloads.select("*", _page_hash())
    unique, duplicates = (
        join_group_summary(hashed, duplicate_hashes, ["page_hash"], how)
        for how in ("left_anti", "left_semi")
    )
    duplicates = numbered(
        store(duplicates.withColumn("row", monotonically_increasing_id())),
        ["record_id"],
        ["row"],
        "copy",
    )
    duplicates = duplicates.withColumn("record_id", _record_id(nullifzero("copy")))
    return unique.select(*payloads.columns).union(duplicates.select(*payloads.columns))


def _page_hash() -> Column:
    return expr("xxhash64(bigint(page_id), make_valid_utf8(string(url))) AS page_hash")


def _record_id(*extra_columns: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same bytes."""
    name_hash = md5(to_json(struct("page_id", "digest", "url", *extra_columns)))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header to bytes, including the terminating blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat(
        concat_ws(_LINE_END, lit(first_line), *lines).cast("binary"), lit(_HEAD_END)
    )


def _parse_header_fields(header_column: str) -> Column:
    """Parse a header's fields into a map, skipping its first line."""
    return str_to_map(split(header_column, _LINE_END, 2)[1], lit(_LINE_END), lit(": "))


def _split_record(record: bytes) -> tuple[str, bytes]:
    warc_header, _, rest = record.split(_HEAD_END, 2)
    return warc_header.decode(), rest.removesuffix(_HEAD_END)


def _write_records(records: DataFrame, folder: str, file_bytes: int) -> DataFrame:
    """Write each partition's records without a shuffle, and return their metadata and locations."""

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            writer, written = MemberWriter(folder, ".warc.gz"), []
            for *metadata, record in chain([first_row], rows):
                written.append((metadata, writer.add(record)))
                if writer.size >= file_bytes or len(written) == _RECORDS_PER_FILE:
                    break
            file_name = writer.finish()
            yield from (
                (*metadata, file_name, *byte_range) for metadata, byte_range in written
            )

    return map_rows(records, write_partition, f"{_METADATA_SCHEMA}, {_LOCATION_SCHEMA}")


def _with_original_locations(captures: DataFrame) -> DataFrame:
    """Add ``original`` to each revisit: the location of the response record that holds its payload."""
    is_revisit = col("record_type") == "revisit"
    response_location = when(~is_revisit, struct("file", "offset", "length"))
    originals = captures.groupBy("digest").agg(
        F.min(response_location).alias("original"),
        bool_or(is_revisit).alias("revisited"),
    )
    joined = join_group_summary(
        captures, originals.filter("revisited").drop("revisited"), ["digest"], "left"
    )
    return joined.withColumn("original", when(is_revisit, col("original")))
