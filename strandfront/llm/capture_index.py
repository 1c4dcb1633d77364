"""A two-level index of web captures: sorted lines in compressed blocks, plus a sparse block directory.

Each line is a URL key, a space and a JSON object, as in CDXJ files. Each task writes one key range as a
block file and a directory file. A lookup binary-searches the directory, reads only the blocks that may
contain its keys, and binary-searches those blocks.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    left,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sha1,
    sort_array,
    split,
    trim,
    when,
)

from strandfront.llm.columns import let
from strandfront.llm.gzip_members import MemberReader, MemberWriter
from strandfront.llm.streams import map_rows
from strandfront.plans.lineage import store
from strandfront.plans.tasks import get_parallelism
from strandfront.storage import qualify_path

_PARTS_SCHEMA = "first_key string, last_key string, blocks string, directory string, directory_bytes long"
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[0-9]*\.)?([^/?#:]*)(:[0-9]*)?([^?#]*)\??([^#]*)"
_MAX_KEY_LENGTH = 500

_first, _second = itemgetter(0), itemgetter(1)


def url_key(url: Column) -> Column:
    """Convert a URL to a SURT-style key like ``com,example,blog)/path?a=1&b=2``, so a domain's pages sort together.

    Case, scheme, user info, ``www``, default port, fragment, trailing slash and query parameter order are
    ignored. Null is treated as an empty URL. Keys over 500 characters are truncated and suffixed with a hash.
    """

    def build_key(normalized_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(normalized_url, _URL_PATTERN, group) for group in range(1, 5)
        )
        return concat(
            array_join(reverse(split(rtrim(host, lit(".")), r"\.")), ","),
            regexp_replace(port, "^:(80|443|)$", ""),
            lit(")/"),
            trim(path, lit("/")),
            rtrim(
                concat(lit("?"), array_join(sort_array(split(query, "&")), "&")),
                lit("?"),
            ),
        )

    def truncate_key(full_key: Column) -> Column:
        truncated_key = concat(
            left(full_key, lit(_MAX_KEY_LENGTH - 40)), sha1(full_key)
        )
        return when(F.length(full_key) > _MAX_KEY_LENGTH, truncated_key).otherwise(
            full_key
        )

    lowercase_url = lower(trim(make_valid_utf8(coalesce(url, lit("")))))
    return let(
        let(regexp_replace(lowercase_url, r"[\x00-\x20]", "%20"), build_key),
        truncate_key,
    )


def write_index(entries_df: DataFrame, index_dir: str, lines_per_block: int) -> None:
    """Write an index of ``key`` and ``entry`` (a JSON string) rows. A hot key's entries are spread across tasks."""
    root = qualify_path(entries_df.sparkSession, index_dir)

    def write_partition(lines: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        block_writer, directory = None, []
        while block := list(islice(lines, lines_per_block)):
            block_writer = block_writer or MemberWriter(root, ".cdxj.gz")
            location = block_writer.add(
                "".join(f"{key} {entry}\n" for key, entry in block).encode()
            )
            directory.append((block[0][0], block[-1][0], *location))
        if block_writer:
            directory_writer = MemberWriter(root, ".directory.json.gz")
            _, length = directory_writer.add(json.dumps(directory).encode())
            yield directory[0][0], directory[-1][
                1
            ], block_writer.finish(), directory_writer.finish(), length

    lines_df = entries_df.select("key", "entry").repartitionByRange(
        get_parallelism(entries_df), "key", "entry"
    )
    map_rows(
        lines_df.sortWithinPartitions("key", "entry"), write_partition, _PARTS_SCHEMA
    ).write.parquet(f"{root}/parts")


def search_index(ranges_df: DataFrame, index_dir: str) -> DataFrame:
    """Return ``key`` and ``entry`` for the lines in each inclusive ``low`` to ``high`` range of ``ranges_df``."""
    spark = ranges_df.sparkSession
    root = qualify_path(spark, index_dir)
    # Safe to collect: there is one part per task that wrote the index, and key length is bounded.
    part_rows = spark.read.schema(_PARTS_SCHEMA).parquet(f"{root}/parts").collect()
    broadcast_parts = spark.sparkContext.broadcast(sorted(map(tuple, part_rows)))

    def find_blocks(key_ranges: Iterable[tuple]) -> Iterator[tuple]:
        with closing(MemberReader(root)) as reader:
            read_directory = lru_cache(1)(
                lambda file_name, length: json.loads(reader.read(file_name, 0, length))
            )
            for low, high in key_ranges:
                for (
                    _,
                    _,
                    block_file,
                    directory_file,
                    length,
                ) in _find_overlapping_entries(broadcast_parts.value, low, high):
                    for _, _, *location in _find_overlapping_entries(
                        read_directory(directory_file, length), low, high
                    ):
                        yield block_file, *location, low, high

    def find_lines(block_lookups: Iterable[tuple]) -> Iterator[tuple]:
        with closing(MemberReader(root)) as reader:
            read_block = lru_cache(1)(
                lambda *location: _split_lines(reader.read(*location))
            )
            for *location, low, high in block_lookups:
                lines = read_block(*location)
                yield from lines[
                    bisect_left(lines, low, key=_first) : bisect_right(
                        lines, high, key=_first
                    )
                ]

    # Sorting by key makes lookups in the same directory or block consecutive, so a task reads each one once.
    sorted_df = (
        ranges_df.select("low", "high")
        .repartitionByRange(get_parallelism(ranges_df), "low")
        .sortWithinPartitions("low")
    )
    blocks_df = store(
        map_rows(
            sorted_df,
            find_blocks,
            "file string, offset long, length long, low string, high string",
        )
    )
    # Repartition to avoid skew: one range may span many blocks, and many ranges may fall in one block.
    repartitioned_df = blocks_df.repartitionByRange(
        get_parallelism(ranges_df), "file", "offset", "low"
    )
    return map_rows(
        repartitioned_df.sortWithinPartitions("file", "offset"),
        find_lines,
        "key string, entry string",
    )


def _find_overlapping_entries(
    directory: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return the entries that overlap a key range. Each entry starts with its first and last key."""
    return directory[
        bisect_left(directory, low, key=_second) : bisect_right(
            directory, high, key=_first
        )
    ]


def _split_lines(block: bytes) -> list[list[str]]:
    return [line.split(" ", 1) for line in block.decode().split("\n")[:-1]]
