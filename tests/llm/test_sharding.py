import json
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from strandfront.llm import queries
from strandfront.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_no_python_udfs,
    by_id,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_partition_invariant


def make_mixture_df(spark, num_rows):
    source_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 = 1 THEN NULL ELSE concat('small', id % 4) END"
    return spark.range(num_rows).selectExpr("id AS doc_id", f"{source_expr} AS source")


def assert_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    assert set(counts) <= set(range(num_shards))
    assert (
        max(counts[shard] for shard in range(num_shards))
        - min(counts[shard] for shard in range(num_shards))
        <= 1
    )
    for shard_rows in group_rows(rows, "shard").values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_shards_are_stratified_by_source_regardless_of_partitioning(spark):
    rows = collect_partition_invariant(
        spark, lambda: assign_shards(make_mixture_df(spark, 5003), 7)
    )
    assert sorted(row.doc_id for row in rows) == list(range(5003))
    assert_balanced_and_contiguous(rows, 7)
    source_totals = Counter(row.source for row in rows)
    shard_source_counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(shard_source_counts[shard, source] - total / 7) < 2.5
        for shard in range(7)
        for source, total in source_totals.items()
    )


def test_shard_assignments_match_brute_force(spark):
    def seeded_hash(data):
        return xxhash.xxh64_intdigest(
            data, xxhash.xxh64_intdigest(struct.pack("<i", 3), 42)
        )

    rows = assign_shards(make_mixture_df(spark, 1003), 7, seed=3).collect()
    sort_keys = []
    for (source,), source_rows in group_rows(rows, "source").items():
        stratum = json.dumps(
            {"source": source} if source else {}, separators=(",", ":")
        )
        offset = (seeded_hash(stratum.encode()) >> 11) / 2**53
        source_rows.sort(key=lambda row: seeded_hash(struct.pack("<q", row.doc_id)))
        sort_keys += [
            ((rank + offset) / len(source_rows), row.doc_id)
            for rank, row in enumerate(source_rows)
        ]
    expected_shards = [[] for _ in range(7)]
    for rank, (_, doc_id) in enumerate(sorted(sort_keys)):
        expected_shards[rank * 7 // len(sort_keys)].append(doc_id)
    assert all(expected_shards[row.shard][row.slot] == row.doc_id for row in rows)


def test_size_and_checksum_of_null_empty_and_very_long_texts(spark, tmp_path):
    long_text = "é" * 2_000_000
    documents_df = spark.createDataFrame(
        [(0, None, None), (1, "", "a"), (2, long_text, "a")],
        ["doc_id", "text", "source"],
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = [row[1:3] for row in by_id(queries.shard_assignment(spark, tmp_path))]
    assert actual == [(16, 0), (16, 0), (4_000_016, zlib.crc32(long_text.encode()))]


def test_different_seeds_give_different_assignments(spark):
    first_rows, second_rows = (
        by_id(assign_shards(make_mixture_df(spark, 500), 5, seed=seed))
        for seed in (1, 2)
    )
    assert (
        60
        < sum(left.shard == right.shard for left, right in zip(first_rows, second_rows))
        < 140
    )


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = assign_shards(
        spark.range(2000).selectExpr("id AS doc_id", "IF(id < 1000, id, -1) AS source"),
        4,
    ).collect()
    assert all(
        200 < count < 300
        for count in Counter(row.shard for row in rows if row.source >= 0).values()
    )


@pytest.mark.parametrize("count", [0, 1, 13])
def test_handles_small_input_with_null_ids_duplicates_and_conflicting_columns(
    spark, count
):
    input_df = make_mixture_df(spark, count).selectExpr(
        "nullif(doc_id % 2, 0) AS doc_id", "source"
    )
    rows = assign_shards(
        with_conflicting_columns(input_df, "Shard", "row", "rank", "block"), 8
    ).collect()
    assert len(rows) == count and all(row.rank == "rank" for row in rows)
    assert_balanced_and_contiguous(rows, 8)


def test_skewed_key_is_distributed_across_shards_regardless_of_partitioning(spark):
    def collect_assignments(num_partitions):
        skewed_df = spark.range(0, 1200, 1, num_partitions).selectExpr(
            "IF(id % 3 = 0, NULL, id) AS doc_id", "'web' AS source"
        )
        return sorted(
            assign_shards(skewed_df, 4).collect(), key=lambda row: (row.shard, row.slot)
        )

    rows = collect_assignments(5)
    assert rows == collect_assignments(2)
    assert_balanced_and_contiguous(rows, 4)
    assert all(
        70 < sum(row.doc_id is None for row in rows if row.shard == shard) < 130
        for shard in range(4)
    )


def test_written_shards_are_balanced_with_duplicate_keys(spark, tmp_path):
    write_shards(
        spark.range(200).selectExpr(
            "id", "nullif(id % 2, 0) AS doc_id", "'web' AS source"
        ),
        f"{tmp_path}/out",
        4,
    )
    rows = by_id(spark.read.parquet(f"{tmp_path}/out"), "id")
    assert [row.id for row in rows] == list(range(200))
    assert_balanced_and_contiguous(rows, 4)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    input_df = with_conflicting_columns(make_mixture_df(spark, 300), "text")
    write_shards(input_df, str(tmp_path / "out"), 4)
    for (shard,), shard_rows in group_rows(
        assign_shards(input_df, 4).orderBy("slot").collect(), "shard"
    ).items():
        files = sorted((tmp_path / f"out/shard={shard}").glob("part-*"))
        written_ids = [
            row["doc_id"] for file in files for row in pq.read_table(file).to_pylist()
        ]
        assert written_ids == [row.doc_id for row in shard_rows]


def test_shard_assignment_on_sample_documents(spark, sample_tables):
    report_df = queries.shard_assignment(spark, sample_tables)
    assert_no_python_udfs(report_df)
    rows = by_id(report_df)
    assert_balanced_and_contiguous(rows, 40)
    texts = [
        document["text"].encode()
        for document in read_sample_rows(sample_tables, "documents")
    ]
    assert [row[1:4] for row in rows] == [
        (len(text) + 16, zlib.crc32(text), "rows") for text in texts
    ]
