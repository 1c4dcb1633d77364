"""Test range-partitioned tables and the jobs that update them by rewriting only a few files."""

import random
from datetime import timedelta

import pyarrow as pa
import pytest

from strandfront.jobs.postings import StoredIndex
from strandfront.jobs.traffic import WindowStore
from strandfront.plans.limits import BLOCK_SPAN, RANGE_ROWS, settings
from strandfront.sinks.ranged_tables import RangePartitionedTable
from strandfront.sources.tables import SCHEMAS, stream_files
from strandfront.streaming.counts import KmerCounts
from tests import brute_force
from tests.awkward_tables import START_TIME
from tests.support import write_stream_files, collect_tuples, watched_files

ROW_SCHEMA = "name string, number long, value long"


@pytest.fixture(autouse=True)
def small_ranges(spark):
    with settings(
        spark,
        {RANGE_ROWS.key: 40, BLOCK_SPAN.key: 50, "spark.sql.shuffle.partitions": 2},
    ):
        yield


def test_merge_matches_dict_model_across_range_splits_and_deletes(spark, tmp_path):
    rng, expected_state, snapshots = random.Random(0), {}, []
    table = RangePartitionedTable(spark, tmp_path, ROW_SCHEMA, ["name", "number"])
    assert table.read().collect() == []
    names = ["", "a", "B", 'q"\\', "é", "￿", "😀"]
    for version, n_keys in enumerate([5, 200, 0, 60, 1]):
        keys = [(rng.choice(names), rng.randrange(-30, 30)) for _ in range(n_keys)]
        changes = {key: rng.choice([version, version, None]) for key in keys}
        changes |= {
            key: None
            for key in expected_state
            if version == 3 and key[0] in ("", "B", "a")
        }
        changes_df = spark.createDataFrame(
            [(*key, value) for key, value in changes.items()], ROW_SCHEMA
        )
        table.merge(version, changes_df, deleted="value IS NULL")
        table.merge(version, changes_df.selectExpr("name", "number", "-1 AS value"))
        expected_state = {
            key: value
            for key, value in (expected_state | changes).items()
            if value is not None
        }
        snapshots.append(sorted((*key, value) for key, value in expected_state.items()))
    reopened = RangePartitionedTable(spark, tmp_path, ROW_SCHEMA, ["name", "number"])
    assert [
        sorted(collect_tuples(reopened.read(before=version + 1)))
        for version in reopened.versions()
    ] == snapshots
    for name in names[3:]:
        pruned_df = reopened.read_near(spark.createDataFrame([(name,)], ["name"]))
        assert (
            {row for row in snapshots[-1] if row[0] == name}
            <= set(collect_tuples(pruned_df))
            < set(snapshots[-1])
        )


def test_range_bounds_are_constant_folded(spark, tmp_path):
    table = RangePartitionedTable(spark, tmp_path, "id long", ["id"])
    df = spark.range(100)
    table.merge(0, df)
    lookup_df = df.select(
        table._range_number(table._ranges(None), df, ["id"]).alias("number")
    )
    assert "from_json" not in lookup_df._jdf.queryExecution().optimizedPlan().toString()


def test_merge_looks_up_ranges_only_for_changed_rows(spark, tmp_path, monkeypatch):
    table = RangePartitionedTable(spark, tmp_path / "a b", "id long", ["id"])
    lookup_row_counts = []
    original_range_number = RangePartitionedTable._range_number

    def spy_range_number(self, ranges, df, key_cols):
        lookup_row_counts.append(df.count())
        return original_range_number(self, ranges, df, key_cols)

    table.merge(0, spark.range(0, 200, 2))
    monkeypatch.setattr(RangePartitionedTable, "_range_number", spy_range_number)
    table.merge(1, spark.range(1, 250, 50))
    assert sum(lookup_row_counts) == 5
    assert sorted(row.id for row in table.read().collect()) == sorted(
        [*range(0, 200, 2), *range(1, 250, 50)]
    )


def test_rejects_version_gaps_null_keys_and_lookups_without_leading_key(
    spark, tmp_path
):
    table = RangePartitionedTable(spark, tmp_path, ROW_SCHEMA, ["name", "number"])
    df = spark.createDataFrame([("a", None, 1)], ROW_SCHEMA)
    with pytest.raises(ValueError, match="next version"):
        table.merge(1, df)
    with pytest.raises(ValueError, match="null"):
        table.merge(0, df)
    with pytest.raises(ValueError, match="first columns"):
        table.read_near(df.drop("name"))
    assert table.versions() == []


def test_single_new_occurrence_rewrites_one_index_file(spark, tmp_path):
    index = StoredIndex(spark, tmp_path)
    index.merge_occurrence_lines(
        spark.range(400).selectExpr("concat('ACG:1:file', id, ':', id) AS line")
    )
    with watched_files(tmp_path) as file_io:
        index.merge_occurrence_lines(spark.sql("SELECT 'acg:1:file250:7' AS line"))
    assert (file_io.read["segments"], file_io.written["segments"]) == (1, 1)
    segments_df = index.segments.read()
    assert len(segments_df.inputFiles()) >= 15 and segments_df.count() == 400
    assert segments_df.filter("file_name = 'file250'").first().offsets == [7, 250]


def test_single_new_line_rewrites_few_kmer_count_files(spark, tmp_path):
    def ingest_batch(batch_index, lines):
        write_stream_files(
            pa.table(list(zip(*lines)), ["file_name", "byte_offset", "line"]),
            tmp_path / "in",
            1,
            batch_index,
        )
        job.follow(stream_files(spark, tmp_path / "in", "fasta_lines"))

    job = KmerCounts(spark, tmp_path / "job")
    ingest_batch(
        0,
        [
            (f"{file_id}.fa", offset, "AAAA")
            for file_id in range(200)
            for offset in (0, 20, 100)
        ],
    )
    with watched_files(tmp_path / "job") as file_io:
        ingest_batch(1, [("77.fa", 10, "C")])
    assert len(job.table.read().inputFiles()) >= 8
    assert all(
        1 <= file_io.written[table] <= file_io.read[table] <= 2
        for table in ("lines", "blocks", "counts")
    )
    actual = dict(
        collect_tuples(job.table.read().filter("file_name = '77.fa'").drop("file_name"))
    )
    assert actual == {"AAA": 8, "AAC": 1, "ACA": 1, "CAA": 1}


def test_single_late_reading_rewrites_few_window_files(spark, tmp_path):
    def create_lines_df(readings):
        event_times = (
            (tmc, START_TIME + timedelta(hours=hours)) for tmc, hours in readings
        )
        rows = [
            (0, START_TIME, None, f"{tmc}\t{event_time:%Y-%m-%d %H:%M:%S}.000\t10")
            for tmc, event_time in event_times
        ]
        return spark.createDataFrame(rows, SCHEMAS["traffic_lines"])

    store = WindowStore(spark, tmp_path)
    hours = list(range(2, 242, 6))
    store.load(
        create_lines_df(
            (f"road{road_id}", hour) for road_id in range(20) for hour in hours
        )
    )
    with watched_files(tmp_path) as file_io:
        store.load(create_lines_df([("road7", 225)]))
    # The reading falls on the last of ten days, so that day and the end of the previous day are scanned.
    assert all(
        len(table.read().inputFiles()) >= 8
        for table in (store.readings, store.restarts, store.windows)
    )
    assert all(
        1 <= file_io.written[table] <= file_io.read[table] <= 4
        for table in ("readings", "restarts", "windows")
    )
    readings = [
        (int((START_TIME + timedelta(hours=hour)).timestamp() * 1000), 10)
        for hour in [*hours, 225]
    ]
    actual = sorted(
        row[1:] for row in collect_tuples(store.windows.read().filter("tmc = 'road7'"))
    )
    assert actual == list(brute_force.anchored_windows(readings))
