"""Test streaming jobs and daily loads across multiple batches, including mid-batch failures."""

import random
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strandfront.jobs.archives import DailyArchive
from strandfront.jobs.traffic import WindowStore
from strandfront.plans.limits import settings
from strandfront.queries import traffic_sql
from strandfront.sources.tables import SCHEMAS, read_table, stream_files
from strandfront.streaming.windows import LiveWindows
from tests.awkward_tables import START_TIME
from tests.support import assert_same_rows, write_stream_files, run_sql, collect_tuples


def create_shuffled_stream(spark, tables_dir, table_name, input_dir, n_files=3):
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    write_stream_files(
        table.take(random.Random(1).sample(range(len(table)), len(table))),
        input_dir,
        n_files,
    )
    return stream_files(spark, input_dir, table_name, files_per_batch=1)


def test_streaming_windows_are_appended_exactly_once(spark, awkward_tables, tmp_path):
    table = pq.read_table(f"{awkward_tables}/traffic_lines.parquet").sort_by(
        "received_at"
    )
    write_stream_files(table, tmp_path / "in", 9)
    lines_df = stream_files(spark, tmp_path / "in", "traffic_lines", 1)
    job = LiveWindows(spark, tmp_path / "job")
    failing_expr = f"IF(line_id = {table['line_id'][len(table) // 2]}, raise_error('stopped for the test'), line) AS line"
    with settings(spark, {"spark.sql.shuffle.partitions": 2}), pytest.raises(
        Exception, match="stopped for the test"
    ):
        job.follow(lines_df.selectExpr("line_id", "received_at", failing_expr))
    job.finish(lines_df)

    # A record older than the watermark is rejected as late.
    late_record = {
        "line_id": -1,
        "received_at": START_TIME,
        "line": f"hot\t{START_TIME:%Y-%m-%d %H:%M:%S}.000\t1",
    }
    write_stream_files(
        pa.Table.from_pylist([late_record], table.schema), tmp_path / "in", 1, first=9
    )
    job.finish(lines_df)
    assert_same_rows(
        collect_tuples(job.windows.read()),
        run_sql(awkward_tables, traffic_sql.TIMELY_WINDOWS)[1],
    )
    status_counts = Counter(row.status for row in job.rejected.read().collect())
    assert status_counts["late"] == 1 and set(status_counts) == {
        "short",
        "bad_time",
        "bad_speed",
        "untimely",
        "late",
    }


def test_watermark_closes_idle_segment_and_bounds_busy_segment_state(spark, tmp_path):
    def make_record(tmc, offset_seconds):
        event_time = START_TIME + timedelta(seconds=offset_seconds)
        return {
            "line_id": offset_seconds,
            "received_at": event_time,
            "line": f"{tmc}\t{event_time:%Y-%m-%d %H:%M:%S}.000\t10",
        }

    rows = [
        make_record("silent", 0),
        make_record("silent", 300),
        *(make_record("busy", second) for second in range(7200) for _ in range(9)),
    ]
    write_stream_files(pa.Table.from_pylist(rows), tmp_path / "in", 2)
    job = LiveWindows(spark, tmp_path / "job")
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        job.follow(stream_files(spark, tmp_path / "in", "traffic_lines", 1))
    assert Counter(row.tmc for row in job.windows.read().collect()) == {
        "silent": 1,
        "busy": 21,
    }
    state_df = spark.read.load(f"{tmp_path}/job/_progress", "statestore")
    n_instants = dict(
        collect_tuples(
            state_df.selectExpr("key.tmc", "length(value.groupState.instants) / 32")
        )
    )
    assert n_instants == {"silent": 0, "busy": 602}


def test_windows_are_emitted_in_the_batch_that_finalizes_them(spark, tmp_path):
    def make_record(tmc, offset_seconds, has_received_at=True):
        event_time = START_TIME + timedelta(seconds=offset_seconds)
        text = f"{tmc}\t{event_time:%Y-%m-%d %H:%M:%S}.000\t10"
        return {
            "line_id": offset_seconds,
            "received_at": event_time if has_received_at else None,
            "line": text,
        }

    def collect_windows():
        return sorted(collect_tuples(job.windows.read().select("tmc", "n_readings")))

    edge_cases = [
        make_record("", 0),
        make_record("", 0),
        make_record("", 300, has_received_at=False),
        {**make_record("", 1), "line": None},
    ]
    table = pa.Table.from_pylist(
        [
            *edge_cases,
            make_record("a", 0),
            make_record("a", 300),
            make_record("b", 100),
            make_record("b", 400),
            make_record("c", 1000),
        ]
    )
    write_stream_files(table, tmp_path / "in", 1)
    lines_df = stream_files(spark, tmp_path / "in", "traffic_lines", 1)
    job = LiveWindows(spark, tmp_path / "job")
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        job.follow(lines_df)
    assert collect_windows() == [("", 3), ("a", 2)]
    commits = (tmp_path / "job/output/_spark_metadata").glob("[0-9]*")
    assert [
        commit.name for commit in commits if "kind=window" in commit.read_text()
    ] == ["0"]

    # A reading exactly at the watermark is not late, and its received_at may be null.
    write_stream_files(
        pa.Table.from_pylist(
            [make_record("b", 400, has_received_at=False)], table.schema
        ),
        tmp_path / "in",
        1,
        first=1,
    )
    job.finish(lines_df)
    assert collect_windows() == [("", 3), ("a", 2), ("b", 2)]
    assert [row.status for row in job.rejected.read().collect()] == ["short"]


def test_daily_archive_merge_is_idempotent(spark, tmp_path):
    points = [[1.0, 3.0], [3.0, 1.0], [0.0, 2.0], [4.0, 4.0]]
    rows = [
        (trial_id, START_TIME + timedelta(days=trial_id // 2), "p", point, 0.0)
        for trial_id, point in enumerate(points)
    ]
    trials_df = spark.createDataFrame(rows, SCHEMAS["trials"])
    archive = DailyArchive(spark, tmp_path)
    archive.merge(trials_df.filter("trial_id < 2"))
    archive.merge(trials_df)
    archive.merge(trials_df)
    first_day = START_TIME.date()
    second_day = START_TIME.date() + timedelta(days=1)
    assert len(archive.table.versions()) == 2
    history = sorted(
        collect_tuples(archive.table.read().select("trial_id", "entered_on", "left_on"))
    )
    assert history == [
        (0, first_day, second_day),
        (1, first_day, None),
        (2, second_day, None),
    ]


def test_partial_and_late_loads_match_batch_windows(spark, awkward_tables, tmp_path):
    lines_df = read_table(spark, awkward_tables, "traffic_lines")
    store = WindowStore(spark, tmp_path)
    for parity in (1, 0):
        store.load(lines_df.filter(f"line_id % 2 = {parity}"))
    versions = store.windows.versions()
    store.load(lines_df)
    assert store.windows.versions() == versions
    assert_same_rows(
        collect_tuples(store.windows.read()),
        run_sql(awkward_tables, traffic_sql.TRAFFIC_WINDOWS)[1],
    )
