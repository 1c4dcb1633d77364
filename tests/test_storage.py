"""Test atomic publishing, stored tables, named file output and ordered reads."""

import gzip
from types import SimpleNamespace

import pyarrow as pa
import pytest

from strandfront.plans.limits import BROADCAST_BYTES, settings
from strandfront.plans.lineage import broadcast_if_small, get_checkpoint_dir
from strandfront.plans.lookup import LookupTable
from strandfront.plans.sieve import bloom_join
from strandfront.plans.sizes import TableSize
from strandfront.sinks.files import file_path, section_expr, write_files
from strandfront.sources.text_files import read_ordered_lines
from strandfront.storage import publishing
from tests.support import collect_tuples, read_visible_files


def test_failed_run_publishes_nothing_and_can_be_retried(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), publishing(
        spark, tmp_path / "out"
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        raise ZeroDivisionError
    assert list(tmp_path.iterdir()) == []
    with publishing(spark, tmp_path / "out") as staging_dir:
        spark.range(3).write.parquet(staging_dir)
    with pytest.raises(FileExistsError), publishing(spark, tmp_path / "out"):
        pass
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_file_names_are_escaped_to_prevent_path_traversal(spark, tmp_path):
    names_df = spark.createDataFrame(
        [(name,) for name in ["..", "a/b", "", "_x", "é +"]], "name string"
    )
    write_files(
        names_df.selectExpr(file_path("name"), "name AS text"), tmp_path / "a %20#", []
    )
    written_files = read_visible_files(tmp_path / "a %20#")
    assert written_files == {
        "%2E.": "..",
        "a%2Fb": "a/b",
        "%": "",
        "%5Fx": "_x",
        "%C3%A9 %2B": "é +",
    }


def test_append_preserves_existing_content_and_replaces_previous_append(
    spark, tmp_path
):
    (tmp_path / "log").write_text("old")
    for text in ["b\n", "a\nb\n", "a\nb\n"]:
        write_files(
            spark.sql(f"SELECT 'log' AS path, '{text}' AS text"),
            tmp_path,
            [],
            append=True,
        )
    assert read_visible_files(tmp_path) == {"log": "old\na\nb\n"}


@pytest.mark.parametrize("compression", [None, "gzip", "bz2", "zstd"])
def test_concatenates_sections_from_multiple_tasks_into_one_file(
    spark, tmp_path, tiny_limits, compression
):
    numbers_df = spark.range(5000)
    chunks_df = numbers_df.selectExpr(
        "'long' AS path",
        section_expr(numbers_df, "id"),
        "id",
        "concat(id, ',') AS text",
    )
    write_files(chunks_df, tmp_path, ["id"], compression=compression)
    (output_file,) = tmp_path.iterdir()
    assert pa.input_stream(output_file).read().decode() == "".join(
        f"{number}," for number in range(5000)
    )


def test_broadcast_threshold_accounts_for_row_width(spark):
    wide_df = spark.range(3).selectExpr(
        "id", "array(struct(repeat('x', 1000)), NULL) AS texts", "sequence(1, 100) AS n"
    )
    assert 3 * 1800 <= TableSize.of(wide_df).bytes <= 3 * 2000
    for threshold, should_broadcast in [(10_000, True), (5000, False)]:
        with settings(spark, {BROADCAST_BYTES.key: threshold}):
            plan = (
                spark.range(9)
                .join(broadcast_if_small(wide_df), "id")
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            assert ("Broadcast" in plan) == should_broadcast
            assert should_broadcast or not LookupTable(wide_df, ["id"]).whole


def test_bloom_join_has_no_false_negatives(spark, tiny_limits):
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    joined_df = bloom_join(df, df.filter("id % 7 = 0").select("key"), "key")
    assert sorted(row.id for row in joined_df.collect()) == list(range(0, 20_000, 7))


def test_preserves_line_numbers_and_offsets_across_splits(spark, tmp_path):
    lines = [
        f"é{line_no}" * (line_no % 7) + ["\r\n", "\n", "x\r"][line_no % 3]
        for line_no in range(300)
    ]
    (tmp_path / "a +%41").write_bytes("".join(lines).encode())
    (tmp_path / "b.gz").write_bytes(gzip.compress(b"one\n\ntwo"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        rows = sorted(collect_tuples(read_ordered_lines(spark, [tmp_path])))
    assert rows[:300] == [
        (
            f"file:{tmp_path}/a +%41",
            line_no,
            len("".join(lines[:line_no]).encode()),
            line.rstrip("\r\n"),
        )
        for line_no, line in enumerate(lines)
    ]
    assert [row[1:] for row in rows[300:]] == [(0, 0, "one"), (1, 4, ""), (2, 5, "two")]
