"""End-to-end CLI tests that read and write real files. All input is synthetic, and malformed lines are intentional."""

import gzip
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from strandfront.cli import main
from strandfront.jobs.archives import DailyArchive
from strandfront.jobs.postings import StoredIndex
from strandfront.jobs.traffic import ReadingStore, WindowStore
from strandfront.operators.kmers import build_posting_lists
from strandfront.plans.limits import SECTION_BYTES, settings
from strandfront.queries import counting_sql, sequences_sql, traffic_sql, trials_sql
from strandfront.streaming.counts import KmerCounts, WordCounts
from strandfront.streaming.skyline import LiveSkyline
from strandfront.streaming.windows import LiveWindows
from tests.awkward_tables import byte_hash
from tests.expected import study_run_indicators, usable
from tests.support import (
    assert_same_rows,
    read_output_lines,
    run_sql,
    table_rows,
    collect_tuples,
    read_visible_files,
)


@pytest.fixture
def run(spark):
    return lambda *arguments: main([str(argument) for argument in arguments])


@pytest.fixture
def write(tmp_path):
    def write_file(name, text):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        return path

    return write_file


def read_parquet_rows(folder):
    return sorted(
        tuple(row.values())
        for path in folder.glob("*.parquet")
        for row in pq.read_table(path).to_pylist()
    )


def test_kmer_index_writes_flat_and_map_formats(run, write, tmp_path):
    inputs = write("a.fa", ">one\nAABAAHTC\nAAaNT\n"), write("more/b.fa", "aa\r\nat")
    assert run("kmer-index", *inputs, tmp_path / "flat") == 0
    assert read_output_lines(tmp_path / "flat") == [
        "AAA:a.fa\t3:0,1,6",
        "AAA:b.fa\t1:0",
        "AAT:a.fa\t2:2,7",
        "AAT:b.fa\t1:1",
        "ATC:a.fa\t1:3",
        "CAA:a.fa\t1:5",
        "TCA:a.fa\t1:4",
    ]
    assert run("kmer-index", *inputs, tmp_path / "flat") == 2
    run("kmer-index", *inputs, tmp_path / "map", "--form", "map", "-k", 1)
    assert read_output_lines(tmp_path / "map") == [
        "A\tA:10:[a.fa->0,1,2,3,6,7,8;b.fa->0,1,2",
        "C\tC:1:[a.fa->5",
        "T\tT:3:[a.fa->4,9;b.fa->3",
    ]


def test_legacy_carry_duplicates_trailing_bases_of_lines(run, write, tmp_path):
    run("kmer-index", write("a.fa", "ACG\nT\n"), tmp_path / "out", "--legacy-carry")
    assert read_output_lines(tmp_path / "out") == [
        "ACG:a.fa\t1:0",
        "CGC:a.fa\t1:1",
        "CGT:a.fa\t1:3",
        "GCG:a.fa\t1:2",
    ]


def test_missing_input_fails_without_writing_output(run, tmp_path):
    assert run("count-words", tmp_path / "missing", tmp_path / "out") == 2
    assert run("validate-sort", tmp_path, tmp_path / "missing", tmp_path / "out") == 2
    assert list(tmp_path.iterdir()) == []


def test_kmer_index_rejects_duplicate_file_names(run, write, tmp_path):
    assert (
        run(
            "kmer-index",
            write("x/a.fa", "ACG"),
            write("y/a.fa", "TTT"),
            tmp_path / "out",
        )
        == 2
    )


def test_posting_list_split_across_tasks_is_written_as_one_line(
    run, write, tmp_path, tiny_limits
):
    inputs = write("a.fa", "A" * 602 + "C"), write("b.fa", "A" * 12)
    a_offsets, b_offsets = (",".join(map(str, range(count))) for count in (600, 10))
    run("kmer-index", *inputs, tmp_path / "map", "--form", "map")
    assert read_output_lines(tmp_path / "map") == [
        f"AAA\tAAA:610:[a.fa->{a_offsets};b.fa->{b_offsets}",
        "AAC\tAAC:1:[a.fa->600",
    ]
    run("kmer-index", *inputs, tmp_path / "flat")
    assert read_output_lines(tmp_path / "flat") == [
        f"AAA:a.fa\t600:{a_offsets}",
        f"AAA:b.fa\t10:{b_offsets}",
        "AAC:a.fa\t1:600",
    ]


def test_files_with_similar_names_are_indexed_separately(run, write, tmp_path):
    run(
        "kmer-index",
        write("x.volume-1.fa", "ACG"),
        write("x.volume-2.fa", "TTT"),
        tmp_path / "out",
    )
    assert read_output_lines(tmp_path / "out") == [
        "ACG:x.volume-1.fa\t1:0",
        "TTT:x.volume-2.fa\t1:0",
    ]


def test_paged_index_splits_posting_lists_at_page_width(run, write, tmp_path):
    run(
        "paged-index",
        write("a.fa", ">x\naaaa\nNAAC\n"),
        tmp_path / "out",
        "-k",
        2,
        "--page-width",
        3,
    )
    assert read_parquet_rows(tmp_path / "out") == [
        ("AA", "a.fa", 0, 3, [0, 1, 2], 5),
        ("AA", "a.fa", 1, 2, [3, 4], 5),
        ("AC", "a.fa", 1, 1, [5], 1),
    ]


def test_merging_occurrences_is_idempotent(spark, run, write, tmp_path):
    run("merge-index", write("index", "aaa\tAAA:2:[ch1->0,2044\n"), tmp_path / "store")
    delta_path = write(
        "delta", "aaa:1:ch1:7\nAAA : 1 : ch2 : 3044\nbroken\naaa:1:ch1:7\n"
    )
    assert (
        run("merge-index", delta_path, tmp_path / "store", "--occurrences", "--strict")
        == 2
    )
    for _ in range(2):
        run("merge-index", delta_path, tmp_path / "store", "--occurrences")
    index = StoredIndex(spark, tmp_path / "store")
    posting_lists = sorted(collect_tuples(build_posting_lists(index.segments.read())))
    assert posting_lists == [("AAA", "ch1", 3, [0, 7, 2044]), ("AAA", "ch2", 1, [3044])]
    assert collect_tuples(index.rejected.read()) == [("broken",)]
    run("deduplicate-occurrences", delta_path, tmp_path / "once")
    assert read_parquet_rows(tmp_path / "once") == [
        ("AAA", "ch1", 7, 2, 0),
        ("AAA", "ch2", 3044, 1, 1),
    ]
    assert read_parquet_rows(tmp_path / "once/_rejected") == [(2, "broken")]


def test_cleaned_files_contain_only_header_and_bases(spark, run, write, tmp_path):
    write("in/a.fa", ">x\nBAAbANATnG\nCCaN\n"), write("in/b.fa", ">only a header\n")
    run("clean-sequences", tmp_path / "in", tmp_path / "plain")
    assert read_visible_files(tmp_path / "plain") == {
        "a.fa": ">a.faAAAATGCCa",
        "b.fa": ">b.fa",
    }
    with settings(spark, {SECTION_BYTES.key: 10}):
        run(
            "clean-sequences",
            tmp_path / "in",
            tmp_path / "packed",
            "--compression",
            "gzip",
        )
    (gzip_path,) = (tmp_path / "packed").glob("a.fa*")
    assert gzip.decompress(gzip_path.read_bytes()) == b">a.faAAAATGCCa"
    run("clean-sequences", tmp_path / "in", tmp_path / "table", "--as-table")
    assert read_parquet_rows(tmp_path / "table") == [
        ("a.fa", 3, "AAAATG"),
        ("a.fa", 14, "CCa"),
    ]


def test_count_words_lowercases_using_unicode_rules(run, write, tmp_path):
    run(
        "count-words",
        write("a", "world Hello World\na  b \n\n  \n"),
        write("b", "ΟΔΟΣ İ"),
        tmp_path / "out",
    )
    assert read_output_lines(tmp_path / "out") == [
        "\t2",
        "a\t1",
        "b\t1",
        "hello\t1",
        "i̇\t1",
        "world\t2",
        "οδος\t1",
    ]


def test_count_triplets_quarantines_malformed_lines_or_fails_in_strict_mode(
    run, write, tmp_path
):
    reads_path = write("reads", "chr1 ACGTA\nalone\n")
    assert run("count-triplets", reads_path, tmp_path / "out", "--strict") == 2
    assert run("count-triplets", reads_path, tmp_path / "out") == 0
    assert read_output_lines(tmp_path / "out") == [
        "chr1_ACG\t1",
        "chr1_CGT\t1",
        "chr1_GTA\t1",
    ]
    assert read_parquet_rows(tmp_path / "out/_rejected") == [
        (f"file:{reads_path}", "alone")
    ]


def test_speed_windows_from_text_files(run, write, tmp_path):
    readings = [
        ("00:00", 10),
        ("01:40", 20),
        ("05:00", 30),
        ("06:40", 40),
        ("15:00", 50),
        ("16:00", 60),
    ]
    readings_path = write(
        "good",
        "".join(f"a\t1970-01-01 00:{time}.000\t{speed}\n" for time, speed in readings)
        + "a\tbad\t1\n",
    )
    bad_speed_path = write("bad", "a\t1970-01-01 00:00:00.000\tx\n")
    assert (
        run(
            "speed-windows", readings_path, bad_speed_path, tmp_path / "out", "--strict"
        )
        == 2
    )
    assert run("speed-windows", readings_path, tmp_path / "out", "--strict") == 0
    assert read_output_lines(tmp_path / "out") == [
        "a:300000\ta:0:300000:30",
        "a:900000\ta:400000:900000:90",
    ]
    assert [row[1:] for row in read_parquet_rows(tmp_path / "out/_rejected")] == [
        ("a\tbad\t1", "bad_time")
    ]
    run("speed-windows", readings_path, tmp_path / "mean", "--true-mean")
    assert [line[-2:] for line in read_output_lines(tmp_path / "mean")] == ["20", "45"]


def test_ingest_readings_is_idempotent(spark, run, awkward_tables, tmp_path, capsys):
    for _ in range(2):
        run("ingest-readings", awkward_tables, tmp_path)
    store = ReadingStore(spark, tmp_path)
    stored_line_ids = [
        row.line_id
        for table in (store.readings, store.rejected)
        for row in table.read().collect()
    ]
    assert sorted(stored_line_ids) == sorted(
        {row.line_id for row in table_rows(awkward_tables, "traffic_lines")}
    )
    assert (
        dict(collect_tuples(store.report.read()))["ok"] == store.readings.read().count()
    )
    assert "bad_speed" in capsys.readouterr().out


def test_only_deep_validation_detects_checksum_collisions(spark, run, tmp_path):
    def write_sequence_files(name, partitions):
        partitions = [
            [(bytearray(key), bytearray(value)) for key, value in records]
            for records in partitions
        ]
        spark.sparkContext.parallelize(partitions, len(partitions)).flatMap(
            iter
        ).saveAsSequenceFile(str(tmp_path / name))
        return tmp_path / name

    def partition_and_sort(records):
        return [
            sorted(
                record for record in records if byte_hash(record[0]) % 2 == partition_id
            )
            for partition_id in (0, 1)
        ]

    common_records = [(b"\xff", b""), (b"a", b"1"), (b"b", b"2"), (b"", b"3")]
    source_path = write_sequence_files("in", [common_records, [(b"c", b"x")] * 2])
    valid_path, corrupted_path = (
        write_sequence_files(
            name, partition_and_sort(common_records + [(b"c", value)] * 2)
        )
        for name, value in [("a", b"x"), ("b", b"y")]
    )
    assert run("validate-sort", source_path, corrupted_path, tmp_path / "report") == 0
    assert (
        run("validate-sort", source_path, corrupted_path, tmp_path / "report", "--deep")
        == 1
    )
    assert (
        run("validate-sort", source_path, valid_path, tmp_path / "report", "--deep")
        == 0
    )
    assert run("validate-sort", source_path, source_path, tmp_path / "report") == 1


def test_sort_records_writes_sequence_files_only_if_validation_passes(
    spark, run, tmp_path, monkeypatch
):
    records = [
        (b"b", b"2"),
        (b"", b""),
        (b"\xfe", bytes(100_000)),
        (b"b", b"2"),
        (b"a", b"1"),
        (b"^", bytes(70_000)),
    ]
    input_rdd = spark.sparkContext.parallelize(
        [tuple(map(bytearray, pair)) for pair in records]
    )
    input_rdd.saveAsSequenceFile(f"{tmp_path}/in")
    assert run("sort-records", tmp_path / "in", tmp_path / "out", "--files", 4) == 0
    output_rdds = [
        spark.sparkContext.sequenceFile(
            f"{tmp_path}/out/part-0000{partition_id}", minSplits=3
        )
        for partition_id in range(4)
    ]
    assert [rdd.keys().collect() for rdd in output_rdds] == [
        [b"a"],
        [b"", b"^", b"b", b"b", b"\xfe"],
        [],
        [],
    ]
    monkeypatch.setattr(
        "strandfront.jobs.sorts.hash_partitioner", lambda key, n_files: n_files - 1
    )
    assert run("sort-records", tmp_path / "in", tmp_path / "faulty", "--files", 4) == 1
    assert not (tmp_path / "faulty").exists()


@pytest.mark.parametrize(
    "indicator, front, value",
    [
        ("hv", "0.1 0.8\n0.3 0.4\n0.7 0.2\n", 0.52),
        ("gd", "0.25 1\n1 0.25\n", 0.1767766952966369),
        ("igd", "0.25 1\n1 0.25\n", 0.22047927592204922),
        ("epsilon", "0.25 1\n1 0.25\n", 0.5),
        ("spread", "0.25 1\n1 0.25\n", 0.32037724101704074),
        ("generalized-spread", "0.25 1\n1 0.25\n", 0.1907435698305462),
    ],
)
def test_measure_fronts_matches_known_indicator_values(
    run, write, tmp_path, indicator, front, value
):
    run(
        "measure-fronts",
        indicator,
        write("best", "0 1\n0.5 0.5\n1 0\n"),
        write("FUN", front),
        tmp_path / "out",
    )
    (line,) = (line for line in read_output_lines(tmp_path / "out") if "FUN" in line)
    assert float(line.split("\t")[-1]) == pytest.approx(value)


def test_measure_fronts_computes_all_indicators_for_a_directory_tree(
    run, write, tmp_path
):
    def measure_fronts(output_name, *options):
        run(
            "measure-fronts",
            "all",
            reference_path,
            tmp_path / "tree",
            tmp_path / output_name,
            *options,
        )
        rows = (
            line.split("\t")
            for line in read_output_lines(tmp_path / output_name)
            if "FUN" in line
        )
        return {path[-1]: list(map(float, values)) for path, *values in rows}

    reference_path = write("best", "0 1\n0.5 0.5\n2 2\n1 0\n")
    write("tree/a/FUN.0", "0.25 1\n1 0.25\n"), write(
        "tree/b/c/FUN.1", "0 1\n0.5 0.5\n1 0\n"
    )
    filtered = measure_fronts("filtered", "--filter-reference")
    assert filtered["0"] == pytest.approx(
        [0, 0.1767766952966369, 0.22047927592204922, 0.32037724101704074, 0.5]
    )
    assert filtered["1"] == pytest.approx([0.25, 0, 0, 0, 0])
    assert measure_fronts("as-given")["1"][0] == pytest.approx(0.8125)


def test_filter_fronts_preserves_paths_and_line_order(run, write, tmp_path):
    write("tree/a/FUN.0", "3 1\n2 2.5\nbad\n2 2\n1e0 3\n2.0 2\n"), write(
        "tree/other", "9 9\n"
    )
    run("filter-fronts", tmp_path / "tree", tmp_path / "out")
    expected_front = "3.0 1.0 \n2.0 2.0 \n1.0 3.0 \n2.0 2.0 \n"
    assert read_visible_files(tmp_path / "out") == {
        "a/FUN.0": expected_front,
        "other": "9.0 9.0 \n",
    }


def test_report_commands_on_a_study_directory(run, write, awkward_tables, tmp_path):
    write("tree/s/data/a/plane/HV", "0.1\n0.2\nNaN\n0.3\n0.4\n")
    write("tree/s/data/b/plane/HV", "0.5\n0.6\n0.7\n0.8\n")
    write("tree/s/data/c/line/HV", "1\n")
    write("tree/s/data/a/plane/FUN.3", "1 2 \nbad\n"), write(
        "tree/s/data/a/plane/VAR.3", "4 5 6 \n"
    )
    for command in ("study-statistics", "comparison-tables", "rank-sum-tables"):
        run(command, tmp_path / "tree", tmp_path / command)
    first_sample = read_parquet_rows(tmp_path / "study-statistics")[0]
    assert first_sample[4:] == pytest.approx(
        (4, 1, 0.25, 0.0125**0.5, 0.25, 0.2, 0.1, 0.4)
    )
    assert read_parquet_rows(tmp_path / "study-statistics/_rejected") == [
        ("s/data/a/plane/HV", 2, "NaN")
    ]
    assert read_visible_files(tmp_path / "comparison-tables")[
        "s/HV.median.tsv"
    ].splitlines() == [
        "problem\ta\tb\tc",
        "line\t\t\tbest 1.00e+00 (0.0e+00)",
        "plane\tsecond 2.50e-01 (2.0e-01)\tbest 6.50e-01 (2.0e-01)\t",
    ]
    assert read_visible_files(tmp_path / "rank-sum-tables") == {
        "s/HV.tsv": "algorithm\tb\na\tplane=worse;\n"
    }
    run("load-fronts", tmp_path / "tree", awkward_tables, tmp_path / "fronts")
    assert read_parquet_rows(tmp_path / "fronts") == [
        ("s/data/a/plane/FUN.3", 0, "s", "a", "plane", 3, [1, 2], [4, 5, 6])
    ]
    assert read_parquet_rows(tmp_path / "fronts/_rejected") == [
        ("s/data/a/plane/FUN.3", 1, "bad", "bad_numbers")
    ]


def test_update_reference_writes_one_file_per_problem(run, awkward_tables, tmp_path):
    run("update-reference", awkward_tables, tmp_path / "out")
    files = read_visible_files(tmp_path / "out")
    assert sorted(files) == [
        "a cube%2F3.pf",
        "bare.pf",
        "flat.pf",
        "line.pf",
        "plane.pf",
        "wide.pf",
    ]
    min_objective = min(
        row.objectives[0]
        for row in usable(awkward_tables, "front_points")
        if row.problem == "line"
    )
    assert [float(line) for line in files["line.pf"].splitlines()] == [min_objective]


def test_random_search_writes_matching_objectives_and_variables(
    run, awkward_tables, tmp_path
):
    run(
        "random-search",
        awkward_tables,
        "wedge",
        tmp_path / "out",
        "--runs",
        2,
        "--draws",
        300,
        "--seed",
        5,
    )
    vectors = defaultdict(list)
    for name, text in read_visible_files(tmp_path / "out").items():
        vectors[name[:3]] += [
            [float(number) for number in line.split()] for line in text.splitlines()
        ]
    assert sorted(read_visible_files(tmp_path / "out")) == [
        "FUN.0",
        "FUN.1",
        "VAR.0",
        "VAR.1",
    ]
    assert vectors["FUN"] == [[a, (1 + b) / a] for a, b in vectors["VAR"]]


def test_evolve_skips_completed_runs_on_restart(run, awkward_tables, tmp_path):
    run("evolve", awkward_tables, tmp_path, "--population", 200, "--evaluations", 300)
    initial_output = read_visible_files(tmp_path)
    file_lines = (
        initial_output[f"wedge/{kind}.0"].splitlines() for kind in ("FUN", "VAR")
    )
    objectives, variables = (
        [list(map(float, line.split())) for line in lines] for lines in file_lines
    )
    assert objectives == [[a, (1 + b) / a] for a, b in variables]
    run("evolve", awkward_tables, tmp_path, "--seed", 9)
    assert read_visible_files(tmp_path) == initial_output


def test_query_command_writes_parquet(run, awkward_tables, tmp_path):
    assert run("query", "word_count", awkward_tables, tmp_path / "out") == 0
    assert ("world", 2) in read_parquet_rows(tmp_path / "out")


def test_scored_runs_are_written_in_run_order(run, awkward_tables, tmp_path):
    run("score-runs", awkward_tables, tmp_path, "--indicators", "EPSILON")
    expected_rows = sorted(
        row for row in study_run_indicators(awkward_tables) if row[:2] == ("a", "plane")
    )
    written_scores = read_visible_files(tmp_path)["data/a/plane/EPSILON"].split()
    assert list(map(float, written_scores)) == pytest.approx(
        [row[-1] for row in expected_rows]
    )


@pytest.mark.parametrize(
    "arguments, job, table, sql",
    [
        (
            ["merge-archive", "{}"],
            DailyArchive,
            "table",
            trials_sql.SKYLINE_INCREMENTAL_MERGE,
        ),
        (["update-windows", "{}"], WindowStore, "windows", traffic_sql.TRAFFIC_WINDOWS),
        (
            ["stream-words", "{}/documents*"],
            WordCounts,
            "table",
            counting_sql.WORD_COUNT,
        ),
        (
            ["stream-kmers", "{}/fasta*"],
            KmerCounts,
            "table",
            sequences_sql.KMER_COUNTS_PER_FILE,
        ),
        (
            ["stream-windows", "--finish", "{}/traffic*"],
            LiveWindows,
            "windows",
            traffic_sql.TIMELY_WINDOWS,
        ),
        (
            ["stream-skyline", "{}", "{}/trials*"],
            LiveSkyline,
            "table",
            trials_sql.UNDOMINATED_TRIALS,
        ),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_stateful_commands_populate_their_tables(
    spark, run, awkward_tables, tmp_path, arguments, job, table, sql
):
    assert (
        run(*(argument.format(awkward_tables) for argument in arguments), tmp_path) == 0
    )
    columns, expected_rows = run_sql(awkward_tables, sql)
    assert_same_rows(
        collect_tuples(getattr(job(spark, tmp_path), table).read().select(*columns)),
        expected_rows,
    )
