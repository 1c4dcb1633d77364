"""Test queries on small synthetic tables against manually calculated results."""

import math

import pytest

from strandfront.cli import main
from strandfront.operators.counting import text_lines, word_counts
from strandfront.queries.catalog import QUERIES
from strandfront.sources.tables import SCHEMAS
from tests.support import assert_same_rows, collect_tuples

SAMPLE_READ = "ACGT" * 5 + "A"
POPULATION = [[1.0, 5.0], [2.0, 2.0], [5.0, 1.0], [2.0, 3.0], [6.0, 6.0]]
RECORDS = [(b"c", b"1"), (b"a", b"2"), (b"b", b""), (b"a", b"2")]
INPUT_TABLES = {
    "problems": [
        ("plane", "real", 1, 2, None, None, None, None),
        ("space", "real", 1, 3, None, None, None, "1 0 0\n1 1\n0.5\t0.25 0.25\n"),
        ("switches", "binary", 4, 1, None, None, None, None),
        (
            "radio",
            "site_choice",
            4,
            2,
            None,
            None,
            [(0.0, 0.0), (100.0, 100.0), (110.0, 100.0), (286.5, 60.5)],
            None,
        ),
    ],
    "fasta_lines": [
        ("a", 0, ">x"),
        ("a", 3, "aaNa"),
        ("a", 8, ">y"),
        ("a", 11, "ACAAA"),
        ("b", 0, "AA"),
    ],
    "posting_lines": [
        (1, "primary", "aaa\tAAA:3:[f->1,2;g->7"),
        (2, "replica", "AAA\taaa:9:[F->2,1;g->7,7"),
        (3, "primary", "ccc\tCCC:1:[f->4"),
        (4, "replica", "ttt\tTTT:2:[f->5,6"),
        (5, "replica", "ccc\tCCC:1:[f->"),
    ],
    "solutions": [
        *(
            (solution_id, "plane", 0, None, objectives, 0.0)
            for solution_id, objectives in enumerate(POPULATION, 1)
        ),
        (6, "plane", 0, None, [0.0, 0.0], -1.0),
    ],
    "trials": [
        (1, None, "space", [100.0, 8.0, -4.0], 0.0),
        (2, None, "space", [100.5, 2.0, -3.99], -1.0),
        (2, None, "space", [100.5, 2.0, -3.99], -1.0),
        (3, None, "space", [104.0, 0.0, -4.0], 0.0),
    ],
    "candidates": [
        *(
            (row_id, "radio", 0, None, None, bits)
            for row_id, bits in enumerate(["0000", "1000", "0110", "0001", "01"])
        ),
        *(
            (row_id, "switches", 0, None, None, bits)
            for row_id, bits in enumerate(["0100", "1101", "0111", "111"], 5)
        ),
    ],
    "reference_points": [(1, "plane", [1.0, 4.0]), (2, "plane", [2.0, 1.0])],
    "front_points": [
        (1, "a", "plane", 0, 9, [2.0, 4.0]),
        (2, "a", "plane", 0, 9, [6.0, 1.0]),
        (3, "a", "plane", 1, 9, [0.0, 4.0]),
    ],
    "sort_records": [
        *(
            (1, "input", "in", position, *record)
            for position, record in enumerate(RECORDS)
        ),
        *(
            (1, "output", file_name, 0, b"", b"")
            for file_name in ("part-00000", "part-00007", "stray")
        ),
    ],
}
EXPECTED_RESULTS = {
    # The sequence of file a is AAAACAAA.
    "kmer_gaps": [
        ("a", 0, "AAA", 1, None),
        ("a", 1, "AAA", 2, 1),
        ("a", 2, "AAC", 1, None),
        ("a", 3, "ACA", 1, None),
        ("a", 4, "CAA", 1, None),
        ("a", 5, "AAA", 3, 4),
    ],
    "index_compare": [
        ("AAA", "g", 1, 2, "offsets"),
        ("CCC", "f", 1, 0, "only_primary"),
        ("TTT", "f", 0, 2, "only_replica"),
    ],
    # Solutions 1 to 6 have strengths 2, 3, 2, 2, 1 and 0.
    "net_strength": [
        (1, "plane", 0, True, 1, math.inf),
        (2, "plane", 0, True, 3, 2.0),
        (3, "plane", 0, True, 1, math.inf),
        (4, "plane", 0, False, -2, -2.0),
        (5, "plane", 0, False, -9, -9.0),
        (6, "plane", 0, False, -10, -10.0),
    ],
    "best_worst_by_order": [
        ("plane", 0, "objective", 6, 5),
        ("plane", 0, "violated_count", 1, 6),
        ("plane", 0, "crowding", 1, 4),
        ("plane", 0, "fitness", 3, 6),
        ("plane", 0, "fitness_crowding", 3, 6),
        ("plane", 0, "net_strength", 1, 6),
        ("plane", 0, "distance", 2, 5),
    ],
    # The ideal point is (100, 0, -4).
    "best_by_preference": [("space", 0, 1, 0.0008), ("space", 1, 2, 0.5)],
    "near_best_trials": [
        (1, 0, "space", 100.0, 100.0, True),
        (2, 0, "space", 100.5, 100.0, False),
        (3, 1, "space", 0.0, 0.0, True),
        (1, 2, "space", -4.0, -4.0, True),
        (3, 2, "space", -4.0, -4.0, True),
    ],
    # The corner site covers 21 x 21 cells, the two overlapping sites 51 x 41, and the off-grid site 20 x 40.
    "antenna_coverage": [
        (
            row_id,
            "radio",
            site_count,
            covered_cells,
            100 - covered_cells / 823.69,
            covered_cells / 823.69 - 90,
            1,
        )
        for row_id, (site_count, covered_cells) in enumerate(
            [(0, 0), (1, 441), (2, 2091), (1, 800)]
        )
    ],
    "bit_counts": [
        (5, "switches", 1, -1, False),
        (6, "switches", 3, -3, True),
        (7, "switches", 3, -3, False),
    ],
    "front_epsilon_multiplicative": [
        ("a", "plane", 0, 9, 2, 3.0),
        ("a", "plane", 1, 9, 1, None),
    ],
    # The keys a, b and c hash to 128, 129 and 130.
    "sort_and_validate": [
        (1, b"a", b"2", 2, "part-00000", 0, 2),
        (1, b"c", b"1", 2, "part-00000", 2, 1),
        (1, b"b", b"", 2, "part-00001", 0, 1),
    ],
}


def write_tables(spark, data_dir, tables):
    for table_name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[table_name]).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("worked"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(spark, tables, name):
    assert_same_rows(
        collect_tuples(QUERIES[name](spark, tables)), EXPECTED_RESULTS[name]
    )


def test_sequence_lookup_finds_overlapping_and_multiline_matches(spark, tmp_path):
    fasta_lines = [
        ("b", 0, "TT" + "ACGT" * 3),
        ("b", 15, "acgt" * 3 + "A"),
        ("c", 0, SAMPLE_READ),
    ]
    reads = [
        f"c {SAMPLE_READ.lower()}",
        f"c\t{SAMPLE_READ}CGTA x",
        f"c {SAMPLE_READ}T",
        "c ACGT",
        f"c  {SAMPLE_READ}",
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        {"fasta_lines": fasta_lines, "read_lines": list(enumerate(reads, 1))},
    )
    actual = sorted(collect_tuples(QUERIES["index_sequence_lookup"](spark, data_dir)))
    assert actual == [(1, 3, 2, "b", 2), (2, 1, 1, "b", 2), (3, 0, 0, None, None)]


def test_cli_accepts_weights_file_and_shortlist_factor(spark, tables, tmp_path):
    (tmp_path / "weights").write_text("0 1 0\nbad\n1 0.5 1\n")
    main(
        [
            "best-by-preference",
            tables,
            "space",
            f"{tmp_path}/weights",
            f"{tmp_path}/best",
            "--objectives",
            "3",
        ]
    )
    assert_same_rows(
        collect_tuples(spark.read.parquet(f"{tmp_path}/best")),
        [("space", 0, 3, 0.0004), ("space", 2, 2, 1.0)],
    )
    main(["shortlist", tables, f"{tmp_path}/near", "--factor", "1.05", "--on", "0"])
    assert sorted(
        row[:2] for row in spark.read.parquet(f"{tmp_path}/near").collect()
    ) == [(1, 0), (2, 0), (3, 0)]


def test_word_counts_runs_without_python_udfs(spark):
    counts_df = word_counts(
        text_lines(spark.range(1).selectExpr("concat('Ä ä', id) AS text"))
    )
    assert "Python" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(collect_tuples(counts_df)) == [("ä", 1), ("ä0", 1)]
