"""Tests for k-mer indexing and read lookup on short sequences with known results."""

import random
from collections import Counter

import pytest

from strandfront.operators import kmers
from strandfront.operators.kmers import (
    index_segments,
    occurrences,
    build_posting_lists,
    sequence_pages,
)
from strandfront.plans.limits import BLOCK_SPAN, BROADCAST_ROWS, settings
from strandfront.sources.tables import SCHEMAS
from tests.support import collect_tuples

# A 392-base sample, wrapped at 70 bases per line, whose index under legacy carry is known.
SAMPLE_FASTA = """\
>sample
AAAATACATCACAATACATTTAATTCACTTTCCATCATCGAGATTAACGAAAATTATTTAAAATATCGAA
GATGAAAATATCCTCAAGATGATACTGAACGGCTAAGAAAAATACATCACACAACTTTAATTCATTTTCC
ATCATCGAGATTAACGAAAAGAAAAAATTTTAACTCCCTAAAGAAAATTCTTAAAATATCCTCGAGATGA
TACTGAACGGCTGAGAAAAATACATCACAATACATTTAATTCACTTTCCATCATCGAGATTAACGAAAAT
TATTTAAAATATCGAAGATGAAAATATCCTCGAGATGATACTGAACGGCTGAGAAAAATACATCACAATA
ATTTAACCTTTCAATAACCTATTCCTAATACGCGAGGAAGAA"""


def create_fasta_lines_df(spark, text):
    rows = [
        ("file", 71 * line_number, line)
        for line_number, line in enumerate(text.split("\n"))
    ]
    return spark.createDataFrame(rows, SCHEMAS["fasta_lines"])


def build_kmer_index(spark, text, k, legacy_carry=False):
    posting_lists_df = build_posting_lists(
        index_segments(
            sequence_pages(create_fasta_lines_df(spark, text), k, legacy_carry), k
        )
    )
    return dict(collect_tuples(posting_lists_df.select("kmer", "offsets")))


@pytest.mark.parametrize(
    "text, k, kmers",
    [
        ("AAbAATnG\nCCA", 3, "AAA AAA AAT ATG TGC GCC CCA"),
        ("AAATGC\n\rGGC", 3, "AAA AAT ATG TGC GCG CGG GGC"),
        ("AABATGC\nGGKC", 4, "AAAT AATG ATGC TGCG GCGG CGGC"),
    ],
)
def test_kmers_span_line_breaks_and_dropped_characters(spark, text, k, kmers):
    actual = sorted(
        (offset, kmer)
        for kmer, offsets in build_kmer_index(spark, text, k).items()
        for offset in offsets
    )
    assert actual == list(enumerate(kmers.split()))


def test_legacy_carry_reproduces_known_index(spark):
    legacy_index = build_kmer_index(spark, SAMPLE_FASTA, 3, legacy_carry=True)
    default_index = build_kmer_index(spark, SAMPLE_FASTA, 3)
    assert (
        len(legacy_index),
        sum(map(len, legacy_index.values())),
        len(legacy_index["AAA"]),
    ) == (45, 400, 36)
    assert legacy_index["AAC"] == [45, 99, 124, 156, 175, 221, 277, 331, 364, 375]
    assert sum(map(len, default_index.values())) == 390
    assert default_index["AAC"] == [45, 97, 122, 152, 171, 215, 271, 323, 354, 365]


def test_kmers_can_be_longer_than_lines_and_pages(spark):
    rng = random.Random(0)
    lines = ["".join(rng.choices("ACGT", k=rng.randrange(6))) for _ in range(80)]
    bases = "".join(lines)
    expected = sorted(
        (bases[offset : offset + 40], offset) for offset in range(len(bases) - 39)
    )
    with settings(spark, {"spark.strandfront.blockSpan": 112}):
        pages_df = sequence_pages(create_fasta_lines_df(spark, "\n".join(lines)), 40)
    assert (
        sorted(collect_tuples(occurrences(pages_df, 40).select("kmer", "base_offset")))
        == expected
    )
    assert (
        sorted(
            collect_tuples(
                index_segments(pages_df, 40).selectExpr("kmer", "explode(offsets)")
            )
        )
        == expected
    )


@pytest.mark.parametrize("page_size", [2, 100, 4096])
def test_locates_reads_starting_in_repeats_without_storing_a_sequence_per_position(
    spark, monkeypatch, page_size
):
    rng = random.Random(0)
    stored_dfs = []
    original_store = kmers.store
    genome = (
        "".join("A" * 50 + "".join(rng.choices("CGT", k=40)) for _ in range(8))
        + "A" * 100
    )
    reads = [genome[90 : 90 + length] for length in range(21, 400, 9)]
    reads += [read + "G" for read in reads[::4]] + [
        "A" * 42,
        "A" * 84,
        "A" * 90,
        "A" * 101,
        genome,
        genome + "A",
    ]
    monkeypatch.setattr(
        kmers,
        "store",
        lambda df: stored_dfs.append(original_store(df)) or stored_dfs[-1],
    )
    with settings(spark, {BLOCK_SPAN.key: 256 * page_size}):
        reads_df = spark.createDataFrame(
            enumerate(reads), "line_id long, sequence string"
        )
        actual = sorted(
            collect_tuples(
                kmers.locate_reads(create_fasta_lines_df(spark, genome), reads_df)
            )
        )
    match_offsets = [
        [offset for offset in range(len(genome)) if genome.startswith(read, offset)]
        for read in reads
    ]
    assert actual == [
        (
            (line_id, len(offsets), 1, "file", offsets[0])
            if offsets
            else (line_id, 0, 0, None, None)
        )
        for line_id, offsets in enumerate(match_offsets)
    ]
    assert stored_dfs[-1].count() == len({read for read in reads if read in genome})


def count_shuffle_write_records(spark, job_group):
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize("broadcast_rows", [2, 1000])
def test_prefix_only_matches_are_not_shuffled(spark, broadcast_rows):
    rng = random.Random(0)
    prefix = "ACGTTGCAAGCTTAGGCATCC"
    job_group = f"lookup {broadcast_rows}"
    genome = "".join(prefix + "".join(rng.choices("ACGT", k=19)) for _ in range(3000))
    reads = [
        (line_id, genome[4080 : 4080 + length])
        for line_id, length in enumerate((36, 41, 150))
    ]
    edge_case_reads = [
        reads[0],
        (0, reads[1][1].lower()),
        (3, None),
        (4, ""),
        (5, prefix + "N"),
        (None, prefix + "T" * 19),
    ]
    reads_df = spark.createDataFrame(
        reads + edge_case_reads, "line_id long, sequence string"
    )
    fasta_rows = [("file", 0, genome), ("file", 1 << 30, None), (None, 0, genome)]
    lines_df = spark.createDataFrame(fasta_rows, SCHEMAS["fasta_lines"])
    spark.sparkContext.setJobGroup(job_group, "counted by the test")
    with settings(spark, {BROADCAST_ROWS.key: broadcast_rows}):
        actual = collect_tuples(kmers.locate_reads(lines_df, reads_df))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert Counter(actual) == Counter(
        [
            (None, 0, 0, None, None),
            *((line_id, 1, 1, "file", 4080) for line_id in (0, 0, 0, 1, 2)),
        ]
    )
    assert 0 < count_shuffle_write_records(spark, job_group) < 1000


def test_locate_reads_returns_no_rows_without_valid_reads(spark):
    reads_df = spark.createDataFrame(
        [(0, "ACGT"), (1, None)], "line_id long, sequence string"
    )
    assert (
        kmers.locate_reads(create_fasta_lines_df(spark, SAMPLE_FASTA), reads_df).count()
        == 0
    )
