"""Test the SequenceFile source and sink for compatibility with Hadoop's writer and reader."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strandfront.cli import main
from strandfront.jobs.sorts import export_records
from strandfront.kernels.sequence_format import (
    COMPRESSIONS,
    Header,
    encode_header,
    encode_records,
    read_split,
)
from strandfront.plans.limits import SECTION_BYTES, settings
from strandfront.sources.records import read_record_tree
from strandfront.sources.sequence_files import (
    read_numbered_records,
    read_sequence_files,
)
from strandfront.sources.tables import SCHEMAS
from tests.support import table_rows, collect_tuples

HADOOP_PACKAGE = "org.apache.hadoop"


def random_records(count):
    rng = random.Random(count)
    return [
        (rng.randbytes(rng.randrange(4)), rng.randbytes(rng.choice([0, 9, 150])) * 2)
        for _ in range(count)
    ]


def save_with_hadoop(
    spark,
    records,
    output_dir,
    compression="none",
    codec="Default",
    classes=("BytesWritable",) * 2,
):
    compress_key = "mapreduce.output.fileoutputformat.compress"
    options = {
        compress_key: str(compression != "none"),
        f"{compress_key}.type": compression.upper(),
    }
    options[f"{compress_key}.codec"], options["io.seqfile.compress.blocksize"] = (
        f"{HADOOP_PACKAGE}.io.compress.{codec}Codec",
        "30000",
    )
    output_format = f"{HADOOP_PACKAGE}.mapreduce.lib.output.SequenceFileOutputFormat"
    writables = (f"{HADOOP_PACKAGE}.io.{name}" for name in classes)
    pair_rdd = spark.sparkContext.parallelize(records, 1)
    pair_rdd.saveAsNewAPIHadoopFile(
        str(output_dir), output_format, *writables, conf=options
    )
    return (output_dir / "part-r-00000").read_bytes()


def read_records(data, split_bytes=1 << 30):
    file, records = pa.BufferReader(data), []
    header = Header.read(file)
    for start in range(0, len(data), split_bytes):
        for count, decode in read_split(file, header, start, start + split_bytes):
            keys, values = decode()
            assert len(keys) == count
            records += zip(keys.to_pylist(), values.to_pylist(), strict=True)
    return records


def encode_sequence_file(batches, compression):
    sync_marker = bytes(range(16))
    batch_columns = (
        (pa.array(column, pa.binary()) for column in zip(*records))
        for records in batches
    )
    chunks = (
        chunk
        for columns in batch_columns
        for chunk in encode_records(*columns, compression, sync_marker)
    )
    return encode_header(compression, sync_marker) + b"".join(chunks)


@pytest.mark.parametrize("compression", COMPRESSIONS[1:])
@pytest.mark.parametrize("codec", ["Default", "Gzip", "BZip2", "Snappy", "Lz4"])
def test_reads_hadoop_compression_codecs(spark, tmp_path, compression, codec):
    records = [
        *random_records(40),
        (b"long", b"".join(b"%d," % i for i in range(120_000))),
        (b"", b""),
    ]
    assert (
        read_records(
            save_with_hadoop(spark, records, tmp_path / "out", compression, codec),
            20_000,
        )
        == records
    )


def test_reads_text_and_null_writables_as_bytes(spark, tmp_path):
    texts = ["", "é", "x" * 127, "y" * 128, "z" * 70_000]
    data = save_with_hadoop(
        spark,
        [(text, None) for text in texts],
        tmp_path / "out",
        classes=("Text", "NullWritable"),
    )
    assert read_records(data) == [(text.encode(), b"") for text in texts]
    with pytest.raises(ValueError, match="bytes or text"):
        read_records(
            save_with_hadoop(
                spark, [(1, 2)], tmp_path / "numbers", classes=("IntWritable",) * 2
            )
        )


@pytest.mark.parametrize("compression", COMPRESSIONS)
def test_file_is_splittable_at_any_byte_offset(compression):
    batches = [random_records(count) for count in (3, 1, 7)]
    data = encode_sequence_file(batches, compression)
    assert all(
        read_records(data, split_bytes) == sum(batches, [])
        for split_bytes in range(1, 200)
    )
    assert read_records(encode_sequence_file([], compression), 7) == []


@pytest.mark.parametrize("compression", COMPRESSIONS)
def test_rejects_truncated_file(compression):
    # The file is corrupted on purpose.
    data = encode_sequence_file([[(b"key", b"value")]], compression)
    for length in [
        *range(len(encode_sequence_file([], compression))),
        *range(len(data) - 23, len(data)),
    ]:
        with pytest.raises(ValueError):
            read_records(data[:length])


def test_reads_and_numbers_large_hadoop_files_across_splits(spark, tmp_path):
    records = random_records(9000)
    for compression in COMPRESSIONS:
        save_with_hadoop(spark, records, tmp_path / compression, compression)
    with settings(spark, {SECTION_BYTES.key: 30_000}):
        scan_df = read_sequence_files(spark, tmp_path, depth=1)
        actual = sorted(collect_tuples(read_numbered_records(spark, tmp_path, depth=1)))
    assert scan_df.rdd.getNumPartitions() > 1
    files = [
        (f"{compression_type}/part-r-00000", compression_type)
        for compression_type in sorted(COMPRESSIONS)
    ]
    assert actual == [
        (*file, position, *record)
        for file in files
        for position, record in enumerate(records)
    ]


def test_hadoop_reads_files_written_by_multiple_tasks(spark, tmp_path, tiny_limits):
    records = random_records(150)
    rows = [
        (0, compression, "_a b/%", 7 * i, *record)
        for compression in COMPRESSIONS
        for i, record in enumerate(records)
    ]
    export_records(
        spark.createDataFrame(rows[::-1], SCHEMAS["sort_records"]),
        tmp_path / "out",
        compression="side",
    )
    for compression in COMPRESSIONS:
        assert (
            spark.sparkContext.sequenceFile(
                f"{tmp_path}/out/0/{compression}", minSplits=3
            ).collect()
            == records
        )
    assert sorted(collect_tuples(read_record_tree(spark, tmp_path / "out"))) == sorted(
        (job, side, name, position // 7, *record, side)
        for job, side, name, position, *record in rows
    )


def test_cli_round_trips_records_and_rejects_non_sequence_files(
    spark, awkward_tables, tmp_path, capsys
):
    assert (
        main(
            [
                "export-records",
                awkward_tables,
                f"{tmp_path}/files",
                "--compression",
                "block",
            ]
        )
        == 0
    )
    assert (
        main(["load-records", f"{tmp_path}/files", f"{tmp_path}/table", "--depth", "2"])
        == 0
    )
    assert len(pq.read_table(tmp_path / "table")) == len(
        table_rows(awkward_tables, "sort_records")
    )
    (tmp_path / "files/notes.txt").write_text("no records here")
    assert main(["load-records", f"{tmp_path}/files", f"{tmp_path}/refused"]) == 2
    assert "notes.txt: it does not start as a SequenceFile" in capsys.readouterr().err
