"""Readers for sort job input and output folders, which contain SequenceFiles with binary keys and values."""

from pyspark.sql import DataFrame, SparkSession

from strandfront.sources.sequence_files import (
    read_numbered_records,
    read_sequence_files,
)
from strandfront.sources.text_files import decode_path_segment

_RECORD_COLUMNS = ("record_pos", "rec_key", "rec_value")


def read_sort_folders(
    spark: SparkSession, sort_input: str, sort_output: str, job_id: int = 0
) -> DataFrame:
    """Read both folders of a sort job, setting ``side`` to ``input`` or ``output``."""
    input_df = read_sort_side(spark, sort_input, "input", job_id)
    return input_df.union(read_sort_side(spark, sort_output, "output", job_id))


def read_sort_side(
    spark: SparkSession, folder: str, side: str, job_id: int = 0
) -> DataFrame:
    """Read the records in a folder, tagged with the given ``job_id`` and ``side``."""
    metadata_exprs = f"{job_id}L AS job_id", f"'{side}' AS side", "path AS file_name"
    return read_sequence_files(spark, folder).selectExpr(
        *metadata_exprs, *_RECORD_COLUMNS
    )


def read_sorted_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<job_id>/<file_name>`` files as the output side of each job."""
    metadata_exprs = (
        f"bigint({_path_segment_expr(1)}) AS job_id",
        "'output' AS side",
        f"{_path_segment_expr(2)} AS file_name",
    )
    return read_sequence_files(spark, folder, depth=1).selectExpr(
        *metadata_exprs, *_RECORD_COLUMNS
    )


def read_record_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<job_id>/<side>/<file_name>`` files, including each record's ``record_no`` and ``compression``."""
    metadata_exprs = (
        f"bigint({_path_segment_expr(1)}) AS job_id",
        f"{_path_segment_expr(2)} AS side",
        f"{_path_segment_expr(3)} AS file_name",
    )
    records = read_numbered_records(spark, folder, depth=2)
    return records.selectExpr(
        *metadata_exprs, "record_no", "rec_key", "rec_value", "compression"
    )


def _path_segment_expr(position: int) -> str:
    return decode_path_segment(f"split_part(path, '/', {position})")
