"""Validation of sort jobs from rows of ``job_id``, ``side``, ``file_name``, ``record_pos`` and a binary record.

Records a job read have side ``input``. Records it wrote have side ``output`` and are in files named
``part-`` followed by five digits.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from strandfront.functions.binary import byte_hash
from strandfront.plans.groups import join_group_summary
from strandfront.plans.ordering import (
    lag_value,
    with_window_columns_by_position,
    sum_before,
)

Partitioner = Callable[[Column, Column], Column]

_IS_OUTPUT = r"(side = 'output' AND file_name RLIKE r'\Apart-[0-9]{5}\z')"
_IS_RECORD = f"side = 'input' OR {_IS_OUTPUT}"
_FILE_KEYS = ["job_id", "file_name"]


def hash_partitioner(key: Column, n_files: Column) -> Column:
    """Return the default partition of a key: its hash with the sign bit cleared, modulo the file count."""
    return byte_hash(key).bitwiseAND(0x7FFFFFFF) % n_files


def file_counts(records_df: DataFrame) -> DataFrame:
    """Count the output files of each job as ``n_files``, defaulting to 1 if it wrote none."""
    file_count_sql = f"count(DISTINCT IF({_IS_OUTPUT}, file_name, NULL))"
    return records_df.groupBy("job_id").agg(
        expr(f"int(greatest({file_count_sql}, 1)) AS n_files")
    )


def sorted_contents(records_df: DataFrame) -> DataFrame:
    """Return the distinct output records of each file with ``n_copies`` and ``key_pos``.

    ``key_pos`` is the number of records in the file before the first occurrence of the key.
    """
    output_df = records_df.filter(_IS_OUTPUT)
    key_columns = [*_FILE_KEYS, "rec_key"]
    positions_df = with_window_columns_by_position(
        output_df.select(*key_columns, "record_pos"),
        _FILE_KEYS,
        "record_pos",
        place=sum_before("1"),
    )
    distinct_df = output_df.groupBy(*key_columns, "rec_value").agg(
        expr("count(*) AS n_copies")
    )
    return join_group_summary(
        distinct_df,
        positions_df.groupBy(*key_columns).agg(expr("min(place) AS key_pos")),
        key_columns,
    )


def file_statistics(records_df: DataFrame) -> DataFrame:
    """Return the record count, byte size, checksum, key range and ``follows_previous`` flag of each output file."""
    aggregations = (
        "count(*) AS n_records",
        "sum(size) AS n_bytes",
        "bit_xor(hash) AS checksum",
        "min(rec_key) AS min_key",
        "max(rec_key) AS max_key",
    )
    # Five-digit file numbers cap the files per job, which bounds the size of this window partition.
    follows_previous_sql = "coalesce(min_key >= lag(max_key) OVER (PARTITION BY job_id ORDER BY file_name), true)"
    file_stats_df = (
        _with_size_and_hash(records_df.filter(_IS_OUTPUT))
        .groupBy(*_FILE_KEYS)
        .agg(*map(expr, aggregations))
    )
    return file_stats_df.withColumn("follows_previous", expr(follows_previous_sql))


def order_violations(records_df: DataFrame) -> DataFrame:
    """Return the output records whose key is less than the previous key in the same file."""
    keys_df = records_df.filter(_IS_OUTPUT).select(*_FILE_KEYS, "record_pos", "rec_key")
    return (
        with_window_columns_by_position(
            keys_df,
            _FILE_KEYS,
            "record_pos",
            before=lag_value("struct(record_pos, rec_key)"),
        )
        .filter("rec_key < before.rec_key")
        .selectExpr(
            *keys_df.columns,
            "before.record_pos AS previous_pos",
            "before.rec_key AS previous_key",
        )
    )


def partition_violations(
    records_df: DataFrame,
    partitioner: Partitioner = hash_partitioner,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the output records that are not in the file to which ``partitioner`` assigns their key.

    Empty files cannot be inferred from the records, so pass each job's ``n_files`` as ``counts`` if there may be any.
    """
    output_df = records_df.filter(_IS_OUTPUT)
    return (
        join_group_summary(
            output_df, file_counts(output_df) if counts is None else counts, ["job_id"]
        )
        .select(
            *_FILE_KEYS,
            "record_pos",
            "n_files",
            expr("try_cast(substr(file_name, 6) AS int) AS actual_file"),
            partitioner(col("rec_key"), col("n_files")).alias("expected_file"),
        )
        .filter("actual_file != expected_file")
    )


def validation_report(
    records_df: DataFrame,
    partitioner: Partitioner = hash_partitioner,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Report each job's input and output record counts, bytes and checksums, violation counts and ``passed`` flag."""
    metrics = {"records": "count(*)", "bytes": "sum(size)", "checksum": "bit_xor(hash)"}
    aggregations = (
        expr(f"coalesce({sql} FILTER (WHERE side = '{side}put'), 0) AS {side}_{name}")
        for name, sql in metrics.items()
        for side in ("in", "out")
    )
    report_df = (
        _with_size_and_hash(records_df.filter(_IS_RECORD))
        .groupBy("job_id")
        .agg(*aggregations)
    )
    misplaced_df = partition_violations(records_df, partitioner, counts)
    violations = {
        "n_unsorted": order_violations(records_df),
        "n_misplaced": misplaced_df,
    }
    for name, violations_df in violations.items():
        report_df = report_df.join(
            violations_df.groupBy("job_id").agg(expr(f"count(*) AS {name}")),
            "job_id",
            "left",
        )
    conditions = [
        *(f"in_{name} = out_{name}" for name in metrics),
        *(f"{name} = 0" for name in violations),
    ]
    return report_df.fillna(0, list(violations)).withColumn(
        "passed", expr(" AND ".join(conditions))
    )


def record_differences(records_df: DataFrame) -> DataFrame:
    """Return the records whose input and output counts differ, including any that cancel out in the XOR checksum."""
    return (
        records_df.filter(_IS_RECORD)
        .groupBy("job_id", "rec_key", "rec_value")
        .agg(
            expr("count_if(side = 'input') AS n_input"),
            expr("count_if(side = 'output') AS n_output"),
        )
        .filter("n_input != n_output")
    )


def _with_size_and_hash(records_df: DataFrame) -> DataFrame:
    size = expr("bigint(length(rec_key)) + length(rec_value)")
    return records_df.withColumns(
        {"size": size, "hash": byte_hash("rec_key").bitwiseXOR(byte_hash("rec_value"))}
    )
