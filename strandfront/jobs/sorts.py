"""Sort jobs and sort validation. The latest validation results are persisted to a folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from strandfront.arguments import require_positive
from strandfront.operators.sort_checks import (
    hash_partitioner,
    record_differences,
    validation_report,
)
from strandfront.plans.groups import join_group_summary
from strandfront.plans.lineage import store
from strandfront.sinks.files import file_path
from strandfront.sinks.records import write_sequence_files
from strandfront.sinks.tables import StoredTable
from strandfront.sources.records import read_sort_side, read_sorted_jobs
from strandfront.storage import publishing


class FaultySort(RuntimeError):
    """Raised when sort output does not match its input, is out of order or is incorrectly partitioned."""


def sort_records(records: DataFrame, output: str, n_files: int) -> DataFrame:
    """Sort the input records of job 0 into ``n_files`` SequenceFiles directly under ``output``; see ``sort_jobs``."""
    require_positive(n_files=n_files)
    file_counts = records.sparkSession.sql(f"SELECT 0L AS job_id, {n_files} AS n_files")
    with publishing(records.sparkSession, output) as staging:
        _write_sorted(records, file_counts, staging)
        _validate_sorted_output(
            records,
            read_sort_side(records.sparkSession, staging, "output"),
            file_counts,
            staging,
        )
    return read_sort_side(records.sparkSession, output, "output")


def sort_jobs(records: DataFrame, file_counts: DataFrame, output: str) -> DataFrame:
    """Sort each job's input records into ``<job_id>/part-NNNNN`` files, including files for empty partitions.

    ``file_counts`` gives each job's ``n_files``. The files are read back, validated and returned, and the report is
    saved in ``_validation``. If any job fails validation, ``FaultySort`` is raised and nothing is
    published. Fails if ``output`` already exists.
    """
    with publishing(records.sparkSession, output) as staging:
        _write_sorted(records, file_counts, staging, "job_id")
        _validate_sorted_output(
            records,
            read_sorted_jobs(records.sparkSession, staging),
            file_counts,
            staging,
        )
    return read_sorted_jobs(records.sparkSession, output)


def export_records(
    records: DataFrame, output: str, compression: str = "'none'"
) -> None:
    """Write records to SequenceFiles at ``<job_id>/<side>/<file_name>``, each ordered by ``record_pos``.

    ``compression`` is a SQL expression over the three path columns. Fails if ``output`` already exists.
    """
    file_exprs = (
        file_path("job_id", "side", "file_name"),
        f"{compression} AS compression",
    )
    output_records = records.selectExpr(
        *file_exprs, "record_pos", "rec_key", "rec_value"
    )
    with publishing(records.sparkSession, output) as staging:
        write_sequence_files(
            output_records,
            records.selectExpr(*file_exprs).distinct(),
            staging,
            ["record_pos"],
        )


def write_validation_report(records: DataFrame, folder: str) -> DataFrame:
    """Overwrite the stored ``validation_report`` and return the new report."""
    return _overwrite_table(validation_report(records), f"{folder}/statistics")


def write_record_differences(records: DataFrame, folder: str) -> DataFrame:
    """Overwrite the stored ``record_differences`` and return the new differences."""
    return _overwrite_table(record_differences(records), f"{folder}/differences")


def validate(records: DataFrame, folder: str, deep: bool = False) -> bool:
    """Write the validation report, plus the record differences if ``deep``, and return whether all jobs passed."""
    failures = [write_validation_report(records, folder).filter("NOT passed")]
    if deep:
        failures.append(write_record_differences(records, folder))
    return all(df.isEmpty() for df in failures)


def _write_sorted(
    records: DataFrame, file_counts: DataFrame, folder: str, *subfolders: str
) -> None:
    partitioned = join_group_summary(
        records.filter("side = 'input'"), file_counts, ["job_id"]
    ).select(
        "job_id",
        hash_partitioner(col("rec_key"), col("n_files")).alias("file_no"),
        struct("file_name", "record_pos").alias("origin"),
        "rec_key",
        "rec_value",
    )
    files = file_counts.selectExpr(
        "job_id", "explode(sequence(0, n_files - 1)) AS file_no"
    )
    file_exprs = (
        file_path(*subfolders, "format_string('part-%05d', file_no)"),
        "'none' AS compression",
    )
    output_records = store(
        partitioned.selectExpr(*file_exprs, "origin", "rec_key", "rec_value")
    )
    write_sequence_files(
        output_records, files.selectExpr(*file_exprs), folder, ["rec_key", "origin"]
    )


def _validate_sorted_output(
    records: DataFrame, output_records: DataFrame, file_counts: DataFrame, folder: str
) -> None:
    report = validation_report(
        records.filter("side = 'input'").unionByName(output_records), counts=file_counts
    )
    for failed_job in (
        _overwrite_table(report, f"{folder}/_validation").filter("NOT passed").take(1)
    ):
        raise FaultySort(
            f"the sorted files do not match their input: {failed_job.asDict()}"
        )


def _overwrite_table(df: DataFrame, folder: str) -> DataFrame:
    table = StoredTable(df.sparkSession, folder, df.schema.toNullable().toDDL())
    table.replace(table.next_version(), df)
    return table.read()
