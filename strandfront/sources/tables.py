"""Schemas and readers for the Parquet tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string",
    "fasta_lines": "file_name string, byte_offset long, line string",
    "read_lines": "line_id long, line string",
    "posting_lines": "line_id long, origin string, line string",
    "traffic_lines": "line_id long, received_at timestamp_ltz, feed string, line string",
    "sort_records": "job_id long, side string, file_name string, record_pos long, rec_key binary, rec_value binary",
    "study_lines": "file_path string, line_no long, line string",
    "problems": (
        "problem string, encoding string, n_variables int, n_objectives int, lower_limits array<double>, "
        "upper_limits array<double>, sites array<struct<x: double, y: double>>, weight_file string"
    ),
    "problem_formulas": "problem string, objective_formulas array<string>, constraint_formulas array<string>",
    "reference_points": "ref_id long, problem string, objectives array<double>",
    "extra_reference_points": "ref_id long, problem string, objectives array<double>",
    "study_plan": "algorithm string, problem string, run_no long, seed long",
    "front_points": (
        "point_id long, algorithm string, problem string, run_no long, evaluations long, objectives array<double>"
    ),
    "solutions": (
        "solution_id long, problem string, population_id long, variables array<double>, "
        "objectives array<double>, violation double"
    ),
    "trials": "trial_id long, logged_at timestamp_ltz, problem string, objectives array<double>, violation double",
    "candidates": (
        "candidate_id long, problem string, batch_id long, variables array<double>, tour array<int>, bits string"
    ),
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``<table_name>.parquet`` file or folder with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def stream_files(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive at ``path``, oldest first, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table as a stream. The braces turn the path into a glob, so it can also match a single file."""
    return stream_files(spark, f"{folder}/{{{table_name}.parquet}}", table_name)
