"""Readers for the validated input tables shared by several queries.

Group sizes are computed on the raw tables so that only the key columns are scanned.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftleft

from strandfront.operators.indicators import ReferenceFronts
from strandfront.operators.screening import filter_valid_rows
from strandfront.plans.groups import Groups
from strandfront.plans.limits import TASK_ROWS, ConfigLimit
from strandfront.sources.tables import read_table

POPULATION = ("problem", "population_id")


def read_valid_rows(
    spark: SparkSession, folder: str, table_name: str, *columns: str
) -> DataFrame:
    """Read a table and keep the rows whose ``columns`` are valid for their problem."""
    return filter_valid_rows(
        read_table(spark, folder, table_name),
        read_table(spark, folder, "problems"),
        *columns
    )


def read_group_sizes(
    spark: SparkSession,
    folder: str,
    table_name: str,
    keys: tuple[str, ...],
    row_limit: ConfigLimit = TASK_ROWS,
) -> Groups:
    return Groups.of(
        read_table(spark, folder, table_name).filter("problem IS NOT NULL"),
        keys,
        row_limit,
    )


def read_valid_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid trials without deduplicating rows that were logged twice."""
    return read_valid_rows(spark, folder, "trials", "objectives", "violation").drop(
        "logged_at"
    )


def read_deduplicated_trials(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Groups]:
    """Return the valid, deduplicated trials and their grouping by problem."""
    groups = read_group_sizes(spark, folder, "trials", ("problem",))
    return (
        groups.pin(
            read_valid_trials(spark, folder).dropDuplicates(["trial_id", "problem"])
        ),
        groups,
    )


def populations(
    spark: SparkSession,
    folder: str,
    row_limit: ConfigLimit = TASK_ROWS,
    with_variables: bool = False,
) -> tuple[DataFrame, Groups]:
    """Return the solutions with valid objectives and violation, and their grouping by population."""
    solutions_df = read_valid_rows(
        spark, folder, "solutions", "objectives", "violation"
    )
    groups = read_group_sizes(spark, folder, "solutions", POPULATION, row_limit)
    return solutions_df if with_variables else solutions_df.drop("variables"), groups


def front_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_valid_rows(spark, folder, "front_points", "objectives")


def read_combined_reference_fronts(spark: SparkSession, folder: str) -> ReferenceFronts:
    """Union both reference point tables, interleaving their ids to avoid collisions."""
    reference_df, extra_reference_df = (
        read_valid_rows(spark, folder, table_name, "objectives").withColumn(
            "ref_id", shiftleft("ref_id", 1) + table_index
        )
        for table_index, table_name in enumerate(
            ("reference_points", "extra_reference_points")
        )
    )
    return ReferenceFronts(reference_df.unionByName(extra_reference_df))


def read_reference_fronts(spark: SparkSession, folder: str) -> ReferenceFronts:
    return ReferenceFronts(
        read_valid_rows(spark, folder, "reference_points", "objectives")
    )
