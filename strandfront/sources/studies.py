"""Readers and parsers for solver study results, laid out as ``<study>/data/<algorithm>/<problem>/<file>``."""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strandfront.functions.text import (
    parse_decimal,
    parse_decimal_array,
    pushdown_barrier,
)
from strandfront.functions.vectors import is_finite, is_finite_vector
from strandfront.operators.skyline import skyline
from strandfront.sources.text_files import decode_path_segment, read_ordered_lines
from strandfront.storage import qualify_path

SAMPLE_KEY = ("study", "algorithm", "problem", "indicator")
COMPARISON_KEY = ("study", "problem", "indicator")
# Hypervolume is the only indicator for which higher is better.
HIGHER_IS_BETTER = "indicator = 'HV'"

_FOLDER_PATTERN = "[^/]+/data/[^/]+/[^/]+"
_INDICATOR_FILE_PATTERN = rf"r'\A{_FOLDER_PATTERN}/(HV|SPREAD|EPSILON|GD|IGD)\z'"
_VECTOR_FILE_PATTERN = rf"r'\A{_FOLDER_PATTERN}/(FUN|VAR)\.[0-9]{{1,18}}\z'"


def read_study_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the studies under ``root`` as ``file_path`` (relative to ``root``), ``line_no`` and ``line``."""
    depth = (
        urlsplit(qualify_path(spark, root), allow_fragments=False)
        .path.rstrip("/")
        .count("/")
    )
    relative_path_expr = (
        rf"regexp_replace(file_path, r'\A[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/', '')"
    )
    return read_ordered_lines(spark, [root]).selectExpr(
        f"{relative_path_expr} AS file_path", "line_no", "line"
    )


def parse_indicator_lines(lines: DataFrame) -> DataFrame:
    """Parse indicator file lines, adding the ``SAMPLE_KEY`` columns from the path and a ``value`` (null if invalid)."""
    return (
        _with_path_columns(lines, _INDICATOR_FILE_PATTERN, parse_decimal("line"))
        .withColumnRenamed("file", "indicator")
        .selectExpr(
            *lines.columns,
            *SAMPLE_KEY,
            f"IF({is_finite('parsed')}, parsed, NULL) AS value",
        )
    )


def parse_indicator_values(lines: DataFrame) -> DataFrame:
    """Return the ``SAMPLE_KEY`` columns and ``value`` for the valid rows of ``parse_indicator_lines``."""
    return (
        parse_indicator_lines(lines)
        .filter("value IS NOT NULL")
        .select(*SAMPLE_KEY, "value")
    )


def parse_front_lines(lines: DataFrame, problems: DataFrame) -> DataFrame:
    """Parse ``objectives`` from ``FUN.<run>`` files, keeping lines with one finite number per problem objective."""
    fronts = _parse_vector_lines(
        lines.filter("contains(file_path, '/FUN.')"), problems
    ).filter("valid AND is_front")
    return fronts.selectExpr(
        "*", "try_cast(run AS long) AS run_no", "parsed AS objectives"
    )


def parse_fronts(lines: DataFrame, problems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``FUN.<run>`` and ``VAR.<run>`` files, returning the solutions and the rejected lines from both.

    A valid line has one finite number per objective or variable of its problem. A solution's
    ``variables`` column is null if the matching line is missing or rejected.
    """
    vectors = _parse_vector_lines(lines, problems)
    folder_cols = ["study", "algorithm", "problem"]
    variables = vectors.filter("valid AND NOT is_front").selectExpr(
        *folder_cols, "run", "line_no", "parsed AS variables"
    )
    solutions = (
        parse_front_lines(lines, problems)
        .join(variables, [*folder_cols, "run", "line_no"], "left")
        .select(
            "file_path", "line_no", *folder_cols, "run_no", "objectives", "variables"
        )
    )
    reason_expr = "IF(n_objectives IS NULL, 'unknown_problem', 'bad_numbers') AS reason"
    return solutions, vectors.filter("NOT valid").selectExpr(
        *lines.columns, reason_expr
    )


def read_reference_front(
    spark: SparkSession,
    path: str,
    num_objectives: int,
    non_dominated_only: bool = False,
) -> DataFrame:
    """Read a reference front as ``ref_id``, ``objectives`` and an empty ``problem``.

    With ``non_dominated_only``, dominated points are dropped.
    """
    vectors = read_vector_files(spark, [path], num_objectives)
    points = vectors.selectExpr(
        "'' AS problem", "line_no AS ref_id", "vector AS objectives"
    )
    return skyline(points, ["problem"], "objectives") if non_dominated_only else points


def read_vector_files(
    spark: SparkSession, paths: Sequence[str], length: int
) -> DataFrame:
    """Read the lines that contain ``length`` finite numbers as ``file_path``, ``line_no`` and ``vector``.

    Front files, reference fronts and preference vector files all use this format.
    """
    return parse_vectors(read_ordered_lines(spark, paths), length)


def parse_vectors(lines: DataFrame, length: int) -> DataFrame:
    """Like ``read_vector_files``, for lines that are already loaded."""
    parsed_df = lines.selectExpr(
        "file_path", "line_no", pushdown_barrier(vector=parse_decimal_array("line"))
    )
    return parsed_df.filter(is_finite_vector("vector", str(length)))


def read_population_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read solutions from ``<problem>/FUN.<population_id>`` files and the matching ``VAR`` files."""
    return (
        read_ordered_lines(spark, [folder])
        .selectExpr(
            f"""{decode_path_segment("split_part(file_path, '/', -2)")} AS problem""",
            "bigint(substring_index(file_path, '.', -1)) AS population_id",
            "line_no",
            "startswith(substring_index(file_path, '/', -1), 'FUN') AS is_front",
            f"{parse_decimal_array('line')} AS numbers",
        )
        .groupBy("problem", "population_id", "line_no")
        .agg(
            expr("any_value(numbers) FILTER (WHERE is_front) AS objectives"),
            expr("any_value(numbers) FILTER (WHERE NOT is_front) AS variables"),
        )
    )


def _parse_vector_lines(lines: DataFrame, problems: DataFrame) -> DataFrame:
    return (
        _with_path_columns(lines, _VECTOR_FILE_PATTERN, parse_decimal_array("line"))
        .selectExpr(
            "*", "substr(file, 5) AS run", "startswith(file, 'FUN') AS is_front"
        )
        .join(
            problems.select("problem", "n_objectives", "n_variables"), "problem", "left"
        )
        .withColumn(
            "valid",
            expr(is_finite_vector("parsed", "IF(is_front, n_objectives, n_variables)")),
        )
    )


def _with_path_columns(
    lines: DataFrame, path_pattern: str, parse_expr: str
) -> DataFrame:
    """Filter to files matching ``path_pattern``, adding the path segment columns and ``parse_expr`` as ``parsed``."""
    positions = {"study": 0, "algorithm": 2, "problem": 3, "file": 4}
    return (
        lines.filter(f"file_path RLIKE {path_pattern}")
        .selectExpr(
            "*", pushdown_barrier(segments="split(file_path, '/')", parsed=parse_expr)
        )
        .selectExpr(
            "*",
            *(
                f"get(segments, {position}) AS {name}"
                for name, position in positions.items()
            ),
        )
    )
