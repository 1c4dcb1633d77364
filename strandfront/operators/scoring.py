"""Scoring of candidate designs. Designs that do not match their problem's encoding are dropped."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    expr,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)
from pyspark.sql.types import IntegerType

from strandfront.functions.binary import count_ones, is_bit_string, bits_to_unsigned_int
from strandfront.functions.dominance import total_violation, violated_count
from strandfront.functions.formulas import Formulas
from strandfront.functions.vectors import is_finite_vector, is_within_bounds
from strandfront.kernels.coverage import (
    MAX_ANTENNAS,
    MAX_UNCOVERED_PCT,
    TERRAIN_SIDE,
    covered_cells,
)
from strandfront.operators.duplicates import drop_near_duplicates
from strandfront.operators.skyline import skyline
from strandfront.plans.groups import Grouping, join_group_summary
from strandfront.plans.lineage import checkpoint

BITS_PER_REAL = 30
HAS_BOUNDS = "lower_limits IS NOT NULL AND upper_limits IS NOT NULL"


def filter_within_bounds(designs_df: DataFrame, problems: DataFrame) -> DataFrame:
    """Return the designs whose ``variables`` lie within their problem's bounds."""
    joined_df = designs_df.join(
        problems.select("problem", "lower_limits", "upper_limits"), "problem"
    )
    return joined_df.filter(
        is_within_bounds("variables", "lower_limits", "upper_limits")
    ).select(*designs_df.columns)


def real_designs(
    candidates_df: DataFrame, problems: DataFrame, bits_per_real: int = BITS_PER_REAL
) -> DataFrame:
    """Return the candidates that represent real-valued ``variables`` within their problem's bounds.

    For problems with the ``binary_real`` encoding, the variables are decoded from the ``bits`` column.
    """
    chunks_sql = f"regexp_extract_all(bits, '[01]{{{bits_per_real}}}', 0)"
    decoded_sql = f"transform({chunks_sql}, (_chunk, _i) -> {_decode_variable(bits_to_unsigned_int('_chunk'), '_i', bits_per_real)})"
    validity_checks = is_bit_string(
        "bits", f"{bits_per_real} * _width"
    ), is_within_bounds("variables", "lower_limits", "upper_limits")
    bounds_df = problems.filter(HAS_BOUNDS).selectExpr(
        "problem",
        "encoding = 'binary_real' AS _coded",
        "n_variables AS _width",
        "lower_limits",
        "upper_limits",
    )
    return (
        candidates_df.join(bounds_df, "problem")
        .filter(f"IF(_coded, {validity_checks[0]}, {validity_checks[1]})")
        .withColumn("variables", expr(f"IF(_coded, {decoded_sql}, variables)"))
        .select(*candidates_df.columns)
    )


def with_scores(designs_df: DataFrame, formulas: Mapping[str, Formulas]) -> DataFrame:
    """Add the columns of ``with_objectives`` and ``with_violation`` in one projection, with no shuffle or Python UDF."""
    return _with_constraint_totals(with_objectives(designs_df, formulas), formulas)


def with_objectives(
    designs_df: DataFrame, formulas: Mapping[str, Formulas]
) -> DataFrame:
    """Add ``objectives``, computed from the formulas of each design's problem."""
    return _filter_by_variable_count(designs_df, formulas).withColumn(
        "objectives", formula_values(formulas, "objectives")
    )


def with_violation(
    designs_df: DataFrame, formulas: Mapping[str, Formulas]
) -> DataFrame:
    """Add ``n_violated`` and the total ``violation`` of the constraints of each design's problem."""
    return _with_constraint_totals(
        _filter_by_variable_count(designs_df, formulas), formulas
    )


def non_dominated_designs(
    designs_df: DataFrame,
    formulas: Mapping[str, Formulas],
    by: Grouping,
    id_column: str,
) -> DataFrame:
    """Score designs and return each group's non-dominated ones, keeping the lowest id among near-duplicates."""
    finite_df = with_scores(designs_df, formulas).filter(
        is_finite_vector("objectives", "array_size(objectives)")
    )
    return drop_near_duplicates(skyline(finite_df, by), by, id_column)


def decode_binary_reals(
    designs_df: DataFrame, problems: DataFrame, bits_per_real: int = BITS_PER_REAL
) -> DataFrame:
    """Return one row per design and variable, with its integer ``code`` and ``decoded`` real value."""
    binary_real_problems_df = problems.filter(
        f"encoding = 'binary_real' AND {HAS_BOUNDS}"
    )
    return (
        designs_df.join(binary_real_problems_df, "problem")
        .filter(is_bit_string("bits", f"{bits_per_real} * n_variables"))
        .selectExpr(
            "*",
            f"posexplode(regexp_extract_all(bits, '[01]{{{bits_per_real}}}', 0)) AS (variable_no, chunk)",
        )
        .withColumn("code", expr(bits_to_unsigned_int("chunk")))
        .withColumn(
            "decoded", expr(_decode_variable("code", "variable_no", bits_per_real))
        )
        .select("candidate_id", "variable_no", "code", "decoded")
    )


def bit_counts(designs_df: DataFrame, problems: DataFrame) -> DataFrame:
    """Return ``n_ones`` for every design with the ``binary`` encoding, and its negation as the ``objective``.

    ``is_best`` flags one design per problem. Ties go to the lowest id.
    """
    counts_df = (
        designs_df.join(problems.filter("encoding = 'binary'"), "problem")
        .filter(is_bit_string("bits", "n_variables"))
        .selectExpr("candidate_id", "problem", f"{count_ones('bits')} AS n_ones")
        .selectExpr("*", "-n_ones AS objective")
    )
    best_df = counts_df.groupBy("problem").agg(
        expr("min(struct(objective, candidate_id)).candidate_id AS best")
    )
    return join_group_summary(counts_df, best_df, ["problem"]).selectExpr(
        *counts_df.columns, "candidate_id = best AS is_best"
    )


def tour_lengths(designs_df: DataFrame, problems: DataFrame) -> DataFrame:
    """Return the ``tour_length`` of every tour that visits each site once, rounding each leg to the nearest integer.

    ``is_shortest`` flags one tour per problem. Ties go to the lowest id.
    """
    leg_length_sql = (
        "floor(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) + 0.5D)"
    )
    legs_sql = f"zip_with(stops, array_append(slice(stops, 2, size(stops)), stops[0]), (a, b) -> {leg_length_sql})"
    lengths_df = checkpoint(
        designs_df.filter("tour IS NOT NULL")
        .join(
            problems.filter("encoding = 'permutation' AND size(sites) > 0"), "problem"
        )
        .filter("sort_array(tour) = sequence(0, size(sites) - 1)")
        .selectExpr("*", "transform(tour, site -> sites[site]) AS stops")
        .selectExpr(
            "candidate_id",
            "problem",
            f"aggregate({legs_sql}, 0L, (total, leg) -> total + leg) AS tour_length",
        )
    )
    shortest_df = lengths_df.groupBy("problem").agg(
        expr("min(struct(tour_length, candidate_id)).candidate_id AS best")
    )
    return join_group_summary(lengths_df, shortest_df, ["problem"]).selectExpr(
        *lengths_df.columns, "candidate_id = best AS is_shortest"
    )


def antenna_coverage(designs_df: DataFrame, problems: DataFrame) -> DataFrame:
    """Score antenna placements, encoded as one bit per site, by ``n_sites`` used and the terrain left uncovered."""

    @arrow_udf(IntegerType())
    def count_covered_cells(xs: pa.Array, ys: pa.Array) -> pa.Array:
        antennas = (
            array.to_numpy()
            for array in (xs.value_parent_indices(), xs.flatten(), ys.flatten())
        )
        return pa.array(covered_cells(*antennas, len(xs)))

    constraints_sql = f"array({MAX_UNCOVERED_PCT} - uncovered_pct, {MAX_ANTENNAS} - n_sites) AS constraints"
    placements_df = (
        designs_df.join(problems.filter("encoding = 'site_choice'"), "problem")
        .filter(is_bit_string("bits", "array_size(sites)"))
        .selectExpr(
            "*",
            "filter(arrays_zip(sites, split(bits, '')), site -> site['1'] = '1').sites AS chosen",
        )
        .withColumns(
            {
                "n_sites": expr(count_ones("bits")),
                "covered_cells": count_covered_cells("chosen.x", "chosen.y"),
            }
        )
        .select("candidate_id", "problem", "n_sites", "covered_cells")
        .selectExpr(
            "*", f"100 - 100D * covered_cells / {TERRAIN_SIDE**2} AS uncovered_pct"
        )
        .selectExpr("*", constraints_sql)
    )
    return _summarize_constraints(placements_df)


def formula_values(formulas: Mapping[str, Formulas], formula_name: str) -> Column:
    """Evaluate the named formula of each design's ``problem``, where ``variables`` has the expected length."""
    case_expr = when(lit(False), expr("cast(NULL AS array<double>)"))
    for problem, formula in formulas.items():
        variables = [f"variables[{i}]" for i in range(formula.n_variables)]
        condition = (col("problem") == problem) & (
            array_size("variables") == formula.n_variables
        )
        case_expr = case_expr.when(
            condition, F.array(*formula.values(formula_name, variables))
        )
    # Unmatched rows get no values. The lambda also disables whole-stage codegen, so Spark generates one method per
    # problem instead of a single method that would be too large to compile.
    return case_expr.otherwise(expr("filter(variables, _x -> false)"))


def variable_count(formulas: Mapping[str, Formulas]) -> Column:
    """Return the number of variables in the formulas of each row's ``problem``, or null if it has no formulas."""
    counts_by_problem = map_from_arrays(
        lit(list(formulas)), lit([formula.n_variables for formula in formulas.values()])
    )
    return try_element_at(counts_by_problem, "problem") if formulas else lit(None)


def _decode_variable(code: str, variable_no: str, bits_per_real: int) -> str:
    low = f"get(lower_limits, {variable_no})"
    high = f"get(upper_limits, {variable_no})"
    return f"{low} + {code} * ({high} - {low}) / {2**bits_per_real - 1}"


def _filter_by_variable_count(
    designs_df: DataFrame, formulas: Mapping[str, Formulas]
) -> DataFrame:
    """Return the designs whose variable count matches their problem's formulas."""
    return designs_df.filter(array_size("variables") == variable_count(formulas))


def _with_constraint_totals(
    designs_df: DataFrame, formulas: Mapping[str, Formulas]
) -> DataFrame:
    return _summarize_constraints(
        designs_df.withColumn("constraints", formula_values(formulas, "constraints"))
    )


def _summarize_constraints(designs_df: DataFrame) -> DataFrame:
    summary_exprs = (
        f"{total_violation('constraints')} AS violation",
        f"{violated_count('constraints')} AS n_violated",
    )
    return designs_df.selectExpr("*", *summary_exprs).drop("constraints")
