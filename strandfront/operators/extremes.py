"""Minimum and maximum objective values within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from strandfront.functions.dominance import MARGIN_FACTOR
from strandfront.plans.groups import Grouping, join_group_summary, grouping_keys


def objective_bounds(df: DataFrame, by: Grouping) -> DataFrame:
    """Return each group's per-objective minimum and maximum as the vectors ``_low`` and ``_high``."""
    keys = grouping_keys(by)
    return (
        df.selectExpr(*keys, "posexplode(objectives) AS (axis, value)")
        .groupBy(*keys, "axis")
        .agg(expr("min(value) AS low"), expr("max(value) AS high"))
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(axis, low, high))) AS axes"))
        .selectExpr(*keys, "axes.low AS _low", "axes.high AS _high")
    )


def with_objective_bounds(df: DataFrame, by: Grouping) -> DataFrame:
    """Join each row with the ``objective_bounds`` of its group."""
    return join_group_summary(df, objective_bounds(df, by), by)


def objective_extremes(df: DataFrame, by: Grouping, id_column: str) -> DataFrame:
    """Return the minimum and maximum value per group and objective, with the lowest id that attains each."""
    keys = grouping_keys(by)
    return (
        df.selectExpr(
            *keys,
            f"{id_column} AS id",
            "posexplode(objectives) AS (objective_no, value)",
        )
        .groupBy(*keys, "objective_no")
        .agg(
            expr("min(struct(value, id)) AS best"),
            expr("min(struct(-value AS value, id)) AS worst"),
        )
        .selectExpr(
            *keys,
            "objective_no",
            "best.value AS min_value",
            "best.id AS best_id",
            "-worst.value AS max_value",
            "worst.id AS worst_id",
        )
    )


def filter_near_best(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    factor: float = MARGIN_FACTOR,
    objectives: Sequence[int] | None = None,
) -> DataFrame:
    """For each of ``objectives`` (default: all), keep rows whose ``value`` divided by ``factor`` is at most ``best_value``.

    Rows that attain the best value are always kept and are flagged ``is_best``. Duplicate rows are dropped.
    """
    exploded = with_objective_bounds(df, by).selectExpr(
        "*", "posexplode(objectives) AS (objective_no, value)"
    )
    if objectives is not None:
        exploded = exploded.filter(col("objective_no").isin(*objectives))
    return (
        exploded.selectExpr(
            id_column,
            "objective_no",
            *grouping_keys(by),
            "value",
            "_low[objective_no] AS best_value",
        )
        .withColumn("is_best", expr("value = best_value"))
        .filter(f"is_best OR value / {factor!r}D <= best_value")
        .dropDuplicates([id_column, "objective_no", *grouping_keys(by)])
    )
