"""An adaptive grid over each group's objective space."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandfront.functions.vectors import grid_cell
from strandfront.operators.extremes import with_objective_bounds
from strandfront.plans.groups import Grouping, Groups, grouping_keys

BISECTIONS = 5


def with_grid_cell(
    df: DataFrame, by: Grouping, bisections: int = BISECTIONS
) -> DataFrame:
    """Add each row's grid ``cell``, found by repeatedly bisecting the group's range in every objective."""
    cell_expr = grid_cell("objectives", "_low", "_high", bisections)
    return with_objective_bounds(df, by).selectExpr(*df.columns, f"{cell_expr} AS cell")


def cell_counts(df: DataFrame, by: Grouping) -> DataFrame:
    """Return the row count ``n_rows`` of each occupied ``cell`` in each group."""
    return df.groupBy(*grouping_keys(by), "cell").agg(expr("count(*) AS n_rows"))


def grid_density(
    df: DataFrame, by: Grouping, bisections: int = BISECTIONS
) -> DataFrame:
    """Return ``cell_counts`` with each group's ``n_occupied`` and an ``is_fullest`` flag; ties go to the lowest cell."""
    groups = Groups.of(df, by)
    counts = groups.pin(cell_counts(with_grid_cell(df, groups, bisections), groups))
    with_stats = groups.with_totals(
        counts, n_occupied="count(*)", _fullest="min(struct(-n_rows, cell))"
    )
    return with_stats.withColumn("is_fullest", expr("cell = _fullest.cell")).drop(
        "_fullest"
    )
