"""Crowding distance: how isolated each solution is within its front."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandfront.functions.dominance import CONSTRAINED_CRITERIA
from strandfront.functions.vectors import vector_sum
from strandfront.operators.ranking import with_front_rank
from strandfront.plans.groups import Grouping, Groups
from strandfront.plans.ordering import lead_value, lag_value, with_window_columns
from strandfront.plans.tasks import spread


def with_crowding(df: DataFrame, by: Grouping, id_column: str) -> DataFrame:
    """Add the ``crowding`` distance, treating each group as a single front.

    For each objective, rows are sorted by value and id. The boundary rows get infinity; the others get the gap
    between their neighbors divided by the range, or 0 if the range is zero. The results are summed over objectives.
    """
    normalized_gap = (
        "IF(_link.before IS NULL OR _link.after IS NULL, double('Infinity'), "
        "coalesce(try_divide(_link.after - _link.before, _link.span), 0D))"
    )
    with_neighbors = with_adjacent_rows(df, Groups.of(df, by), id_column, "_value")
    return with_neighbors.withColumn(
        "crowding", expr(vector_sum(f"transform(_links, _link -> {normalized_gap})"))
    ).drop("_links")


def with_rank_and_crowding(
    df: DataFrame, by: Grouping, id_column: str, criteria: str = CONSTRAINED_CRITERIA
) -> DataFrame:
    """Add ``front_rank`` and the ``crowding`` distance within each group and rank."""
    groups = Groups.of(df, by)
    ranked = groups.pin(with_front_rank(df, groups, criteria))
    return with_crowding(
        ranked, groups.within("front_rank").remeasured(ranked), id_column
    )


def with_adjacent_rows(
    df: DataFrame,
    groups: Groups,
    id_column: str,
    neighbor_expr: str,
    *extra_columns: str,
) -> DataFrame:
    """Add ``_links``: for each objective, its range (``span``) and the neighbors ``before`` and ``after`` the row.

    Each neighbor is represented by the SQL expression ``neighbor_expr``, which can reference the neighbor's id,
    its ``_value`` for that objective and ``extra_columns``.
    """
    keys = groups.keys
    if groups.oversized is None:
        # Repartition up front so that the windows and the final aggregation share one shuffle.
        df = spread(df, *keys)
    exploded = df.selectExpr(
        "*", "posexplode(objectives) AS (_axis, _value)"
    ).selectExpr(
        *keys,
        id_column,
        *extra_columns,
        "_axis",
        "_value",
        f"IF(_axis = 0, struct({', '.join(df.columns)}), NULL) AS _row",
    )
    axis_groups = groups.within("_axis")
    with_neighbors = with_window_columns(
        axis_groups.with_totals(exploded, _least="min(_value)", _most="max(_value)"),
        axis_groups,
        ["_value", id_column],
        _before=lag_value(neighbor_expr),
        _after=lead_value(neighbor_expr),
    )
    link_expr = (
        "struct(_axis, _most - _least AS span, _before AS before, _after AS after)"
    )
    return (
        with_neighbors.groupBy(*keys, id_column)
        .agg(
            expr("any_value(_row, true) AS _row"),
            expr(f"sort_array(collect_list({link_expr})) AS _links"),
        )
        .select("_row.*", "_links")
    )
