"""Selection operators that choose the surviving solutions of a population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    desc,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from strandfront.arguments import require_positive
from strandfront.functions.dominance import CONSTRAINED_CRITERIA, sort_order
from strandfront.functions.vectors import distance
from strandfront.kernels.survival import (
    diverse_picks,
    stepwise_survivors,
    strength_survivors,
)
from strandfront.operators.crowding import with_rank_and_crowding
from strandfront.operators.ranking import with_front_rank
from strandfront.operators.strength import with_strength_fitness
from strandfront.operators.thinning import truncate_by_crowding, truncate_by_density
from strandfront.plans.groups import Grouping, Groups, grouping_keys
from strandfront.plans.lineage import broadcast_if_small, checkpoint
from strandfront.plans.ordering import (
    Order,
    window_across_blocks,
    first_rows,
    numbered,
    sum_before,
)
from strandfront.plans.tasks import extend_groups


def with_row_numbers(
    df: DataFrame, by: Grouping, id_column: str, **orders: Order
) -> DataFrame:
    """Add a 1-based row number within each group for every named ordering, breaking ties by lowest id."""
    groups = Groups.of(df, by)
    for name, order in orders.items():
        df = numbered(df, groups, [*order, id_column], name, start=1)
    return df


def select_best(
    df: DataFrame, by: Grouping, id_column: str, order: Order, keep: int = 1
) -> DataFrame:
    """Return the first ``keep`` rows of each group sorted by ``order``, breaking ties by lowest id."""
    return first_rows(df, by, [*order, id_column], keep)


def select_worst(
    df: DataFrame, by: Grouping, id_column: str, order: Order, keep: int = 1
) -> DataFrame:
    """Return the last ``keep`` rows of each group in ascending ``order``, breaking ties by lowest id."""
    return select_best(df, by, id_column, [desc(column) for column in order], keep)


def best_and_worst(
    df: DataFrame, by: Grouping, id_column: str, **orders: Order
) -> DataFrame:
    """Return ``best_id`` and ``worst_id`` per group and named ``ordering``, breaking ties by lowest id for both.

    The orderings must be ascending. All of them are evaluated in a single aggregation.
    """
    row_id = col(id_column)

    def build_extremes(name: str, order: Order) -> Column:
        best = min_by(row_id, struct(*order, row_id))
        worst = max_by(row_id, struct(*order, bitwise_not(row_id)))
        return struct(
            lit(name).alias("ordering"), best.alias("best_id"), worst.alias("worst_id")
        )

    extremes_df = df.groupBy(*grouping_keys(by)).agg(
        array(*(build_extremes(*item) for item in orders.items())).alias("_ends")
    )
    return extremes_df.select(*grouping_keys(by), inline("_ends"))


def select_by_rank_and_crowding(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    keep: int,
    criteria: str = CONSTRAINED_CRITERIA,
) -> DataFrame:
    """Select ``keep`` rows per group by front rank, then by largest crowding distance (computed only once)."""
    groups = Groups.of(df, by)
    scored_df = with_rank_and_crowding(df, groups, id_column, criteria)
    return select_best(scored_df, groups, id_column, sort_order("rank_crowding"), keep)


def select_by_stepwise_crowding(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    keep: int,
    criteria: str = CONSTRAINED_CRITERIA,
) -> DataFrame:
    """Select whole fronts while they fit, then truncate the next, recomputing crowding after each removal."""
    require_positive(keep=keep)
    groups = Groups.of(df, by)
    keys = list(groups.keys)

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        def mark_survivors(criteria, objectives):
            return stepwise_survivors(criteria, objectives, keep)

        added_schema = "front_rank long, _kept boolean"
        flagged_df = extend_groups(
            small_df,
            keys,
            mark_survivors,
            [criteria, "objectives"],
            added_schema,
            id_column,
        )
        return flagged_df.filter("_kept").drop("_kept")

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        front_keys = [*keys, "front_rank"]
        ranked_df = checkpoint(
            with_front_rank(large_df, groups, criteria).filter(f"front_rank < {keep}")
        )
        quotas_df = (
            window_across_blocks(
                ranked_df.groupBy(*front_keys).count(),
                keys,
                "front_rank",
                ahead=sum_before("count"),
            )
            .selectExpr(*front_keys, f"{keep} - ahead AS _quota")
            .filter("_quota > 0")
        )
        return truncate_by_crowding(
            ranked_df.join(quotas_df, front_keys), front_keys, id_column, "_quota"
        ).drop("_quota")

    return groups.split(df, process_small_groups, process_large_groups)


def select_by_strength(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    keep: int,
    criteria: str = CONSTRAINED_CRITERIA,
) -> DataFrame:
    """Select the rows with the lowest strength fitness, truncating by density if too many are non-dominated."""
    require_positive(keep=keep)
    groups = Groups.of(df, by)
    keys = list(groups.keys)

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        def mark_survivors(criteria, objectives):
            fitness, keep_mask = strength_survivors(criteria, objectives, keep)
            return fitness < 1, keep_mask

        added_schema = "undominated boolean, _kept boolean"
        flagged_df = extend_groups(
            small_df,
            keys,
            mark_survivors,
            [criteria, "objectives"],
            added_schema,
            id_column,
        )
        return flagged_df.filter("_kept").drop("_kept")

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        scored_df = with_strength_fitness(large_df, keys, id_column, criteria)
        scored_df = checkpoint(
            scored_df.selectExpr(
                *large_df.columns, "raw_fitness = 0 AS undominated", "fitness"
            )
        )
        best_dominated_df = select_best(
            scored_df, keys, id_column, ["fitness"], keep
        ).filter("NOT undominated")
        return (
            truncate_by_density(scored_df.filter("undominated"), keys, id_column, keep)
            .unionByName(best_dominated_df)
            .drop("fitness")
        )

    return groups.split(df, process_small_groups, process_large_groups)


def select_diverse(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    best: int,
    farthest: int,
    criteria: str = CONSTRAINED_CRITERIA,
) -> DataFrame:
    """Select the top ``best`` rows by strength fitness, then ``farthest`` more by farthest-point sampling.

    Adds a 1-based ``pick_no`` and, for the sampled rows, ``separation``: the distance in variable space
    to the nearest previously selected row.
    """
    require_positive(best=best)
    groups = Groups.of(df, by)
    keys = list(groups.keys)

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        def pick_rows(criteria, objectives, variables):
            return diverse_picks(criteria, objectives, variables, best, farthest)

        input_columns = [criteria, "objectives", "variables"]
        added_schema = "pick_no int, separation double"
        return extend_groups(
            small_df, keys, pick_rows, input_columns, added_schema, id_column
        ).filter("pick_no > 0")

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        scored_df = with_strength_fitness(large_df, groups, id_column, criteria)
        selected_df = first_rows(
            scored_df, groups, ["fitness", id_column], best, "pick_no"
        )
        selected_df = checkpoint(
            selected_df.selectExpr(
                *large_df.columns, "int(pick_no)", "0D AS separation"
            )
        )
        separation_sql = f"array_min(transform(_picks, _pick -> {distance('variables', '_pick.variables')}))"
        for pick_no in range(best + 1, best + farthest + 1):
            group_picks_df = selected_df.groupBy(*keys).agg(
                expr(f"collect_list(struct({id_column}, variables)) AS _picks")
            )
            candidates_df = (
                large_df.join(broadcast_if_small(group_picks_df), keys)
                .filter(f"NOT array_contains(_picks.{id_column}, {id_column})")
                .selectExpr(
                    *large_df.columns,
                    f"{pick_no} AS pick_no",
                    f"{separation_sql} AS separation",
                )
            )
            selected_df = checkpoint(
                selected_df.unionByName(
                    select_worst(candidates_df, groups, id_column, ["separation"])
                )
            )
        return selected_df

    result_df = groups.split(df, process_small_groups, process_large_groups)
    return result_df.withColumn(
        "separation", expr(f"IF(pick_no > {best}, separation, NULL)")
    )
