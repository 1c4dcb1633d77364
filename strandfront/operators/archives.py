"""Pareto archives: small, representative subsets of the best trade-offs found."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from strandfront.functions.dominance import CONSTRAINED_CRITERIA, MARGIN_FACTOR
from strandfront.functions.vectors import is_finite_vector
from strandfront.kernels.archive import update_archive
from strandfront.operators.crowding import with_crowding
from strandfront.operators.duplicates import DUPLICATE_TOLERANCE
from strandfront.operators.grid import BISECTIONS, with_grid_cell
from strandfront.operators.neighbors import with_density
from strandfront.operators.selection import select_best, select_worst
from strandfront.operators.skyline import skyline
from strandfront.plans.groups import Grouping, Groups, grouping_keys
from strandfront.plans.lineage import checkpoint, store
from strandfront.plans.ordering import first_rows_per_vector, first_rows, numbered
from strandfront.plans.tasks import filter_groups


def crowding_archive(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    size: int,
    criteria: str = CONSTRAINED_CRITERIA,
) -> DataFrame:
    """Return the ``size`` rows with the highest ``crowding``, computed over all distinct non-dominated rows."""
    front, groups = _distinct_skyline(df, by, id_column, criteria)
    return select_worst(
        with_crowding(front, groups, id_column), groups, id_column, ["crowding"], size
    )


def strength_archive(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    size: int,
    criteria: str = CONSTRAINED_CRITERIA,
) -> DataFrame:
    """Return the ``size`` distinct non-dominated rows with the lowest ``fitness`` (largest nearest-neighbor distance)."""
    front, groups = _distinct_skyline(df, by, id_column, criteria)
    return select_best(
        with_density(front, groups, id_column, "fitness"),
        groups,
        id_column,
        ["fitness"],
        size,
    )


def grid_archive(
    df: DataFrame,
    by: Grouping,
    id_column: str,
    size: int,
    criteria: str = CONSTRAINED_CRITERIA,
    bisections: int = BISECTIONS,
) -> DataFrame:
    """Prune the distinct non-dominated rows to ``size`` by repeatedly evicting the lowest id in the densest ``cell``.

    Ties between cells evict from the lowest cell. A cell's n-th highest id is evicted exactly when the
    cell has n rows, so the eviction order can be computed without iterating.
    """
    front, groups = _distinct_skyline(df, by, id_column, criteria)
    with_cells = with_grid_cell(front, groups, bisections)
    ranked = first_rows(
        with_cells, groups.within("cell"), [desc(id_column)], size, "_level"
    )
    return first_rows(ranked, groups, ["_level", desc("cell")], size).drop("_level")


def margin_archive(
    df: DataFrame, by: Grouping, id_column: str, factor: float = MARGIN_FACTOR
) -> DataFrame:
    """Build an archive per group by inserting rows in id order under multiplicative epsilon-dominance.

    Each candidate is compared with the archive members, oldest first. The smaller constraint violation wins;
    on a tie, the candidate's objectives are divided by ``factor`` and compared by dominance. A member that loses
    is evicted immediately. The candidate is rejected if a member wins, or if neither wins and they are duplicates.
    """
    groups = Groups.of(df, by)
    keys = list(groups.keys)
    has_finite_variables = is_finite_vector("variables", "array_size(variables)")
    prepared = df.selectExpr(
        "*",
        "greatest(-violation, 0D) AS _shortfall",
        f"IF({has_finite_variables}, size(variables), -1) AS _length",
    )

    def run_step(active_df: DataFrame, step: int) -> DataFrame:
        def update_stage(block_ids, stage_ids, *arrays):
            is_archived = 2 * block_ids < step
            return update_archive(
                is_archived,
                ~is_archived & (block_ids == stage_ids),
                factor,
                DUPLICATE_TOLERANCE,
                *arrays,
            )

        with_stage = active_df.withColumn(
            "_station", expr(f"least({step} - _block, _block)")
        )
        input_columns = [
            "_block",
            "_station",
            "_shortfall",
            "objectives",
            "variables",
            "_length",
        ]
        return filter_groups(
            with_stage, [*keys, "_station"], update_stage, input_columns, id_column
        ).drop("_station")

    def run_pipeline(large_df: DataFrame) -> DataFrame:
        # The archive members from one block of ids form a pipeline stage (``_station``). Each later block passes
        # through all earlier stages, one per step, then becomes a stage itself. Blocks enter one step apart.
        blocks = numbered(large_df, groups, [id_column], "_place").selectExpr(
            *large_df.columns, f"_place div {groups.limit} AS _block"
        )
        pending = store(blocks, partition_by="_block")
        active = pending.limit(0)
        for step in range(2 * (pending.agg(F.max("_block")).first()[0] or 0) + 1):
            active = checkpoint(
                run_step(active.unionByName(pending.filter(f"_block = {step}")), step)
            )
        return active

    archive = groups.split(
        prepared,
        lambda small_df: run_step(small_df.withColumn("_block", expr("0L")), 0),
        run_pipeline,
    )
    return archive.select(*df.columns)


def _distinct_skyline(
    df: DataFrame, by: Grouping, id_column: str, criteria: str
) -> tuple[DataFrame, Groups]:
    """Return the non-dominated rows and their groups, keeping the lowest id for each distinct objective vector."""
    keys = grouping_keys(by)
    front = checkpoint(
        first_rows_per_vector(
            skyline(df, by, criteria), keys, "objectives", [id_column], 1
        )
    )
    return front, Groups.among(front, front.count(), keys)
