"""Split inherently quadratic joins into tiles of bounded size."""

from pyspark.sql import DataFrame

from strandfront.plans.groups import Grouping, Groups
from strandfront.plans.limits import TILE_ROWS
from strandfront.plans.tasks import spread

TILE_KEYS = ("_left_part", "_right_part")


def replicate_to_tiles(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replicate two salted DataFrames so that joining on ``TILE_KEYS`` matches each pair of salt buckets once.

    On each side, ``_parts`` must be the number of salt buckets on the other side.
    """
    other_parts_expr = "explode(sequence(0L, _parts - 1))"
    return (
        left.selectExpr(
            "*", "_part AS _left_part", f"{other_parts_expr} AS _right_part"
        ).drop("_part", "_parts"),
        right.selectExpr(
            "*", f"{other_parts_expr} AS _left_part", "_part AS _right_part"
        ).drop("_part", "_parts"),
    )


def unordered_pairs(df: DataFrame, grouping: Grouping, id_column: str) -> DataFrame:
    """Self-join each group and return one row per unordered pair.

    The result has the group keys, plus every other column suffixed with ``_a`` and ``_b``. Row a has the
    lower id. Use this only for reports that must list every pair. Oversized groups are salted, so a task
    joins one tile of a group regardless of the group's size.
    """
    groups = Groups.of(df, grouping, TILE_ROWS)
    if groups.oversized is None:
        # Every group fits in one tile, so both join sides can reuse the same shuffle.
        join_keys, join_inputs = list(groups.keys), (df, df)
    else:
        salted_df = groups.salted(df, id_column)
        join_keys, join_inputs = [*groups.keys, *TILE_KEYS], replicate_to_tiles(
            salted_df, salted_df
        )
    left, right = (
        spread(side_df, *join_keys).withColumnsRenamed(
            {name: name + suffix for name in side_df.drop(*join_keys).columns}
        )
        for side_df, suffix in zip(join_inputs, ("_a", "_b"))
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(f"{id_column}_a < {id_column}_b")
        .drop(*TILE_KEYS)
    )
