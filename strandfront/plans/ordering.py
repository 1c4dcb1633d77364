"""Window functions that scale to groups of any size.

A standard window sorts an entire group in one task. This module splits large groups into blocks of
consecutive rows, evaluates the window within each block, and merges in the contribution of the other
blocks from a table with one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from strandfront.plans.groups import Grouping, Groups, grouping_keys
from strandfront.plans.limits import BLOCK_SPAN
from strandfront.plans.lineage import with_join_hint, broadcast_if_small, checkpoint
from strandfront.plans.sizes import TableSize
from strandfront.plans.tasks import get_parallelism

Order = Sequence[str | Column]


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be evaluated per block and merged across blocks."""

    value: str
    within: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Order], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: str) -> BlockWindowFunction:
    """Sum the SQL expression ``value`` over all preceding rows. The first row gets 0."""
    return BlockWindowFunction(
        value,
        lambda col, window: zeroifnull(
            F.sum(col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        lambda col, order: F.sum(col),
        lambda in_block, cross_block: in_block + cross_block,
    )


def xor_before(value: str) -> BlockWindowFunction:
    """Compute the bitwise XOR of the integer ``value`` over all preceding rows. The first row gets 0."""
    return BlockWindowFunction(
        value,
        lambda col, window: zeroifnull(
            bit_xor(col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        lambda col, order: bit_xor(col),
        lambda in_block, cross_block: in_block.bitwiseXOR(cross_block),
    )


def lag_value(value: str) -> BlockWindowFunction:
    """Get the previous row's ``value``, or null for the first row. Requires non-null values and ascending order."""
    return BlockWindowFunction(
        value,
        lambda col, window: lag(col).over(window),
        lambda col, order: max_by(col, struct(*order)),
        coalesce,
    )


def lead_value(value: str) -> BlockWindowFunction:
    """Get the next row's ``value``, or null for the last row. Requires non-null values and ascending order."""
    return BlockWindowFunction(
        value,
        lambda col, window: lead(col).over(window),
        lambda col, order: min_by(col, struct(*order)),
        coalesce,
    )


def with_window_columns(
    df: DataFrame, by: Grouping, order: Order, **window_fns: BlockWindowFunction
) -> DataFrame:
    """Add one column per window function, evaluated within each group in ``order``, which must have no ties."""
    groups = Groups.of(df, by)
    if groups.oversized is None:
        return _apply_window(df, groups.keys, order, window_fns)
    num_partitions = get_parallelism(df)
    partitioned_df = df.repartitionByRange(num_partitions, *groups.keys, *order)
    # Range boundaries are sampled, so checkpoint to keep block assignments stable across both reads.
    blocks_df = checkpoint(partitioned_df.withColumn("_block", spark_partition_id()))
    summary_df, summary_fns = _summarize_blocks(
        blocks_df, groups.keys, order, window_fns
    )
    # A group has at most one block per partition, which bounds the size of this window.
    cross_block_df = broadcast_if_small(
        _apply_window(summary_df, groups.keys, ["_block"], summary_fns)
    )
    return _apply_blockwise_window(
        blocks_df.repartitionById(num_partitions, "_block"),
        cross_block_df,
        groups.keys,
        order,
        window_fns,
    )


def with_window_columns_by_position(
    df: DataFrame, keys: Sequence[str], position: str, **window_fns: BlockWindowFunction
) -> DataFrame:
    """Like ``with_window_columns``, but ordered by a unique integer ``position``, which avoids the sampling pass."""
    blocks_df = df.withColumn(
        "_block", expr(f"{position} div {BLOCK_SPAN(df.sparkSession)}")
    )
    summary_df, summary_fns = _summarize_blocks(blocks_df, keys, [position], window_fns)
    # The summaries may themselves be split into blocks, so temporarily rename _block to avoid a collision.
    cross_block_df = window_across_blocks(
        summary_df.withColumnRenamed("_block", "_span"), keys, "_span", **summary_fns
    )
    return _apply_blockwise_window(
        blocks_df,
        cross_block_df.withColumnRenamed("_span", "_block"),
        keys,
        [position],
        window_fns,
    )


def window_across_blocks(
    summary_df: DataFrame,
    keys: Sequence[str],
    block: str,
    **window_fns: BlockWindowFunction,
) -> DataFrame:
    """Apply ``with_window_columns`` to a table with one row per block, and add a hint for joining it back."""
    summary_df = checkpoint(summary_df)
    size = TableSize.of(summary_df)
    windowed_df = with_window_columns(
        summary_df, Groups.among(summary_df, size.rows, keys), [block], **window_fns
    )
    # Each added value is a sum or a copy of another row's value, so estimate twice the input size.
    return with_join_hint(windowed_df, TableSize(size.rows, 2 * size.bytes))


def numbered(
    df: DataFrame, by: Grouping, order: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers within each group in ``order``, beginning at ``start``."""
    numbered_df = with_window_columns(df, by, order, **{output_col: sum_before("1")})
    return (
        numbered_df.withColumn(output_col, expr(f"{output_col} + {start}"))
        if start
        else numbered_df
    )


def first_rows(
    df: DataFrame, by: Grouping, order: Order, limit: int, output_col: str | None = None
) -> DataFrame:
    """Return the first ``limit`` rows of each group in ``order``, numbered from 1 in ``output_col`` if given."""
    rank_col = output_col or "_place"
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold Spark also applies the limit before the shuffle, so skewed groups stay small.
        ranked_df = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*grouping_keys(by)).orderBy(*order)),
        )
    else:
        ranked_df = numbered(df, by, order, rank_col, start=1)
    return ranked_df.filter(f"{rank_col} <= {limit}").drop("_place")


def first_rows_per_vector(
    df: DataFrame,
    by: Grouping,
    vector_col: str,
    order: Order,
    limit: int,
    output_col: str | None = None,
) -> DataFrame:
    """Apply ``first_rows`` per distinct ``vector_col`` in each group. A leading hash key speeds up the sort."""
    hashed_df = df.withColumn("_hash", xxhash64(vector_col))
    return first_rows(
        hashed_df, ["_hash", *grouping_keys(by), vector_col], order, limit, output_col
    ).drop("_hash")


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    window_fns: dict[str, BlockWindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: fn.within(expr(fn.value), window) for name, fn in window_fns.items()}
    )


def _summarize_blocks(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    window_fns: dict[str, BlockWindowFunction],
) -> tuple[DataFrame, dict[str, BlockWindowFunction]]:
    """Return one summary row per block, and the window functions rewritten to run over those summaries."""
    summary_df = blocks_df.groupBy(*keys, "_block").agg(
        *(
            fn.summary(expr(fn.value), order).alias(f"_own_{name}")
            for name, fn in window_fns.items()
        )
    )
    return summary_df, {
        f"_outside_{name}": replace(fn, value=f"_own_{name}")
        for name, fn in window_fns.items()
    }


def _apply_blockwise_window(
    blocks_df: DataFrame,
    cross_block_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    window_fns: dict[str, BlockWindowFunction],
) -> DataFrame:
    """Evaluate the window functions within each block, then merge in the values from ``cross_block_df``."""
    in_block_df = _apply_window(blocks_df, [*keys, "_block"], order, window_fns)
    merged_cols = {
        name: fn.merge(F.col(name), F.col(f"_outside_{name}"))
        for name, fn in window_fns.items()
    }
    return (
        in_block_df.join(cross_block_df, [*keys, "_block"])
        .withColumns(merged_cols)
        .select(*in_block_df.drop("_block").columns)
    )
