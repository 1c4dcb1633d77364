"""Apply numpy kernels to groups of rows.

A kernel takes one array per input column (a matrix for list columns) and returns an array or a
tuple of arrays, one per output column. Callers must ensure that group sizes are bounded.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from strandfront.plans.arrays import (
    OutputSchema,
    KernelResult,
    to_sliceable,
    to_numpy,
    whole_groups,
)

Kernel = Callable[..., KernelResult]

# Number of ``make_pregrouped_reducer`` steps to chain between checkpoints. Each step holds a Python worker
# that uses over 100 MB per task.
CHAINED_STEPS = 4


def get_parallelism(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    spark = df.sparkSession
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def spread(df: DataFrame, *keys: str, heavy: bool = False) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions.

    Adaptive query execution coalesces partitions by size, which would remove parallelism from compute-heavy
    work on small data. Set ``heavy`` for a few expensive groups: the extra partitions make it less likely
    that two of them share one.
    """
    min_partitions = 4 * df.sparkSession.sparkContext.defaultParallelism if heavy else 0
    return df.repartition(max(get_parallelism(df), min_partitions), *keys)


def partition_by_group(
    df: DataFrame, keys: Sequence[str], order_by: str | None = None, heavy: bool = False
) -> DataFrame:
    """Repartition and sort so that each group's rows are contiguous within one partition."""
    # Sorting by a hash first resolves most comparisons without reading the keys.
    sort_cols = [xxhash64(*keys), *keys, *([order_by] if order_by else [])]
    return spread(df, *keys, heavy=heavy).sortWithinPartitions(*sort_cols)


def ensure_parallelism(df: DataFrame, batch_df: DataFrame | None = None) -> DataFrame:
    """Repartition a scan only if it has fewer input splits than the cluster has cores.

    A streaming DataFrame does not expose its splits, so pass a batch scan of the same files as ``batch_df``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if batch_df is None else batch_df).rdd.getNumPartitions()
    return df.repartition(num_cores) if num_splits < num_cores else df


def extend_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    inputs: Sequence[str],
    added_ddl: str,
    order_by: str | None = None,
) -> DataFrame:
    """Run ``kernel`` on the SQL expressions ``inputs`` for each group and append its results as columns."""
    derived_cols = {
        f"_input{i}": sql for i, sql in enumerate(inputs) if sql not in df.columns
    }
    input_cols = [
        sql if sql in df.columns else f"_input{i}" for i, sql in enumerate(inputs)
    ]
    grouped_df = partition_by_group(df, keys, order_by).withColumns(
        {name: expr(sql) for name, sql in derived_cols.items()}
    )
    return _map_groups(
        grouped_df,
        keys,
        kernel,
        input_cols,
        OutputSchema(df, df.columns, added_ddl),
        per_row=True,
    )


def extend_selected_rows(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    inputs: Sequence[str],
    added_ddl: str,
    mask_col: str,
) -> DataFrame:
    """Like ``extend_groups``, but without a shuffle, for input already grouped as by ``partition_by_group``.

    ``kernel`` receives the whole group but returns results only for rows where ``mask_col`` is true. All other
    rows are dropped.
    """
    output = OutputSchema(df, df.columns, added_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, keys):
            columns = [to_sliceable(table[name]) for name in inputs]
            results = [
                kernel(*(column[start:end] for column in columns))
                for start, end in pairwise(offsets)
            ]
            yield from output.table(table.filter(table[mask_col]), results).to_batches()

    return df.mapInArrow(map_batches, output.schema)


def filter_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    inputs: Sequence[str],
    order_by: str | None = None,
) -> DataFrame:
    """Filter each group's rows using the boolean mask returned by ``kernel``."""
    return (
        extend_groups(df, keys, kernel, inputs, "_kept boolean", order_by)
        .filter("_kept")
        .drop("_kept")
    )


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    inputs: Sequence[str],
    result_ddl: str,
    heavy: bool = False,
) -> DataFrame:
    """Run ``kernel`` on each group and return its zero or more result rows, prefixed with the group keys."""
    grouped_df = partition_by_group(_project(df, keys, inputs), keys, heavy=heavy)
    return _map_groups(
        grouped_df,
        keys,
        kernel,
        inputs,
        OutputSchema(df, keys, result_ddl),
        per_row=False,
    )


def make_pregrouped_reducer(
    template_df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    inputs: Sequence[str],
    result_ddl: str,
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable ``reduce_groups`` transform that skips the shuffle.

    Its input must have the key columns of ``template_df`` and already be grouped as by ``partition_by_group``.
    The output is also grouped, and stays grouped through projections, filters and checkpoints.
    """
    output = OutputSchema(template_df, keys, result_ddl)
    pickled_mapper = _PickledFunction(
        _make_group_mapper(keys, kernel, inputs, output, per_row=False)
    )
    return lambda df: df.mapInArrow(
        lambda batches: pickled_mapper(batches), output.schema
    )


def reduce_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    inputs: tuple[Sequence[str], Sequence[str]],
    result_ddl: str,
) -> DataFrame:
    """Like ``reduce_groups`` on ``left``, but ``kernel`` also receives the matching rows of ``right``, if any."""
    output = OutputSchema(left, keys, result_ddl)

    def reduce_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        result = (
            kernel(*to_numpy(left_table, inputs[0]), *to_numpy(right_table, inputs[1]))
            if left_table.num_rows
            else None
        )
        return output.table(left_table, [result], [0])

    left_grouped = spread(_project(left, keys, inputs[0]), *keys, heavy=True).groupBy(
        *keys
    )
    right_grouped = spread(_project(right, keys, inputs[1]), *keys, heavy=True).groupBy(
        *keys
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        reduce_cogroup, output.schema
    )


def extend_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    inputs: tuple[Sequence[str], Sequence[str]],
    added_ddl: str,
) -> DataFrame:
    """Like ``extend_groups`` on ``left``, but ``kernel`` also receives the matching rows of ``right``.

    The output is grouped as by ``partition_by_group``.
    """
    output = OutputSchema(left, left.columns, added_ddl)

    def extend_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        result = (
            kernel(*to_numpy(left_table, inputs[0]), *to_numpy(right_table, inputs[1]))
            if left_table.num_rows
            else None
        )
        return output.table(left_table, [result])

    left_grouped = spread(left, *keys, heavy=True).groupBy(*keys)
    right_grouped = spread(_project(right, keys, inputs[1]), *keys, heavy=True).groupBy(
        *keys
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        extend_cogroup, output.schema
    )


class _PickledFunction:
    """Pickle a function once for reuse across steps. On executors, it unpickles as the original function."""

    def __init__(self, function: Callable):
        self.pickled = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self.pickled,)


def _map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    inputs: Sequence[str],
    output: OutputSchema,
    per_row: bool,
) -> DataFrame:
    """Like ``applyInArrow``, but process many small groups per batch to avoid most of the per-group overhead."""
    return df.mapInArrow(
        _make_group_mapper(keys, kernel, inputs, output, per_row), output.schema
    )


def _make_group_mapper(
    keys: Sequence[str],
    kernel: Kernel,
    inputs: Sequence[str],
    output: OutputSchema,
    per_row: bool,
) -> Callable:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, keys):
            columns = [to_sliceable(table[name]) for name in inputs]
            results = [
                kernel(*(column[start:end] for column in columns))
                for start, end in pairwise(offsets)
            ]
            yield from output.table(
                table, results, None if per_row else offsets[:-1]
            ).to_batches()

    return map_batches


def _project(df: DataFrame, keys: Sequence[str], inputs: Sequence[str]) -> DataFrame:
    # Aliasing avoids ambiguous column references when both sides of a cogroup derive from the same DataFrame.
    return df.selectExpr(
        *(f"{name} AS {name}" for name in dict.fromkeys([*keys, *inputs]))
    )
