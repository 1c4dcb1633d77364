"""Conversions between Arrow batches and the numpy arrays used by kernels."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KernelResult = np.ndarray | tuple | None


class ListColumn:
    """A list column that slices into matrices, with one list per row and shorter lists zero-padded."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self.lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        self.bounds = np.append(0, np.cumsum(self.lengths))
        self.values = pc.list_flatten(column).to_numpy(zero_copy_only=False)

    def __getitem__(self, row_slice: slice) -> np.ndarray:
        lengths = self.lengths[row_slice]
        values = self.values[self.bounds[row_slice.start] : self.bounds[row_slice.stop]]
        width = int(lengths.max(initial=0))
        if len(values) == len(lengths) * width:
            return values.reshape(len(lengths), width)
        padded = np.zeros((len(lengths), width), values.dtype)
        padded[np.arange(width) < lengths[:, None]] = values
        return padded


def to_sliceable(column: pa.Array | pa.ChunkedArray) -> np.ndarray | ListColumn:
    return (
        ListColumn(column)
        if pa.types.is_list(column.type)
        else column.to_numpy(zero_copy_only=False)
    )


def to_numpy(table: pa.Table, names: Sequence[str]) -> list[np.ndarray]:
    """Convert the named columns to numpy arrays. List columns become matrices."""
    return [to_sliceable(table[name])[0 : table.num_rows] for name in names]


def split_by_keys(
    table: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield each distinct key with its rows, preserving row order within each group."""
    indexed = table.select(list(keys)).append_column(
        "_row", pa.array(np.arange(table.num_rows))
    )
    groups = indexed.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "list")]
    )
    for key, row_indices in zip(
        zip(*(groups[name].to_pylist() for name in keys)), groups["_row_list"]
    ):
        yield key, table.take(row_indices.values)


def whole_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rebatch input sorted by ``keys`` so that no group is split, yielding each table with its group offsets."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [batch] if pending is None else [*pending.to_batches(), batch]
        )
        starts = [0, *key_boundaries(table, keys)]
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
        pending = table.slice(starts[-1])
    if pending is not None and pending.num_rows:
        yield pending, [0, pending.num_rows]


class OutputSchema:
    """A kernel's output schema: the input's ``passthrough_cols``, followed by the columns in ``added_ddl``."""

    def __init__(self, df: DataFrame, passthrough_cols: Sequence[str], added_ddl: str):
        self.kept = list(passthrough_cols)
        fields = [df.schema[name] for name in passthrough_cols] + StructType.fromDDL(
            added_ddl
        ).fields
        self.schema = StructType(fields).toNullable()
        self.arrow = to_arrow_schema(self.schema)

    def table(
        self,
        source: pa.Table,
        results: list[KernelResult],
        starts: Sequence[int] | None = None,
    ) -> pa.Table:
        """Build the output table from the passthrough columns of ``source`` and the kernel results.

        Results align with ``source`` row by row. If ``starts`` is given, each result instead repeats the
        passthrough values of the source row at its index in ``starts``.
        """
        result_tuples = [
            (result,) if isinstance(result, np.ndarray) else result
            for result in results
        ]
        columns = list(zip(*filter(None, result_tuples)))
        if not columns:
            return self.arrow.empty_table()
        passthrough = source.select(self.kept)
        if starts is not None:
            passthrough = passthrough.take(
                np.repeat(
                    starts,
                    [len(arrays[0]) if arrays else 0 for arrays in result_tuples],
                )
            )
        added = (
            _concat_results(*pair)
            for pair in zip(columns, self.arrow.types[len(self.kept) :], strict=True)
        )
        return pa.Table.from_arrays([*passthrough.columns, *added], schema=self.arrow)


def key_boundaries(table: pa.Table, keys: Sequence[str]) -> list[int]:
    """Return the indices of the rows whose keys differ from the previous row's."""
    run_ends = [pc.run_end_encode(table[key].combine_chunks()).run_ends for key in keys]
    return np.unique(np.concatenate(run_ends))[:-1].tolist()


def _concat_results(chunks: Sequence, data_type: pa.DataType) -> pa.Array:
    if not pa.types.is_list(data_type):
        return pa.array(np.concatenate(chunks)).cast(data_type)
    row_counts, widths = np.transpose([chunk.shape for chunk in chunks])
    offsets = np.append(0, np.cumsum(np.repeat(widths, row_counts)))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(chunks, axis=None)
    ).cast(data_type)
