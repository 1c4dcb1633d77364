"""Helpers for tasks that stream rows to or from files."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 1000
_BATCH_BYTES = 1 << 23


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[Sequence]],
    output_schema: str,
) -> DataFrame:
    """Apply a generator function to the rows of each partition, transferring rows in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))
    var_width_indices = [
        i
        for i, dtype in enumerate(arrow_schema.types)
        if dtype in (pa.string(), pa.binary())
    ]

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _BATCH_ROWS).columns
                    )
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_size += sum(len(row[i] or "") for i in var_width_indices)
            if len(buffer) == _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return df.mapInArrow(process_partition, output_schema)
