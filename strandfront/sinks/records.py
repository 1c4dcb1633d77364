"""Writer for SequenceFiles with binary keys and values."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from strandfront.kernels.sequence_format import (
    COMPRESSIONS,
    encode_header,
    encode_records,
)
from strandfront.plans.arrays import key_boundaries
from strandfront.plans.ordering import Order, with_window_columns, sum_before
from strandfront.plans.tasks import spread
from strandfront.sinks.files import section_expr, write_sorted_files

_SECTION_KEY = ["path", "section"]


def write_sequence_files(
    records: DataFrame, files: DataFrame, folder: str, order_by: Order
) -> None:
    """Write one SequenceFile per ``path`` and ``compression`` in ``files``, with records sorted by ``order_by``.

    ``records`` has those two columns plus ``rec_key`` and ``rec_value``, where nulls are written as empty bytes.
    Compression is none, record or block. Large files are sorted, encoded and compressed in parallel.
    """
    # The sync marker must not occur in any record, even one that contains another SequenceFile.
    sync_seed = uuid.uuid4().bytes

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = [
                0,
                *key_boundaries(pa.Table.from_batches([batch]), _SECTION_KEY),
                len(batch),
            ]
            output_rows = []
            for row_slice in map(slice, bounds, bounds[1:]):
                path, section, compression = (
                    batch[name][row_slice.start].as_py()
                    for name in (*_SECTION_KEY, "compression")
                )
                chunks = _encode_records(
                    batch["rec_key"][row_slice],
                    batch["rec_value"][row_slice],
                    compression,
                    sync_seed,
                )
                output_rows += (
                    {"path": path, "section": section, "text": chunk}
                    for chunk in chunks
                )
            yield pa.RecordBatch.from_pylist(output_rows)

    key_expr = "coalesce(rec_key, X'')"
    value_expr = "coalesce(rec_value, X'')"
    with_offsets_df = with_window_columns(
        records,
        ["path"],
        order_by,
        earlier=sum_before(f"16L + length({key_expr}) + length({value_expr})"),
    )
    payload_exprs = f"{key_expr} AS rec_key", f"{value_expr} AS rec_value"
    body_df = with_offsets_df.selectExpr(
        "path",
        "compression",
        section_expr(records, "earlier"),
        "earlier",
        *payload_exprs,
    )
    with_headers_df = body_df.union(
        files.selectExpr("path", "compression", "0L", "-1L", "NULL", "NULL")
    )
    sorted_df = spread(with_headers_df, *_SECTION_KEY).sortWithinPartitions(
        *_SECTION_KEY, "earlier"
    )
    write_sorted_files(
        sorted_df.mapInArrow(encode_batches, "path string, section long, text binary"),
        folder,
    )


def _encode_records(
    keys: pa.Array, values: pa.Array, compression: str, sync_seed: bytes
) -> Iterator[bytes]:
    """Encode consecutive rows of a file as bytes. A null row is a placeholder for the file header."""
    if compression not in COMPRESSIONS:
        raise ValueError(
            f"the compression must be one of {', '.join(COMPRESSIONS)}, not {compression}"
        )
    if keys.null_count:
        yield encode_header(compression, sync_seed)
    if keys.null_count < len(keys):
        yield from encode_records(
            keys.drop_null(), values.drop_null(), compression, sync_seed
        )
