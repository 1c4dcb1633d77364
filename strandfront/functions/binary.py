"""Expressions for binary data and bit strings (strings of the characters 0 and 1)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

_WORD_BITS = 60


def byte_hash(data: str | Column) -> Column:
    """Compute a polynomial hash: start at 1 and apply 31 * hash + b per signed byte, with 32-bit wraparound."""

    @arrow_udf(IntegerType())
    def polynomial_hash(values: pa.Array) -> pa.Array:
        values = values.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        signed_bytes = np.frombuffer(data_buffer or b"", np.int8)[
            offsets[0] : offsets[-1]
        ]
        offsets = offsets - offsets[0]
        lengths = np.diff(offsets)
        powers = np.cumprod(
            np.r_[1, np.full(lengths.max(initial=0), 31)], dtype=np.int32
        )
        exponents = np.repeat(offsets[1:] - 1, lengths) - np.arange(len(signed_bytes))
        prefix_sums = np.cumsum(
            np.r_[np.int32(0), signed_bytes * powers[exponents]], dtype=np.int32
        )
        null_mask = values.is_null().to_numpy(zero_copy_only=False)
        return pa.array(powers[lengths] + np.diff(prefix_sums[offsets]), mask=null_mask)

    return polynomial_hash(data)


def is_bit_string(bits: str, length: str | None = None) -> str:
    """Check that a string is non-empty, contains only 0 and 1, and matches ``length`` if given."""
    format_check = rf"{bits} RLIKE r'\A[01]+\z'"
    return (
        f"({format_check})"
        if length is None
        else f"({format_check} AND length({bits}) = {length})"
    )


def count_ones(bits: str) -> str:
    """Count the 1s in a bit string."""
    return f"length(replace({bits}, '0', ''))"


def pack_bit_string(bits: str) -> str:
    """Pack a bit string into an array of integers."""
    chunks = f"regexp_extract_all({bits}, '[01]{{1,{_WORD_BITS}}}', 0)"
    return f"transform({chunks}, _chunk -> bigint(conv(_chunk, 2, 10)))"


def bits_to_unsigned_int(bits: str) -> str:
    """Decode a bit string as an unsigned integer, least significant bit first."""
    return f"bigint(conv(reverse({bits}), 2, 10))"
