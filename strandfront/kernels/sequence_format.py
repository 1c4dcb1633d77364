"""Encode and decode Hadoop SequenceFiles as Arrow arrays of keys and values.

A file consists of a header followed by either records, each prefixed with its record and key lengths, or compressed
blocks of records. A *sync marker*, defined in the header, precedes every block and appears periodically between
records. A reader that starts in the middle of a file seeks to the next sync marker.
"""

import bz2
import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

COMPRESSIONS = ("none", "record", "block")

_MAGIC = b"SEQ\x06"
_ESCAPE = b"\xff" * 4
_MARKER_BYTES = 20
# Supported Writable classes, all of which hold raw bytes, and the Java package of the codecs.
_BYTES, _TEXT, _NOTHING = (
    f"org.apache.hadoop.io.{name}" for name in ("BytesWritable", "Text", "NullWritable")
)
_CODEC_PACKAGE = "org.apache.hadoop.io.compress."
_READ_BUFFER_BYTES = 1 << 22
# Sync interval in bytes of record data, by compression type.
_CHUNK_BYTES = {"none": 1 << 16, "record": 1 << 16, "block": 1 << 20}

# A chunk's record count and a function that lazily decodes its keys and values.
RecordChunk = tuple[int, Callable[[], tuple[pa.Array, pa.Array]]]


@dataclass(frozen=True)
class Header:
    """A parsed SequenceFile header. ``length`` is the byte offset of the first record."""

    key_class: str
    value_class: str
    compression: str
    codec: str | None
    marker: bytes
    length: int

    @classmethod
    def read(cls, file: pa.NativeFile) -> "Header":
        def read_text() -> str:
            return _read_exactly(file, _read_varint(file)).decode(errors="replace")

        if file.read(len(_MAGIC)) != _MAGIC:
            raise ValueError("it does not start as a SequenceFile of version 6")
        classes = read_text(), read_text()
        if not {_BYTES, _TEXT, _NOTHING}.issuperset(classes):
            raise ValueError(
                f"keys and values must be bytes or text, not {' and '.join(classes)}"
            )
        is_compressed, is_block_compressed = _read_exactly(file, 2)
        codec = read_text().removeprefix(_CODEC_PACKAGE) if is_compressed else None
        if is_compressed and codec not in _DECOMPRESSORS:
            raise ValueError(f"the codec {codec} is not supported")
        for _ in range(2 * _read_int32(file)):
            read_text()
        compression = (
            "none"
            if not is_compressed
            else "block" if is_block_compressed else "record"
        )
        return cls(
            *classes, compression, codec, _ESCAPE + _read_exactly(file, 16), file.tell()
        )


def read_split(
    file: pa.NativeFile, header: Header, start: int, end: int
) -> Iterator[RecordChunk]:
    """Yield the records following each sync marker in ``[start, end)``. The split at 0 also gets those before the first marker."""
    position = (
        header.length
        if start == 0
        else _find_next_sync_marker(file, header.marker, max(start, header.length), end)
    )
    if position is not None:
        yield from (_blocks if header.compression == "block" else _read_record_chunks)(
            file, header, position, end
        )


def encode_header(compression: str, sync_hash: bytes) -> bytes:
    """Encode the header for BytesWritable keys and values, with zlib if compressed. ``sync_hash`` must be 16 bytes."""
    class_names = [
        _encode_varint(len(name)) + name.encode()
        for name in (_BYTES, f"{_CODEC_PACKAGE}DefaultCodec")
    ]
    flags = bytes([compression != "none", compression == "block"])
    return (
        _MAGIC
        + 2 * class_names[0]
        + flags
        + flags[0] * class_names[1]
        + bytes(4)
        + sync_hash
    )


def encode_records(
    keys: pa.Array, values: pa.Array, compression: str, sync_hash: bytes
) -> Iterator[bytes]:
    """Encode records as chunks that each start with a sync marker, so they can be appended after any other chunk."""
    keys, values = (
        _concat_elementwise(
            _encode_int32(_byte_lengths(column)), column.cast(pa.binary())
        )
        for column in (keys, values)
    )
    chunk_ids = (
        np.cumsum(8 + _byte_lengths(keys) + _byte_lengths(values))
        // _CHUNK_BYTES[compression]
    )
    offsets = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(keys)]
    for rows in map(slice, offsets, offsets[1:]):
        if compression == "block":
            buffers = (
                zlib.compress(buffer, 1)
                for column in (keys, values)
                for buffer in _encode_block_buffers(column[rows])
            )
            body = _encode_varint(len(keys[rows])) + b"".join(
                _encode_varint(len(buffer)) + buffer for buffer in buffers
            )
        else:
            chunk_values = values[rows]
            if compression == "record":
                chunk_values = pa.array(
                    [zlib.compress(value, 1) for value in chunk_values.to_pylist()],
                    pa.binary(),
                )
            key_lengths = _byte_lengths(keys[rows])
            body = _concat_to_bytes(
                _concat_elementwise(
                    _encode_int32(key_lengths + _byte_lengths(chunk_values)),
                    _encode_int32(key_lengths),
                    keys[rows],
                    chunk_values,
                )
            )
        yield _ESCAPE + sync_hash + body


def _find_next_sync_marker(
    file: pa.NativeFile, marker: bytes, start: int, end: int
) -> int | None:
    for position in range(start, end, _READ_BUFFER_BYTES):
        offset = file.read_at(
            min(_READ_BUFFER_BYTES, end - position) + _MARKER_BYTES - 1, position
        ).find(marker)
        if offset >= 0:
            return position + offset
    return None


def _read_record_chunks(
    file: pa.NativeFile, header: Header, position: int, end: int
) -> Iterator[RecordChunk]:
    """Yield chunks of records. Only the scan of length prefixes loops per record; the rest is done per chunk."""
    limit, entry_size = file.size(), _MARKER_BYTES
    while position < limit:
        data, offset, starts = (
            file.read_at(
                max(
                    entry_size, min(_READ_BUFFER_BYTES, abs(end - position) + (1 << 16))
                ),
                position,
            ),
            0,
            [],
        )
        while offset + 4 <= len(data):
            (length,) = struct.unpack_from(">i", data, offset)
            entry_size = 8 + length if length >= 0 else _MARKER_BYTES
            if offset + entry_size > len(data):
                break
            if length >= 0:
                starts.append(offset)
            elif not data.startswith(header.marker, offset):
                raise ValueError(f"a marker is missing at byte {position + offset}")
            elif position + offset >= end:
                limit = position + offset
                break
            offset += entry_size
        position += offset
        if position < limit < position + (entry_size if offset + 4 <= len(data) else 4):
            raise ValueError("it ends inside a record")
        if starts:
            yield len(starts), lambda: _decode_records(data, np.array(starts), header)


def _decode_records(
    data: bytes, starts: np.ndarray, header: Header
) -> tuple[pa.Array, pa.Array]:
    record_lengths, key_lengths = (
        np.frombuffer(data, np.uint8)[starts[:, None] + np.arange(8)].view(">i4").T
    )
    value_starts = starts + 8 + key_lengths
    ends = starts + 8 + record_lengths
    if ((key_lengths < 0) | (key_lengths > record_lengths)).any():
        raise ValueError("a key is longer than its record")
    keys = _decode_writables(data, starts + 8, value_starts, header.key_class)
    if header.compression == "none":
        return keys, _decode_writables(data, value_starts, ends, header.value_class)
    values = [
        _DECOMPRESSORS[header.codec](data[span])
        for span in map(slice, value_starts.tolist(), ends.tolist())
    ]
    return keys, _decode_packed_writables(
        b"".join(values), list(map(len, values)), header.value_class
    )


def _blocks(
    file: pa.NativeFile, header: Header, position: int, end: int
) -> Iterator[RecordChunk]:
    file.seek(position)
    while file.tell() < min(end, file.size()):
        if file.read(_MARKER_BYTES) != header.marker:
            raise ValueError(f"a marker is missing before byte {file.tell()}")
        num_records, buffers = _read_varint(file), [
            _read_exactly(file, _read_varint(file)) for _ in range(4)
        ]
        yield num_records, lambda: _decode_block(num_records, buffers, header)


def _decode_block(
    num_records: int, buffers: list[bytes], header: Header
) -> tuple[pa.Array, pa.Array]:
    def decode_column(lengths: bytes, data: bytes, writable_class: str) -> pa.Array:
        if len(lengths) == num_records:
            return _decode_packed_writables(
                data, np.frombuffer(lengths, np.uint8), writable_class
            )
        stream = pa.BufferReader(lengths)
        return _decode_packed_writables(
            data, [_read_varint(stream) for _ in range(num_records)], writable_class
        )

    decompressed = list(map(_DECOMPRESSORS[header.codec], buffers))
    return decode_column(*decompressed[:2], header.key_class), decode_column(
        *decompressed[2:], header.value_class
    )


def _decode_packed_writables(
    data: bytes, lengths: list[int] | np.ndarray, writable_class: str
) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    if offsets[-1] != len(data):
        raise ValueError("the lengths in a block do not add up")
    return _decode_writables(data, offsets[:-1], offsets[1:], writable_class)


def _decode_writables(
    data: bytes, starts: np.ndarray, ends: np.ndarray, writable_class: str
) -> pa.Array:
    """Return the payloads of serialised keys or values, stripping the Writable's length prefix."""
    if writable_class == _BYTES:
        starts = starts + 4
    elif writable_class == _TEXT:
        starts = starts + np.maximum(
            1, -111 - np.frombuffer(data, np.int8).take(starts, mode="clip").astype(int)
        )
    if (starts > ends).any():
        raise ValueError("a key or value is cut short")
    # View the buffer as alternating gaps and payloads, then take the payloads at the odd indices.
    offsets = np.append(0, np.column_stack([starts, ends])).astype(np.int64)
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    return segments.take(np.arange(1, len(segments), 2)).cast(pa.binary())


def _read_exactly(file: pa.NativeFile, num_bytes: int) -> bytes:
    if not 0 <= num_bytes <= file.size() - file.tell():
        raise ValueError("it ends too early")
    return file.read(num_bytes)


def _read_int32(file: pa.NativeFile) -> int:
    return int.from_bytes(_read_exactly(file, 4), signed=True)


def _read_varint(file: pa.NativeFile) -> int:
    """Read a non-negative Hadoop VInt: one byte if below 128, otherwise the byte 144 - n followed by n value bytes."""
    (first_byte,) = _read_exactly(file, 1)
    return (
        first_byte
        if first_byte < 128
        else int.from_bytes(_read_exactly(file, 144 - first_byte))
    )


def _encode_varint(number: int) -> bytes:
    num_bytes = (number.bit_length() + 7) // 8
    return (
        bytes([number])
        if number < 128
        else bytes([144 - num_bytes]) + number.to_bytes(num_bytes)
    )


def _encode_block_buffers(items: pa.Array) -> tuple[bytes, bytes]:
    return b"".join(
        map(_encode_varint, _byte_lengths(items).tolist())
    ), _concat_to_bytes(items)


def _byte_lengths(items: pa.Array) -> np.ndarray:
    return pc.binary_length(items).to_numpy()


def _encode_int32(numbers: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(numbers.astype(">i4").tobytes())]
    return pa.Array.from_buffers(pa.binary(4), len(numbers), buffers).cast(pa.binary())


def _concat_elementwise(*columns: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*columns, b"")


def _concat_to_bytes(items: pa.Array) -> bytes:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(items)], items), b"")[
        0
    ].as_py()


def _make_framed_decompressor(
    codec: str, get_uncompressed_size: Callable[[bytes], int]
) -> Callable[[bytes], bytes]:
    """Build a decompressor for Hadoop frames: an uncompressed length, then length-prefixed chunks that expand to it."""

    def decompress(data: bytes) -> bytes:
        stream, chunks = pa.BufferReader(data), []
        while stream.tell() < len(data):
            remaining = _read_int32(stream)
            while remaining > 0:
                chunk = _read_exactly(stream, _read_int32(stream))
                size = (
                    remaining
                    if stream.tell() == len(data)
                    else get_uncompressed_size(chunk)
                )
                chunks.append(pa.decompress(chunk, size, codec, asbytes=True))
                remaining -= size
        return b"".join(chunks)

    return decompress


def _snappy_uncompressed_size(chunk: bytes) -> int:
    num_bytes = next(i for i, byte in enumerate(chunk) if byte < 128) + 1
    return sum((byte & 127) << 7 * i for i, byte in enumerate(chunk[:num_bytes]))


def _lz4_uncompressed_size(chunk: bytes) -> int:
    """Sum the literal and match lengths, since a raw LZ4 chunk does not store its uncompressed size."""

    def read_extended_length(length: int, offset: int) -> tuple[int, int]:
        has_more = length == 15
        while has_more:
            length = length + chunk[offset]
            has_more = chunk[offset] == 255
            offset = offset + 1
        return length, offset

    size = offset = 0
    while True:
        literal_length, literal_start = read_extended_length(
            chunk[offset] >> 4, offset + 1
        )
        if literal_start + literal_length >= len(chunk):
            return size + literal_length
        match_length, offset = read_extended_length(
            chunk[offset] & 15, literal_start + literal_length + 2
        )
        size += literal_length + match_length + 4


_DECOMPRESSORS = {
    "DefaultCodec": zlib.decompress,
    "DeflateCodec": zlib.decompress,
    "GzipCodec": lambda data: zlib.decompress(data, 16 + zlib.MAX_WBITS),
    "BZip2Codec": bz2.decompress,
    "ZStandardCodec": lambda data: pa.input_stream(pa.py_buffer(data), "zstd").read(),
    "SnappyCodec": _make_framed_decompressor("snappy", _snappy_uncompressed_size),
    "Lz4Codec": _make_framed_decompressor("lz4_raw", _lz4_uncompressed_size),
}
