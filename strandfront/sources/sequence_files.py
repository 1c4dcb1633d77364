"""A data source for folders of SequenceFiles that reads large files in splits and yields Arrow batches.

Files are listed once during query planning, and each task receives only its own splits. Files are opened through
``pyarrow.fs``. Names starting with ``_`` or ``.`` are skipped. Any other file fails the query if it is corrupt or
is not a SequenceFile of bytes or text.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from strandfront.kernels.sequence_format import Header, read_split
from strandfront.plans.limits import SECTION_BYTES
from strandfront.plans.ordering import window_across_blocks, sum_before
from strandfront.storage import exists, qualify_path, get_task_filesystem

# A record position packs the split index into the high bits and the index within the split into this many low bits.
_SPLIT_SHIFT = 36
# Estimated cost of opening a file, expressed in bytes read.
_HEADER_READ_BYTES = 1 << 16
_REGISTERED_SESSIONS: WeakSet[SparkSession] = WeakSet()


def read_sequence_files(spark: SparkSession, folder: str, depth: int = 0) -> DataFrame:
    """Read records from the SequenceFiles nested ``depth`` levels below ``folder``, without a shuffle.

    Each row has its file's relative ``path`` and ``compression``, ``rec_key``, ``rec_value``, and a ``record_pos``
    that increases monotonically within the file but is not consecutive.
    """
    return _load(spark, folder, depth, counting=False)


def read_numbered_records(
    spark: SparkSession, folder: str, depth: int = 0
) -> DataFrame:
    """Like ``read_sequence_files``, but replace ``record_pos`` with ``record_no``, the zero-based index in the file.

    An initial pass counts the records in each split without decoding or decompressing them.
    """
    split_counts = _load(spark, folder, depth, counting=True)
    split_offsets = window_across_blocks(
        split_counts, ["path"], "split", earlier=sum_before("n_records")
    )
    records = read_sequence_files(spark, folder, depth).selectExpr(
        "*", f"record_pos >> {_SPLIT_SHIFT} AS split"
    )
    record_no_expr = f"earlier + record_pos - (split << {_SPLIT_SHIFT}) AS record_no"
    return records.join(split_offsets, ["path", "split"]).selectExpr(
        "path", "compression", record_no_expr, "rec_key", "rec_value"
    )


class SequenceFileSource(DataSource):
    """SequenceFile data source. Takes the options ``path``, ``depth``, ``splitBytes``, ``cores`` and ``counting``."""

    @classmethod
    def name(cls) -> str:
        return "strandfront_sequence_files"

    def schema(self) -> str:
        if self.options["counting"] == "true":
            return "path string, split long, n_records long"
        return "path string, compression string, record_pos long, rec_key binary, rec_value binary"

    def reader(self, schema) -> DataSourceReader:
        return _SequenceFileReader(self.options)


class _FileSplit(NamedTuple):
    path: str
    number: int
    start: int
    end: int


class _SequenceFileReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.root = options["path"]
        self.counting = options["counting"] == "true"
        self.depth, self.split_bytes, self.cores = (
            int(options[name]) for name in ("depth", "splitBytes", "cores")
        )

    def partitions(self) -> list[InputPartition]:
        """Pack file splits into partitions of roughly equal size, creating enough of them to use all cores."""
        splits = [
            _FileSplit(path, split_index, start, min(start + self.split_bytes, size))
            for path, size in self._files()
            for split_index, start in enumerate(
                range(0, max(size, 1), self.split_bytes)
            )
        ]
        costs = np.array(
            [split.end - split.start + _HEADER_READ_BYTES for split in splits], np.int64
        )
        target_bytes = max(
            min(self.split_bytes, costs.sum() // self.cores), 32 * _HEADER_READ_BYTES
        )
        bounds = [
            0,
            *np.flatnonzero(np.diff((np.cumsum(costs) - costs) // target_bytes)) + 1,
            len(splits),
        ]
        return [
            InputPartition(splits[partition_slice])
            for partition_slice in map(slice, bounds, bounds[1:])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = get_task_filesystem(self.root)
        for split in partition.value:
            with filesystem.open_input_file(f"{base_path}/{split.path}") as file:
                try:
                    yield from self._batches(file, split)
                except (ValueError, zlib.error) as error:
                    raise ValueError(
                        f"cannot read {self.root}/{split.path}: {error}"
                    ) from error

    def _batches(
        self, file: pa.NativeFile, split: _FileSplit
    ) -> Iterator[pa.RecordBatch]:
        header = Header.read(file)
        chunks = read_split(file, header, split.start, split.end)
        if self.counting:
            num_records = sum(count for count, _ in chunks)
            yield pa.record_batch(
                {
                    "path": [split.path],
                    "split": [split.number],
                    "n_records": [num_records],
                }
            )
            return
        position = split.number << _SPLIT_SHIFT
        for count, decode in chunks:
            metadata_columns = pa.repeat(split.path, count), pa.repeat(
                header.compression, count
            )
            columns = [
                *metadata_columns,
                np.arange(position, position + count),
                *decode(),
            ]
            yield pa.record_batch(
                columns, ["path", "compression", "record_pos", "rec_key", "rec_value"]
            )
            position += count

    def _files(self) -> list[tuple[str, int]]:
        filesystem, base_path = get_task_filesystem(self.root)
        entries = [filesystem.get_file_info(base_path)]
        if entries[0].is_file:
            raise ValueError(f"{self.root} is a file; name the folder that holds it")
        for _ in range(self.depth + 1):
            selectors = [
                fs.FileSelector(entry.path) for entry in entries if not entry.is_file
            ]
            children = (
                entry
                for selector in selectors
                for entry in filesystem.get_file_info(selector)
            )
            entries = [
                entry
                for entry in children
                if not entry.base_name.startswith(("_", "."))
            ]
        return sorted(
            (entry.path[len(base_path) :].lstrip("/"), entry.size)
            for entry in entries
            if entry.is_file
        )


def _load(spark: SparkSession, folder: str, depth: int, counting: bool) -> DataFrame:
    if not exists(spark, folder):
        raise FileNotFoundError(f"{folder} does not exist")
    if spark not in _REGISTERED_SESSIONS:
        spark.dataSource.register(SequenceFileSource)
        _REGISTERED_SESSIONS.add(spark)
    split_options = {
        "splitBytes": SECTION_BYTES(spark),
        "cores": spark.sparkContext.defaultParallelism,
    }
    return spark.read.load(
        qualify_path(spark, folder),
        SequenceFileSource.name(),
        depth=depth,
        counting=counting,
        **split_options,
    )
