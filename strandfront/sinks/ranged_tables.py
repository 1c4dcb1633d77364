"""Parquet tables range-partitioned by key, so that the cost of a merge scales with the ranges it affects."""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from strandfront.plans.limits import RANGE_ROWS
from strandfront.plans.lineage import checkpoint
from strandfront.storage import exists, publishing, read_text, write_text

_MANIFEST_FILE = "_ranges.json"


class _KeyRange(NamedTuple):
    """Manifest entry for one file, covering keys from ``first`` up to, but excluding, the next range's ``first``."""

    first: dict
    file: str
    rows: int


class RangePartitionedTable:
    """A versioned table with one row per ``key`` and one sorted file per key range.

    A merge rewrites only the ranges that contain changed keys, and splits any that exceed ``RANGE_ROWS``. The new
    files and the manifest of current ranges are committed as the next version by one atomic rename. Versions are
    consecutive from 0, and writing an existing version is a no-op, so reruns are idempotent. Old versions are
    never deleted. Concurrent writers are not supported.

    Keys must be non-null integers or strings. ``derived_exprs`` can define a key column as SQL over other columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        **derived_exprs: str,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.key = list(key)
        self.schema = StructType.fromDDL(schema)
        self._derived = [f"{sql} AS {name}" for name, sql in derived_exprs.items()]
        self._known_versions = 0

    def versions(self) -> list[int]:
        return list(range(self.next_version()))

    def next_version(self) -> int:
        """Return the next version number, using exponential search to avoid listing all versions."""
        step = 1
        while step:
            if exists(self.spark, self._path(self._known_versions + step - 1)):
                self._known_versions, step = self._known_versions + step, 2 * step
            else:
                step //= 2
        return self._known_versions

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one with a version lower than ``before``."""
        return self._scan(self._ranges(before)).select(*self.schema.names)

    def read_near(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but include derived columns and prune to ranges that may contain a key in ``lookup_df``.

        ``lookup_df`` may contain just a prefix of the key columns. The ranges also contain other keys, so join the
        result to get exact matches.
        """
        ranges = self._ranges(before)
        key_prefix = [name for name in self.key if name in lookup_df.columns]
        if not key_prefix or key_prefix != self.key[: len(key_prefix)]:
            raise ValueError(f"probes need the first columns of the key {self.key}")
        if len(ranges) > 1:
            last_id = self._range_number(ranges, lookup_df, key_prefix)
            first_id = (
                last_id
                if key_prefix == self.key
                else self._range_number(ranges, lookup_df, key_prefix, strictly=True)
            )
            range_ids_df = (
                lookup_df.select(first_id, last_id)
                .toDF("first", "last")
                .selectExpr("explode(sequence(first, last))")
            )
            ranges = [
                ranges[range_id] for (range_id,) in range_ids_df.distinct().collect()
            ]
        return self._scan(ranges)

    def written_by(self, version: int) -> DataFrame:
        """Read the ranges rewritten by ``version``, including derived columns."""
        return self._scan(
            [
                entry
                for entry in self._ranges(version + 1)
                if entry.file.startswith(f"version_{version}/")
            ]
        )

    def merge(self, version: int, source_df: DataFrame, deleted: str = "false") -> None:
        """Upsert ``source_df``, deleting the rows that match the ``deleted`` predicate. Source keys must be unique."""
        if version < self.next_version():
            return
        if version > self._known_versions:
            raise ValueError(
                f"the next version of {self.folder} is {self._known_versions}, not {version}"
            )
        ranges = self._ranges(version)
        cast_exprs = (
            f"cast({field.name} AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        changes = source_df.selectExpr(
            *cast_exprs, f"({deleted}) IS TRUE AS _deleted"
        ).selectExpr("*", *self._derived)
        changes = checkpoint(
            changes.withColumn("_range", self._range_number(ranges, changes, self.key))
        )
        change_counts = dict(changes.groupBy("_range").count().collect())
        if None in change_counts:
            raise ValueError(f"the key {self.key} must not hold a null")

        with publishing(self.spark, self._path(version)) as staging_dir:
            rewritten = (
                self._rewrite(ranges, changes, change_counts, staging_dir, version)
                if change_counts
                else {}
            )
            unchanged = {
                range_id: [entry]
                for range_id, entry in enumerate(ranges)
                if range_id not in change_counts
            }
            manifest = [
                entry
                for _, entries in sorted((unchanged | rewritten).items())
                for entry in entries
            ]
            write_text(
                self.spark, f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(manifest)
            )

    def _rewrite(
        self,
        ranges: list[_KeyRange],
        changes: DataFrame,
        row_counts: dict[int, int],
        folder: str,
        version: int,
    ) -> dict[int, list[_KeyRange]]:
        """Rewrite the changed ranges and return their replacements, keyed by the original range ID."""
        row_counts = {
            range_id: count + (ranges[range_id].rows if ranges else 0)
            for range_id, count in row_counts.items()
        }
        recency_rank = row_number().over(
            Window.partitionBy("_range", *self.key).orderBy(desc("_deleted"))
        )
        deduplicated_dfs = (
            df.withColumn("_age", recency_rank).filter(
                "_age = 1 AND _deleted IS NOT TRUE"
            )
            for df in self._in_files(ranges, changes, row_counts)
        )
        merged_df = reduce(DataFrame.union, deduplicated_dfs).sortWithinPartitions(
            "_range", *self.key
        )
        merged_df.select("_range", *self.schema.names).write.parquet(
            folder, partitionBy="_range"
        )

        written_df = self.spark.read.schema(
            f"{self.schema.toDDL()}, _range int"
        ).parquet(folder)
        written_df = written_df.selectExpr(
            "*", "_metadata.file_name AS _file", *self._derived
        )
        min_key = F.min(_to_sort_key(written_df, self.key))
        file_stats = written_df.groupBy("_range", "_file").agg(
            min_key, to_json(min_key), F.count("*")
        )
        new_ranges = defaultdict(list)
        for range_id, file_name, _, key_json, count in sorted(
            file_stats.collect(), key=lambda row: row[2]
        ):
            new_ranges[range_id].append(
                _KeyRange(
                    json.loads(key_json),
                    f"version_{version}/_range={range_id}/{file_name}",
                    count,
                )
            )
        return new_ranges

    def _in_files(
        self, ranges: list[_KeyRange], changes: DataFrame, row_counts: dict[int, int]
    ) -> list[DataFrame]:
        """Repartition for writing, keeping ranges that fit one file whole and splitting others into half-full files."""

        def get_range_rows(range_ids: list[int]) -> DataFrame:
            range_changes = changes.filter(col("_range").isin(range_ids))
            return (
                range_changes.unionByName(
                    self._numbered(ranges, range_ids), allowMissingColumns=True
                )
                if ranges
                else range_changes
            )

        max_rows = RANGE_ROWS(self.spark)
        partitioned_dfs = []
        if small_ids := [
            range_id for range_id, count in row_counts.items() if count <= max_rows
        ]:
            partitioned_dfs.append(
                get_range_rows(small_ids).repartition(len(small_ids), "_range")
            )
        if large_ids := [
            range_id for range_id, count in row_counts.items() if count > max_rows
        ]:
            num_files = math.ceil(2 * sum(map(row_counts.get, large_ids)) / max_rows)
            partitioned_dfs.append(
                get_range_rows(large_ids).repartitionByRange(
                    num_files, "_range", *self.key
                )
            )
        return partitioned_dfs

    def _numbered(self, ranges: list[_KeyRange], range_ids: list[int]) -> DataFrame:
        """Read the given ranges, deriving ``_range`` from each row's source file to avoid a key search."""
        df = self._scan([ranges[range_id] for range_id in range_ids])
        if len(range_ids) == 1:
            return df.withColumn("_range", lit(range_ids[0]))
        file_to_range = from_json(
            lit(
                json.dumps({ranges[range_id].file: range_id for range_id in range_ids})
            ),
            "map<string,int>",
        )
        lookup_df = self.spark.range(0, 1, 1, 1).select(
            explode(file_to_range).alias("_file", "_range")
        )
        with_file_df = df.withColumn(
            "_file", expr("substring_index(_metadata.file_path, '/', -3)")
        )
        range_col = expr(
            "coalesce(_range, raise_error(concat('no range has the file ', _file)))"
        )
        return (
            with_file_df.join(broadcast(lookup_df), "_file", "left")
            .withColumn("_range", range_col)
            .drop("_file")
        )

    def _range_number(
        self,
        ranges: list[_KeyRange],
        df: DataFrame,
        key_cols: list[str],
        strictly: bool = False,
    ) -> Column:
        """Binary search for the last range starting at or before each key (only before, if ``strictly``).

        The result is null if any key column is null.
        """
        key = _to_sort_key(df, key_cols)
        array_type = df.select(array(key)).schema[0].dataType
        lower_bounds = from_json(
            lit(json.dumps([entry.first for entry in ranges])), array_type
        )

        def meets_lower_bound(index: Column) -> Column:
            return (
                get(lower_bounds, index) < key
                if strictly
                else get(lower_bounds, index) <= key
            )

        def advance(index: Column, step: Column) -> Column:
            return when(meets_lower_bound(index + step), index + step).otherwise(index)

        steps = [1 << power for power in reversed(range(len(ranges).bit_length()))]
        range_id, last_id = lit(0), len(ranges) - 1
        if last_id > 0:
            # Fast path: keys that increase over time usually fall in the last range.
            range_id = when(meets_lower_bound(lit(last_id)), last_id).otherwise(
                aggregate(lit(steps), range_id, advance)
            )
        return when(
            expr(" AND ".join(f"{name} IS NOT NULL" for name in key_cols)), range_id
        )

    def _ranges(self, before: int | None) -> list[_KeyRange]:
        num_versions = (
            self.next_version() if before is None else min(before, self.next_version())
        )
        manifest_json = (
            read_text(self.spark, f"{self._path(num_versions - 1)}/{_MANIFEST_FILE}")
            if num_versions > 0
            else "[]"
        )
        return [_KeyRange(*entry) for entry in json.loads(manifest_json)]

    def _scan(self, ranges: list[_KeyRange]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/{entry.file}" for entry in ranges)
        )
        return (df if ranges else df.limit(0)).selectExpr("*", *self._derived)

    def _path(self, version: int) -> str:
        return f"{self.folder}/version_{version}"


def _to_sort_key(df: DataFrame, key_cols: list[str]) -> Column:
    """Pack key columns into a struct. Strings are cast to binary, which sorts the same and round-trips through JSON."""
    dtypes = dict(df.dtypes)
    return struct(
        *(
            expr(f"binary({name}) AS {name}" if dtypes[name] == "string" else name)
            for name in key_cols
        )
    )
