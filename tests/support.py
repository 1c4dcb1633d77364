"""Test helpers for building inputs, interrupting jobs, and reading and comparing results."""

import math
import os
from collections import Counter, defaultdict
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from strandfront.plans import limits
from strandfront.sources.tables import SCHEMAS

TINY_LIMITS = {
    limits.TASK_ROWS.key: 60,
    limits.TILE_ROWS.key: 50,
    limits.BROADCAST_ROWS.key: 40,
    limits.BLOCK_SPAN.key: 128,
    limits.SECTION_BYTES.key: 400,
    limits.RANGE_ROWS.key: 100,
    "spark.sql.shuffle.partitions": 3,
}


@cache
def table_rows(folder, name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def group_rows(rows, *keys):
    """Group rows into lists, keyed by the tuple of their ``keys`` values."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, key) for key in keys)].append(row)
    return groups


def run_sql(folder, sql):
    """Run ``sql`` in DuckDB against the Parquet tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_tuples(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def read_visible_files(folder):
    """Return the text of each file under ``folder`` by relative path, skipping hidden (``_`` or ``.``) paths."""
    paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    )
    visible_paths = (
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {
        str(path): (folder / path).read_bytes().decode()
        for path in sorted(visible_paths)
    }


def read_output_lines(folder):
    return sorted(
        line
        for text in read_visible_files(folder).values()
        for line in text.split("\n")[:-1]
    )


def write_stream_files(table, folder, num_files, first=0):
    """Split a table into Parquet files with increasing modification times to simulate sequential arrival."""
    folder.mkdir(exist_ok=True)
    rows_per_file = -(-len(table) // num_files)
    for index in range(num_files):
        path = folder / f"{first + index}.parquet"
        pq.write_table(table.slice(index * rows_per_file, rows_per_file), path)
        os.utime(path, (1e9 + first + index, 1e9 + first + index))


def generate_points(shape, num_points, num_dims, seed=0):
    """Generate a random matrix of points with the distribution named by ``shape``.

    The options are "cloud" (uniform), "grid" (many ties), "surface" (non-dominated),
    "diagonal" (highly correlated) and "copies" (many duplicates).
    """
    rng = np.random.default_rng(seed)
    points = rng.random((num_points, num_dims))
    if shape == "grid":
        return np.floor(points * 12) - 3
    if shape == "surface":
        return points / points.sum(axis=1, keepdims=True)
    if shape == "diagonal":
        return points[:, :1] + points / 50
    if shape == "copies":
        points[rng.random(num_points) < 0.4] = points[0]
    return points


def points_to_rows(points):
    """Convert a matrix of points to feasible rows for the brute-force implementations."""
    return [
        SimpleNamespace(id=index, objectives=point, violation=0)
        for index, point in enumerate(points.tolist())
    ]


@contextmanager
def watched_files(folder):
    """Count, per table, the existing Parquet files under ``folder`` that Spark is asked to read and the new ones."""

    def list_parquet_files():
        return set(Path(folder).rglob("*.parquet"))

    def parquet_spy(reader, *paths, **options):
        df = original_parquet(reader, *paths, **options)
        input_files.update(
            Path(unquote(urlparse(file).path)) for file in df.inputFiles()
        )
        return df

    def count_by_table(paths):
        return Counter(path.relative_to(folder).parts[0] for path in paths)

    original_parquet = DataFrameReader.parquet
    input_files = set()
    initial_files = list_parquet_files()
    file_counts = SimpleNamespace()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", parquet_spy)
        yield file_counts
    file_counts.read, file_counts.written = count_by_table(
        input_files & initial_files
    ), count_by_table(list_parquet_files() - initial_files)


def assert_counts_near_expected(counts, expected_counts):
    """Assert that every count is within about six standard deviations of its expected value."""
    assert set(counts) <= set(expected_counts)
    for outcome, mean in expected_counts.items():
        assert abs(counts.get(outcome, 0) - mean) <= 6 * math.sqrt(mean) + 6, outcome


def collect_partition_invariant(spark, query):
    """Collect ``query()`` and assert that splitting groups and changing the partitioning gives the same rows."""
    rows = query().collect()
    with limits.settings(spark, TINY_LIMITS):
        assert sorted(query().collect()) == sorted(rows)
    return rows


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9 or absolute of 1e-12."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list | tuple)
    ]
    return exact_values, repr(row)


def _is_close(a, b):
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
