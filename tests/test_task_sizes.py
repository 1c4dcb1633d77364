"""Test that no task receives an entire skewed group, even if a third of its rows share one vector."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from strandfront.functions.vectors import vector_sum
from strandfront.kernels import loads
from strandfront.kernels.dominance import front_ranks
from strandfront.operators import neighbors
from strandfront.operators.archives import margin_archive
from strandfront.operators.duplicates import find_near_duplicates
from strandfront.operators.indicator_fitness import select_by_indicator
from strandfront.operators.neighbors import with_neighbors
from strandfront.operators.ranking import with_front_rank
from strandfront.operators.selection import (
    select_by_stepwise_crowding,
    select_by_strength,
)
from strandfront.operators.windows import anchored_windows, as_instants
from strandfront.plans import arrays, tasks
from strandfront.plans.limits import TASK_ROWS, TILE_ROWS, settings
from tests.support import generate_points

GROUP_ROWS, LIMIT = 6000, 500
FAMILY_KEYS = ["family"]


def with_variables(df):
    return df.withColumn("variables", col("objectives"))


def project_onto_simplex(df, n_objectives):
    """Replace the objectives with higher-dimensional points on the unit simplex, so that no row dominates another."""
    weights_expr = f"transform(sequence(1, {n_objectives}), axis -> 1D + pmod(xxhash64(objectives, axis), 16))"
    return df.withColumn(
        "objectives",
        expr(f"transform({weights_expr}, share -> share / {vector_sum(weights_expr)})"),
    )


@pytest.fixture
def hot_group(spark):
    x_expr = f"IF(id % 3 = 0, 0.5D, id / {GROUP_ROWS})"
    columns = (
        "int(id < 0) AS family",
        "id",
        f"array({x_expr}, 1 - sqrt({x_expr})) AS objectives",
        "0D AS violation",
    )
    return spark.range(GROUP_ROWS).selectExpr(*columns)


@pytest.fixture(autouse=True)
def guarded_kernels(monkeypatch):
    """Fail any task that receives a group with more than three times the row limit."""
    original_whole_groups = tasks.whole_groups
    original_to_numpy = tasks.to_numpy
    max_rows = 3 * LIMIT

    def check_group_size(size):
        if size > max_rows:
            raise MemoryError(f"a group of {size} rows reached one task")

    def guarded_whole_groups(batches, keys):
        for table, bounds in original_whole_groups(batches, keys):
            check_group_size(np.diff(bounds).max())
            yield table, bounds

    def guarded_to_numpy(table, names):
        check_group_size(table.num_rows)
        return original_to_numpy(table, names)

    monkeypatch.setattr(tasks, "whole_groups", guarded_whole_groups)
    monkeypatch.setattr(tasks, "to_numpy", guarded_to_numpy)


def create_front_df(spark, points):
    rows = [(0, point_id, point, 0.0) for point_id, point in enumerate(points.tolist())]
    return spark.createDataFrame(
        rows, "family int, id long, objectives array<double>, violation double"
    )


def test_pairwise_terms_per_task_are_bounded_even_if_group_fits_in_one_task(
    spark, monkeypatch
):
    points = generate_points("surface", 3000, 2)
    expected = np.flatnonzero(loads.indicator_survivors(points, points, 50))
    original_remove = loads.remove_most_loaded

    def guarded_remove(candidates, current_loads, scale, *limits):
        term_counts = []

        class CountingScale(type(scale)):
            def loads(self, sources, targets):
                term_counts.append(len(sources) * len(targets))
                return super().loads(sources, targets)

        survivors = original_remove(
            candidates,
            current_loads,
            CountingScale(scale.largest, scale.digit_bits),
            *limits,
        )
        if sum(term_counts) > 70 * 200**2:
            raise MemoryError(f"one task computed {sum(term_counts)} terms")
        return survivors

    monkeypatch.setattr(
        "strandfront.operators.indicator_fitness.remove_most_loaded", guarded_remove
    )
    monkeypatch.setattr(
        "strandfront.operators.indicator_fitness.indicator_survivors", None
    )
    monkeypatch.setattr(tasks, "whole_groups", arrays.whole_groups)
    monkeypatch.setattr(tasks, "to_numpy", arrays.to_numpy)
    with settings(spark, {TILE_ROWS.key: 200}):
        selected_df = select_by_indicator(
            create_front_df(spark, points), FAMILY_KEYS, "id", 50
        )
        assert sorted(row.id for row in selected_df.collect()) == expected.tolist()


@pytest.mark.parametrize("limit", [60, 1000])
def test_neighbors_are_returned_only_for_query_rows(spark, limit):
    front_df = create_front_df(spark, generate_points("copies", 300, 2))
    with settings(spark, {TASK_ROWS.key: limit, "spark.sql.shuffle.partitions": 3}):
        actual = with_neighbors(
            front_df, FAMILY_KEYS, "id", 3, asking="id % 7 = 6"
        ).collect()
    assert sorted(actual) == sorted(
        with_neighbors(front_df, FAMILY_KEYS, "id", 3).filter("id % 7 = 6").collect()
    )


def test_only_neighbor_lists_near_cell_boundaries_are_shuffled(spark, monkeypatch):
    front_df = create_front_df(spark, generate_points("cloud", 4 * LIMIT, 2))
    shuffled_dfs = []
    original_merge = neighbors._merged_lists
    monkeypatch.setattr(
        neighbors,
        "_merged_lists",
        lambda lists_df, *args: shuffled_dfs.append(lists_df)
        or original_merge(lists_df, *args),
    )
    with settings(spark, {TASK_ROWS.key: LIMIT, "spark.sql.shuffle.partitions": 3}):
        assert with_neighbors(front_df, FAMILY_KEYS, "id", 3).count() == 4 * LIMIT
        assert 0 < shuffled_dfs[0].count() < 2 * LIMIT


@pytest.mark.parametrize(
    "shape, width, count, apart",
    [
        ("copies", 2, 20, False),
        ("copies", 3, 2, True),
        ("grid", 1, 3, True),
        ("grid", 2, 150, False),
    ],
)
def test_partitioned_neighbors_match_single_task_and_preserve_edge_case_rows(
    spark, shape, width, count, apart
):
    edge_case_exprs = (
        "IF(id % 2 = 0, 9007199254740993 + id, NULL) AS big",
        "IF(id % 3 = 0, map('a', id), NULL) AS tags",
    )
    front_df = create_front_df(spark, generate_points(shape, 400, width)).selectExpr(
        "*", *edge_case_exprs
    )
    front_df = front_df.union(front_df.filter("id % 50 = 0"))
    with settings(spark, {TASK_ROWS.key: 120, "spark.sql.shuffle.partitions": 3}):
        partitioned_rows = with_neighbors(
            front_df, FAMILY_KEYS, "id", count, apart=apart
        ).collect()
    single_task_rows = with_neighbors(
        front_df, FAMILY_KEYS, "id", count, apart=apart
    ).collect()
    assert sorted(map(repr, partitioned_rows)) == sorted(map(repr, single_task_rows))


def test_ranking_ten_times_the_task_row_limit_runs_at_most_fifty_jobs(spark):
    points = generate_points("cloud", 100_000, 2)
    sc = spark.sparkContext
    table = pa.table(
        {
            "family": [0] * len(points),
            "id": np.arange(len(points)),
            "objectives": points.tolist(),
        }
    )
    with settings(
        spark, {TASK_ROWS.key: 10_000}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(tasks, "whole_groups", arrays.whole_groups)
        patch.setattr(tasks, "to_numpy", arrays.to_numpy)
        sc.setJobGroup("ranks", "counted by the test")
        ranked_table = (
            with_front_rank(spark.createDataFrame(table), FAMILY_KEYS, "objectives")
            .toArrow()
            .sort_by("id")
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert ranked_table["front_rank"].to_pylist() == front_ranks(points).tolist()
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("ranks")) <= 50
