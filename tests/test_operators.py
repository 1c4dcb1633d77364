"""Test operator options and invariants that the built-in queries do not exercise."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import length

from strandfront.functions.binary import byte_hash
from strandfront.functions.dominance import sort_order
from strandfront.functions.vectors import negate_vector
from strandfront.operators import selection, sort_checks, thinning, windows
from strandfront.operators.duplicates import find_near_duplicates
from strandfront.operators.indicator_fitness import select_by_indicator
from strandfront.operators.indicators import ReferenceFronts
from strandfront.operators.pairs import pair_distances
from strandfront.operators.ranking import with_front_rank
from strandfront.operators.skyline import skyline, skyline_by_rule
from strandfront.operators.strength import with_dominator_weight
from strandfront.plans.groups import Groups
from strandfront.plans.limits import settings
from strandfront.sources.tables import SCHEMAS
from tests import awkward_tables, brute_force
from tests.support import TINY_LIMITS, generate_points, points_to_rows, collect_tuples


def create_points_df(spark, points):
    rows = [(0, point_id, point, 0.0) for point_id, point in enumerate(points.tolist())]
    return spark.createDataFrame(
        rows, "family int, id long, objectives array<double>, violation double"
    ).checkpoint()


def ids(df):
    return sorted(row.id for row in df.select("id").collect())


def test_skyline_supports_custom_dominance_rule(spark, tiny_limits):
    points = generate_points("cloud", 120, 2)
    df = create_points_df(spark, points)
    maximal_ids = [
        point_id
        for point_id, b in enumerate(points)
        if not any(brute_force.pareto_dominates(b, a) for a in points)
    ]
    assert ids(skyline(df, ["family"], negate_vector("objectives"))) == maximal_ids
    custom_skyline_df = skyline_by_rule(
        df, ["family"], "id", lambda a, b: a.objectives[0] + 0.1 < b.objectives[0]
    )
    assert ids(custom_skyline_df) == [
        point_id
        for point_id, (x, _) in enumerate(points)
        if points[:, 0].min() + 0.1 >= x
    ]


def test_rejects_null_group_keys(spark):
    with pytest.raises(Exception, match="must not be null"):
        Groups.of(spark.sql("SELECT string(NULL) AS family"), ["family"])


def test_selects_best_and_worst_rows_by_named_sort_order(spark):
    rows = [
        (0, 1, 1, 9.0),
        (0, 2, 0, 1.0),
        (0, 3, 0, 2.0),
        (0, 4, 0, 2.0),
        (0, 5, 1, 9.0),
    ]
    df = spark.createDataFrame(
        rows, "family int, id long, front_rank int, crowding double"
    )
    assert ids(
        selection.select_best(df, ["family"], "id", sort_order("rank_crowding"))
    ) == [3]
    assert ids(selection.select_worst(df, ["family"], "id", sort_order("rank"))) == [1]
    with pytest.raises(ValueError, match="unknown sort order"):
        sort_order("luck")


def test_partition_violations_supports_custom_partitioner(spark):
    rows = [
        (0, "output", f"part-0000{partition}", len(key), key, b"")
        for partition in (0, 1)
        for key in (b"a", b"bb")
    ]
    records_df = spark.createDataFrame(rows, SCHEMAS["sort_records"])
    violations_df = sort_checks.partition_violations(
        records_df, lambda key, n_files: length(key) % n_files
    )
    assert sorted(
        collect_tuples(violations_df.select("actual_file", "record_pos"))
    ) == [(0, 1), (1, 2)]


def test_byte_hash_wraps_on_int32_overflow(spark):
    values = [b"", b"\x80", None, bytes(range(256)) * 9, b""]
    hashed_df = (
        spark.createDataFrame([(value,) for value in values], "data binary")
        .coalesce(1)
        .select(byte_hash("data"))
    )
    assert collect_tuples(hashed_df) == [
        (None if value is None else awkward_tables.byte_hash(value),)
        for value in values
    ]


def test_time_partitioned_windows_match_brute_force(spark):
    rng = random.Random(3)
    readings_by_tmc = {
        str(segment_id): [
            (rng.randrange(-span, span), rng.randrange(-9, 99)) for _ in range(size)
        ]
        for segment_id, (size, span) in enumerate(
            [(3000, 300), (400, 900), (60, 900), (9, 3), (3, 200)] * 4
        )
    }
    rows = [
        (tmc, *reading)
        for tmc, readings in readings_by_tmc.items()
        for reading in readings
    ]
    instants_df = windows.as_instants(
        spark.createDataFrame(rows, "tmc string, time_ms long, speed int")
    )
    with settings(
        spark,
        {
            "spark.strandfront.taskRows": 2,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        },
    ):
        actual = sorted(
            collect_tuples(windows.anchored_windows(instants_df, window_ms=5))
        )
    expected = [
        (tmc, *window)
        for tmc in readings_by_tmc
        for window in brute_force.anchored_windows(readings_by_tmc[tmc], 5)
    ]
    assert actual == sorted(expected)


@pytest.mark.parametrize("width", [2, 3])
def test_blockwise_crowding_truncation_matches_sequential_algorithm(spark, width):
    points = generate_points("surface", 240, width).round(2)
    front_df = create_points_df(spark, points).selectExpr("*", "3 AS quota")
    with settings(spark, {**TINY_LIMITS, "spark.strandfront.taskRows": 70}):
        selected_ids = ids(
            thinning.truncate_by_crowding(front_df, ["family"], "id", "quota")
        )
    single_front_rows = points_to_rows(points)
    for row in single_front_rows:
        row.violation = -1
    assert selected_ids == [
        row.id for row in brute_force.select_stepwise(single_front_rows, 3)
    ]


def test_indicator_selection_handles_duplicates_exceeding_tile_size(spark):
    points = generate_points("cloud", 100, 2)
    points[::4], points[1::4], points[2::4] = [0.7, 0.7], [0.7, 0.7], [0.7, 0.7]
    with settings(spark, {**TINY_LIMITS, "spark.strandfront.tileRows": 45}):
        selected_ids = ids(
            select_by_indicator(create_points_df(spark, points), ["family"], "id", 20)
        )
    assert selected_ids == [
        row.id for row in brute_force.select_by_indicator(points_to_rows(points), 20)
    ]


def test_finds_near_duplicates_across_bucket_boundaries(spark):
    chain_df = spark.range(40_000).selectExpr(
        "0 AS family", "id", "array(300 + id * 6e-11D, -id * 6e-11D) AS variables"
    )
    actual = collect_tuples(
        find_near_duplicates(chain_df, ["family"], "id").drop("family")
    )
    assert sorted(actual) == [(row_id, row_id - 1, 1) for row_id in range(1, 40_000)]


def test_pair_distances_for_high_dimensional_vectors(spark):
    points = generate_points("cloud", 4, 40)
    actual = sorted(
        collect_tuples(
            pair_distances(
                create_points_df(spark, points), ["family"], "id", gap="objectives"
            )
        )
    )
    assert actual == [
        (a, b, brute_force.distance(points[a], points[b]))
        for a, b in combinations(range(4), 2)
    ]


def test_ranks_and_weights_are_correct_when_cell_messages_exceed_task_limit(spark):
    points = generate_points("cloud", 400, 5)
    df = create_points_df(spark, points)
    rows = points_to_rows(points)
    expected_ranks = brute_force.ranks(rows)
    with settings(spark, {**TINY_LIMITS, "spark.strandfront.taskRows": 15}):
        assert (
            dict(
                collect_tuples(
                    with_front_rank(df, ["family"]).select("id", "front_rank")
                )
            )
            == expected_ranks
        )
        weighted_df = with_dominator_weight(df, ["family"], "objectives", "id", "total")
        totals = dict(collect_tuples(weighted_df.select("id", "total")))
    assert totals == {
        b.id: sum(a.id for a in rows if brute_force.dominates(a, b)) for b in rows
    }
