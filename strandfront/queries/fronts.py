"""Queries that evaluate the Pareto fronts saved by solver runs (``front_points``) against ``reference_points``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strandfront.jobs.studies import StudyFolder, update_reference
from strandfront.operators import indicators, runs
from strandfront.plans.limits import TILE_ROWS
from strandfront.plans.lineage import new_scratch_path
from strandfront.queries.inputs import (
    front_points,
    read_group_sizes,
    read_reference_fronts,
)


def front_hypervolume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each front's hypervolume: the volume of objective space it dominates."""
    return _evaluate_indicator(spark, folder, indicators.front_hypervolume)


def front_generational_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the generational distance (GD) from each front to the reference front."""
    return _evaluate_indicator(spark, folder, indicators.generational_distance)


def front_inverted_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each front's inverted generational distance (IGD), which measures coverage of the reference front."""
    return _evaluate_indicator(spark, folder, indicators.inverted_distance)


def front_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spread indicator (uniformity and extent) for each two-objective front."""
    return _evaluate_indicator(spark, folder, indicators.spread, "size(objectives) = 2")


def front_generalized_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each front's generalized spread, which measures uniformity for any number of objectives."""
    return _evaluate_indicator(spark, folder, indicators.generalized_spread)


def front_epsilon_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each front's additive epsilon: the smallest shift at which it weakly dominates every reference point."""
    return _evaluate_indicator(spark, folder, indicators.additive_epsilon)


def front_epsilon_multiplicative(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each front's multiplicative epsilon: the smallest factor within which it approximates every reference point."""
    return _evaluate_indicator(spark, folder, indicators.multiplicative_epsilon)


def front_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each objective value using the range of its problem's reference front."""
    return indicators.normalized_objectives(
        front_points(spark, folder), read_reference_fronts(spark, folder)
    )


def nearest_reference_point(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest reference point for each front point."""
    return indicators.nearest_reference_points(
        front_points(spark, folder), read_reference_fronts(spark, folder)
    )


def front_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points added and removed between a run's consecutive saved fronts to detect stagnation."""
    return runs.front_changes(
        front_points(spark, folder),
        read_group_sizes(spark, folder, "front_points", runs.RUN),
    )


def evaluations_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of evaluations each run needed to reach 98% of the reference front's hypervolume."""
    front_groups = read_group_sizes(
        spark, folder, "front_points", runs.FRONT, TILE_ROWS
    )
    return runs.evaluations_to_target(
        front_points(spark, folder),
        read_reference_fronts(spark, folder),
        fronts=front_groups,
    )


def study_run_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all five quality indicators for each run's final front and write the study's result folders."""
    study = StudyFolder(spark, new_scratch_path(spark, "study"))
    return study.add_runs(
        front_points(spark, folder), read_reference_fronts(spark, folder)
    )


def study_algorithm_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the algorithms on each problem by the median hypervolume of their runs."""
    run_groups = read_group_sizes(spark, folder, "front_points", runs.RUN, TILE_ROWS)
    return runs.rank_algorithms(
        front_points(spark, folder), read_reference_fronts(spark, folder), run_groups
    )


def reference_front_update(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all reported fronts into each problem's reference front and write the updated fronts."""
    reference_df = read_reference_fronts(spark, folder).points
    return update_reference(
        front_points(spark, folder), reference_df, new_scratch_path(spark, "fronts")
    )


def _evaluate_indicator(
    spark: SparkSession, folder: str, indicator: Callable, condition: str = "true"
) -> DataFrame:
    front_groups = read_group_sizes(
        spark, folder, "front_points", runs.FRONT, TILE_ROWS
    )
    return indicator(
        front_points(spark, folder).filter(condition),
        read_reference_fronts(spark, folder),
        front_groups,
    )
