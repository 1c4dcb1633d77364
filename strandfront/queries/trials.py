"""Queries on ``trials``, the log of evaluated designs, which may be arbitrarily skewed by problem."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from strandfront.functions.dominance import sort_order
from strandfront.functions.vectors import vector_sum
from strandfront.jobs.archives import DailyArchive
from strandfront.operators import archives, extremes, grid, preferences, sampling
from strandfront.operators.duplicates import distinct_vectors
from strandfront.operators.hypervolume import estimate_hypervolume
from strandfront.operators.neighbors import with_neighbors
from strandfront.operators.ranking import with_front_rank
from strandfront.operators.selection import with_row_numbers
from strandfront.operators.skyline import skyline
from strandfront.plans.lineage import new_scratch_path
from strandfront.queries.inputs import (
    read_deduplicated_trials,
    read_valid_trials,
    read_reference_fronts,
    read_valid_rows,
)
from strandfront.sources.tables import read_table, stream_table
from strandfront.streaming.skyline import LiveSkyline

ARCHIVE_SIZE = 100
DRAWS = 10_000

_ID = "trial_id"
_PROBLEM = ("problem",)


def undominated_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-dominated trials (the skyline) of each problem."""
    skyline_df = skyline(read_valid_trials(spark, folder), _PROBLEM).dropDuplicates(
        [_ID]
    )
    return skyline_df.select(_ID, "problem", "objectives", "violation")


def skyline_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge trials into a persisted archive in daily batches, and return each member's entry and exit dates."""
    archive = DailyArchive(spark, new_scratch_path(spark, "archive"))
    archive.merge(read_valid_rows(spark, folder, "trials", "objectives", "violation"))
    return archive.table.read().select(_ID, "problem", "entered_on", "left_on")


def skyline_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the skyline from a stream of trials."""
    streaming_skyline = LiveSkyline(spark, new_scratch_path(spark, "live-skyline"))
    streaming_skyline.follow(
        stream_table(spark, folder, "trials"), read_table(spark, folder, "problems")
    )
    return streaming_skyline.table.read()


def trial_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all trials of each problem into successive non-dominated fronts."""
    return with_front_rank(*read_deduplicated_trials(spark, folder)).select(
        _ID, "problem", "front_rank"
    )


def distinct_objective_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each problem's trials by objective vector, returning the lowest trial ID and the trial count."""
    vectors_df = distinct_vectors(read_valid_trials(spark, folder), _PROBLEM, _ID)
    return vectors_df.selectExpr(_ID, "problem", "objectives", "n_rows AS n_trials")


def trial_orderings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's row number within its problem in lexicographic, objective-sum and feasible-first order."""
    orderings = {
        "pos_lexicographic": "lexicographic",
        "pos_sum": "objective_sum",
        "pos_feasible_first": "feasible_first",
    }
    numbered_df = with_row_numbers(
        *read_deduplicated_trials(spark, folder),
        _ID,
        **{c: sort_order(name) for c, name in orderings.items()},
    )
    return numbered_df.selectExpr(
        _ID, "problem", f"{vector_sum('objectives')} AS objective_sum", *orderings
    )


def nearest_distinct_neighbor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's nearest neighbor with a different objective vector."""
    return with_neighbors(
        *read_deduplicated_trials(spark, folder), _ID, 1, apart=True
    ).selectExpr(
        _ID,
        "problem",
        "get(neighbor_ids, 0) AS neighbor_id",
        "get(neighbor_distances, 0) AS distance",
    )


def nearest_neighbors(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Return each trial's nearest neighbors in objective space, including itself, and the distance to the farthest."""
    return with_neighbors(
        *read_deduplicated_trials(spark, folder), _ID, count
    ).selectExpr(
        _ID, "problem", "neighbor_ids", "element_at(neighbor_distances, -1) AS radius"
    )


def objective_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each problem's ideal point and the best and worst trial for each objective."""
    return extremes.objective_extremes(read_valid_trials(spark, folder), _PROBLEM, _ID)


def near_best_trials(spark: SparkSession, folder: str) -> DataFrame:
    """For each objective, return the trials within a relative tolerance of 0.75% of their problem's best value."""
    return extremes.filter_near_best(read_valid_trials(spark, folder), _PROBLEM, _ID)


def best_by_preference(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best trial for each of a problem's weight vectors."""
    weights_df = preferences.weight_vectors(
        read_table(spark, folder, "problems"), even_pairs=100
    )
    return preferences.best_by_preference(
        read_valid_trials(spark, folder), weights_df, _ID
    )


def weight_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """For each weight vector, return the nearest 10% of its problem's weight vectors."""
    return preferences.weight_neighborhoods(
        preferences.weight_vectors(read_table(spark, folder, "problems"))
    )


def grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trials in each occupied cell of a grid over each problem's objective space."""
    return grid.grid_density(
        *read_deduplicated_trials(spark, folder)
    ).withColumnRenamed("n_rows", "n_trials")


def crowding_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return each problem's non-dominated trials with the largest crowding distance."""
    archive_df = archives.crowding_archive(
        read_valid_trials(spark, folder), _PROBLEM, _ID, ARCHIVE_SIZE
    )
    return archive_df.select(_ID, "problem", "crowding")


def strength_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return each problem's non-dominated trials with the largest nearest-neighbor distance."""
    archive_df = archives.strength_archive(
        read_valid_trials(spark, folder), _PROBLEM, _ID, ARCHIVE_SIZE
    )
    return archive_df.select(_ID, "problem", "fitness")


def grid_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return each problem's non-dominated trials, truncated by evicting from the densest grid cells."""
    archive_df = archives.grid_archive(
        read_valid_trials(spark, folder), _PROBLEM, _ID, ARCHIVE_SIZE
    )
    return archive_df.select(_ID, "problem", "cell")


def inverse_density_sample(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Sample grid cells with probability inversely proportional to their trial count."""
    sample_df = sampling.sample_cells_by_inverse_density(
        *read_deduplicated_trials(spark, folder), DRAWS, seed
    )
    return sample_df.withColumnRenamed("n_rows", "n_trials")


def sparse_cell_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Sample trials from sparse regions using a binary tournament between random grid cells."""
    sample_df = sampling.sample_from_sparse_cells(
        *read_deduplicated_trials(spark, folder), _ID, DRAWS, seed
    )
    return sample_df.withColumnRenamed("n_rows", "n_trials")


def hypervolume_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the hypervolume of each problem's feasible trials, normalized by its reference front."""
    feasible_df = read_reference_fronts(spark, folder).scale(
        read_valid_trials(spark, folder).filter("violation >= 0")
    )
    counts_df = feasible_df.groupBy("problem").agg(
        count_distinct(_ID).alias("n_trials")
    )
    return counts_df.join(estimate_hypervolume(feasible_df, _PROBLEM), "problem")
