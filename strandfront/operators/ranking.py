"""Non-dominated sorting of groups into successive Pareto fronts."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from strandfront.functions.dominance import CONSTRAINED_CRITERIA, is_infeasible_vector
from strandfront.kernels.dominance import (
    aggregate_dominators,
    front_ranks,
    select_top_fronts,
)
from strandfront.kernels.space import Arrays, project_onto_regions
from strandfront.plans.cells import CellPartitioning, join_on_point
from strandfront.plans.groups import Grouping, Groups, join_group_summary
from strandfront.plans.limits import TASK_ROWS
from strandfront.plans.lineage import with_join_hint, new_scratch_path, store
from strandfront.plans.ordering import numbered
from strandfront.plans.tasks import extend_groups, reduce_groups
from strandfront.storage import exists

_RANKED_SCHEMA = "_point array<double>, front_rank long"
_SCHEDULE_SCHEMA = (
    "_cell long, _wave long, _low array<double>, _high array<double>, _cells long"
)
# Sentinel ranks that mark a cell's own unranked points and the lower and upper corners of a region.
_UNRANKED, _LOW, _HIGH = -1, -2, -3
_DEFAULT_REGION_EXPRS = ("0L AS _region", "0L AS _region_wave")
# The partition to which cells write their final ranks.
_RESULTS_PARTITION = -1


def with_front_rank(
    df: DataFrame, by: Grouping, criteria: str = CONSTRAINED_CRITERIA
) -> DataFrame:
    """Add ``front_rank``: 0 for a non-dominated row, otherwise one more than the highest rank among its dominators.

    A group too large for one task is recursively bisected into cells. Each cell sends downstream cells only a skyline:
    the points that no point of equal or higher rank dominates when projected onto the target region. Cells that cannot
    dominate each other form a wave and run together in two jobs, so the job count grows roughly with the square root
    of the cell count, not with the number of fronts.
    """
    groups = Groups.of(df, by)
    return groups.split(
        df.withColumn("_point", expr(criteria)),
        lambda small_df: extend_groups(
            small_df, groups.keys, front_ranks, ["_point"], "front_rank long"
        ),
        lambda large_df: join_on_point(
            large_df, _rank_distinct_vectors(large_df, groups), groups.keys
        ),
    ).drop("_point")


def _rank_distinct_vectors(points: DataFrame, groups: Groups) -> DataFrame:
    """Rank the distinct vectors. Infeasible ones are totally ordered after all others, so a row number ranks them."""
    is_infeasible_sql = is_infeasible_vector("_point")
    observation = Observation()
    distinct_df = points.select(*groups.keys, "_point").distinct()
    vectors_df = store(
        distinct_df.observe(observation, expr(f"count_if({is_infeasible_sql}) AS n"))
    )
    ranked_df = _WavefrontRanker(
        vectors_df.filter(f"NOT {is_infeasible_sql}"), groups
    ).ranks()
    if not observation.get.get("n"):
        return ranked_df
    infeasible_df = vectors_df.filter(is_infeasible_sql)
    infeasible_groups = Groups.among(infeasible_df, observation.get["n"], groups.keys)
    front_counts_df = ranked_df.groupBy(*groups.keys).agg(
        expr("max(front_rank) + 1 AS _fronts")
    )
    infeasible_df = join_group_summary(
        numbered(infeasible_df, infeasible_groups, ["_point"], "_place"),
        front_counts_df,
        infeasible_groups,
        "left",
    )
    return ranked_df.unionByName(
        infeasible_df.selectExpr(
            *vectors_df.columns, "coalesce(_fronts, 0) + _place AS front_rank"
        )
    )


class _WavefrontRanker:
    """Ranks distinct vectors using a scratch table partitioned by wave.

    Each partition holds all the input for its cells: their unranked points, the skylines of ranked points from earlier
    waves, and the corners and waves of all regions. A wave therefore shuffles only its own partition, once, and then
    appends to the partitions of later waves and to the results partition.
    """

    def __init__(self, vectors_df: DataFrame, groups: Groups):
        self.spark = vectors_df.sparkSession
        self.keys = list(groups.keys)
        self.cell = [*groups.keys, "_cell"]
        self.path = new_scratch_path(self.spark, "ranks")
        self.cells = CellPartitioning.of(vectors_df, groups, aligned=True)
        self.unranked = self.cells.points.selectExpr(
            "*", f"{_UNRANKED}L AS front_rank", *_DEFAULT_REGION_EXPRS
        )
        schedule_df = reduce_groups(
            self.cells.regions,
            self.keys,
            _schedule_waves,
            ["_cell", "_low", "_high"],
            _SCHEDULE_SCHEMA,
        )
        observation = Observation()
        self.schedule = store(
            schedule_df.observe(
                observation, count("*").alias("n"), F.max("_wave").alias("last")
            )
        )
        self.n_cells = observation.get.get("n", 0)
        self.n_waves = (observation.get.get("last") or 0) + 1
        self.n_received = np.zeros(self.n_waves, np.int64)

    def ranks(self) -> DataFrame:
        corners_sql = (
            f"stack(2, _low, {_LOW}L, _high, {_HIGH}L) AS (_point, front_rank)"
        )
        regions_df = self.schedule.selectExpr(
            *self.keys,
            "_cells",
            corners_sql,
            "_cell AS _region",
            "_wave AS _region_wave",
        )
        replicated_regions_df = regions_df.withColumn(
            "_cell", expr("explode(sequence(0L, _cells - 1))")
        ).drop("_cells")
        cell_waves_df = with_join_hint(
            self.schedule.select(*self.cell, "_wave"), self.n_cells
        )
        # A group too small for a partitioning tree has a single, unscheduled cell, which defaults to wave 0.
        self._post(
            self.unranked.unionByName(replicated_regions_df)
            .join(cell_waves_df, self.cell, "left")
            .fillna({"_wave": 0})
        )
        for wave in range(self.n_waves):
            wave_df = self._fetch(wave)
            if self.n_received[wave] > TASK_ROWS(self.spark):
                wave_cells = replace(
                    self.cells, points=wave_df.filter(f"front_rank = {_UNRANKED}")
                )
                received_df = self._condensed(
                    wave_cells,
                    wave_df.filter("front_rank >= 0").drop("_region", "_region_wave"),
                )
                wave_df = wave_df.filter("front_rank < 0").unionByName(
                    received_df.selectExpr("*", *_DEFAULT_REGION_EXPRS)
                )
            input_columns = ["_cell", "_point", "front_rank", "_region", "_region_wave"]
            output_df = reduce_groups(
                wave_df,
                self.cell,
                _rank_cell,
                input_columns,
                f"_to long, _wave long, {_RANKED_SCHEMA}",
                heavy=True,
            )
            self._post(
                output_df.selectExpr(
                    *self.keys,
                    "_to AS _cell",
                    "_wave",
                    "_point",
                    "front_rank",
                    *_DEFAULT_REGION_EXPRS,
                )
            )
        return self._fetch(_RESULTS_PARTITION).select(
            *self.keys, "_point", "front_rank"
        )

    def _condensed(self, cells: CellPartitioning, received_df: DataFrame) -> DataFrame:
        """For cells that received more rows than fit in a task, keep only the maximum dominator rank per local point."""

        def find_max_dominator_ranks(local_points, received_points, received_ranks):
            return (
                local_points,
                aggregate_dominators(
                    local_points, received_points, received_ranks + 1, np.maximum
                )
                - 1,
            )

        def aggregate_per_point(large_df: DataFrame) -> DataFrame:
            partial_ranks_df = cells.receive(
                large_df,
                find_max_dominator_ranks,
                (["_point"], ["_point", "front_rank"]),
                _RANKED_SCHEMA,
            )
            dominated_df = partial_ranks_df.filter("front_rank >= 0")
            return dominated_df.groupBy(*self.cell, "_point").agg(
                expr("max(front_rank) AS front_rank")
            )

        return Groups.of(received_df, self.cell).split(
            received_df, lambda small_df: small_df, aggregate_per_point
        )

    def _post(self, df: DataFrame) -> None:
        """Append rows to their ``_wave`` partition, counting the ranked rows per wave during the write."""
        counts_sql = ", ".join(
            f"count_if(_wave = {wave} AND front_rank >= 0)"
            for wave in range(self.n_waves)
        )
        observed_df = df.observe(
            observation := Observation(), expr(f"array({counts_sql}) AS counts")
        )
        observed_df.write.parquet(self.path, mode="append", partitionBy="_wave")
        self.n_received += observation.get.get("counts", 0)

    def _fetch(self, wave: int) -> DataFrame:
        partition_path = f"{self.path}/_wave={wave}"
        if not exists(self.spark, partition_path):
            return self.unranked.limit(0)
        return self.spark.read.schema(self.unranked.schema).parquet(partition_path)


def _schedule_waves(cells: np.ndarray, low: np.ndarray, high: np.ndarray) -> Arrays:
    """Schedule each cell one wave after the last cell that could contain a dominator of its points."""
    order = np.argsort(cells)
    low, high = low[order], high[order]
    waves = np.zeros(len(cells), np.int64)
    for cell in range(1, len(cells)):
        waves[cell] = 1 + waves[:cell][(low[:cell] < high[cell]).all(axis=1)].max(
            initial=-1
        )
    return cells[order], waves, low, high, np.full(len(cells), len(cells))


def _rank_cell(
    cell: np.ndarray,
    points: np.ndarray,
    known: np.ndarray,
    regions: np.ndarray,
    waves: np.ndarray,
) -> Arrays:
    """Rank a cell's local points, and send each downstream cell the points that could determine a rank in it."""
    local_points = points[known == _UNRANKED]
    is_received = known >= 0
    ranks = front_ranks(
        local_points,
        aggregate_dominators(
            local_points, points[is_received], known[is_received] + 1, np.maximum
        ),
    )

    def select_skyline(indices, projected_points):
        return (
            indices[
                select_top_fronts(np.column_stack([projected_points, -ranks[indices]]))
            ],
        )

    low_indices, high_indices = (
        np.flatnonzero(known == sentinel)[np.argsort(regions[known == sentinel])]
        for sentinel in (_LOW, _HIGH)
    )
    target_cells, skyline_indices = project_onto_regions(
        local_points,
        points[low_indices],
        points[high_indices],
        select_skyline,
        skip=cell[0],
    )
    output_indices = np.append(np.arange(len(local_points)), skyline_indices)
    result_partitions = np.full(len(local_points), _RESULTS_PARTITION)
    return (
        np.append(result_partitions, target_cells),
        np.append(result_partitions, waves[low_indices[target_cells]]),
        local_points[output_indices],
        ranks[output_indices],
    )
