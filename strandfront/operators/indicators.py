"""Quality indicators that compare reported fronts with the best known front of their problem.

``points`` has the columns ``problem``, ``point_id`` and ``objectives``. ``by`` lists the grouping keys that
identify a front and must include ``problem``. Each indicator returns one row per front, with ``n_points``.
Fronts without a usable reference are omitted.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandfront.functions.vectors import distance, scaled
from strandfront.kernels.indicators import indicator_values, nearest_gaps
from strandfront.kernels.neighbors import find_minimax_points
from strandfront.operators.extremes import objective_bounds
from strandfront.operators.hypervolume import hypervolume
from strandfront.operators.neighbors import nearest_members, with_neighbors
from strandfront.plans.groups import Grouping, Groups, grouping_keys
from strandfront.plans.limits import TILE_ROWS
from strandfront.plans.lineage import broadcast_if_small
from strandfront.plans.lookup import LookupTable
from strandfront.plans.ordering import lag_value, with_window_columns

_HAS_CONSTANT_OBJECTIVE = (
    "array_contains(zip_with(_low, _high, (_a, _b) -> _a = _b), true)"
)
_SIGNS = "transform(objectives, _x -> int(signum(_x)))"


class ReferenceFronts:
    """The best known fronts, built from rows of ``problem``, ``ref_id`` and ``objectives``."""

    def __init__(self, points: DataFrame):
        self.points = points.select("problem", "ref_id", "objectives")

    @cached_property
    def limits(self) -> DataFrame:
        return broadcast_if_small(objective_bounds(self.points, ["problem"]))

    @cached_property
    def usable_limits(self) -> DataFrame:
        """The objective bounds of the problems whose reference front has no constant objective."""
        return self.limits.filter(f"NOT {_HAS_CONSTANT_OBJECTIVE}")

    @cached_property
    def plain(self) -> LookupTable:
        return LookupTable(self.points, ["problem"])

    @cached_property
    def scaled(self) -> LookupTable:
        return LookupTable(self.scale(self.points), ["problem"])

    def scale(self, df: DataFrame) -> DataFrame:
        """Normalize ``objectives`` so that the reference spans the unit cube; drop rows without a usable reference."""
        normalized = expr(scaled("objectives", "_low", "_high"))
        return (
            df.join(self.usable_limits, "problem")
            .withColumn("objectives", normalized)
            .select(*df.columns)
        )

    def unusable(self, df: DataFrame) -> DataFrame:
        """Return the problems in ``df`` whose points cannot be normalized, with the ``reason``."""
        problems = (
            df.select("problem")
            .distinct()
            .join(objective_bounds(self.points, ["problem"]), "problem", "left")
        )
        reason_expr = "IF(_low IS NULL, 'no_points', 'constant_objective') AS reason"
        return problems.filter(f"_low IS NULL OR {_HAS_CONSTANT_OBJECTIVE}").selectExpr(
            "problem", reason_expr
        )


def normalized_objectives(points: DataFrame, reference: ReferenceFronts) -> DataFrame:
    """Return one row per point and objective, ``scaled`` to the reference bounds and ``inverted`` within [0, 1]."""
    return (
        points.join(reference.limits, "problem")
        .selectExpr(
            "point_id",
            "_low",
            "_high",
            "posexplode(objectives) AS (objective_no, value)",
        )
        .selectExpr(
            "*", "_low[objective_no] AS ref_min", "_high[objective_no] AS ref_max"
        )
        .withColumn("scaled", expr("try_divide(value - ref_min, ref_max - ref_min)"))
        .withColumn(
            "inverted",
            expr(
                "CASE WHEN scaled < 0 THEN 1 WHEN scaled > 1 THEN 0 ELSE 1 - scaled END"
            ),
        )
        .drop("_low", "_high", "value")
    )


def nearest_reference_points(
    points: DataFrame, reference: ReferenceFronts
) -> DataFrame:
    """Return each point's nearest reference point (lowest ``ref_id`` on ties) and the unscaled ``distance`` to it."""
    return nearest_members(points, reference.plain, "point_id").withColumnRenamed(
        "member_id", "ref_id"
    )


def front_hypervolume(
    points: DataFrame, reference: ReferenceFronts, by: Grouping
) -> DataFrame:
    """Compute ``hv``: the fraction of the reference's bounding box that the front dominates. Higher is better."""
    return hypervolume(reference.scale(points), by)


def generational_distance(
    points: DataFrame, reference: ReferenceFronts, by: Grouping
) -> DataFrame:
    """Compute ``gd``: the square root of the summed squared distances to the reference, divided by ``n_points``."""
    totals = _aggregate_min_distances(
        reference.scale(points),
        Groups.of(points, by),
        reference.scaled,
        _squared_nearest_distances,
        "sum",
        True,
    )
    return totals.selectExpr(
        *grouping_keys(by), "n_points", "sqrt(total) / n_points AS gd"
    )


def inverted_distance(
    points: DataFrame, reference: ReferenceFronts, by: Grouping
) -> DataFrame:
    """Compute ``igd``: the ``generational_distance`` from the ``n_reference`` reference points to the front."""
    totals = _aggregate_min_distances(
        reference.scale(points),
        Groups.of(points, by),
        reference.scaled,
        _squared_nearest_distances,
        "sum",
    )
    return totals.selectExpr(
        *grouping_keys(by),
        "n_points",
        "n_reference",
        "sqrt(total) / n_reference AS igd",
    )


def additive_epsilon(
    points: DataFrame, reference: ReferenceFronts, by: Grouping
) -> DataFrame:
    """Compute ``epsilon``: the smallest shift that makes the unscaled front weakly dominate every reference point."""

    def compute_min_shifts(ref_points, front):
        return find_minimax_points(ref_points, front, np.subtract)[1]

    totals = _aggregate_min_distances(
        points, Groups.of(points, by), reference.plain, compute_min_shifts, "max"
    )
    return totals.selectExpr(*grouping_keys(by), "n_points", "total AS epsilon")


def multiplicative_epsilon(
    points: DataFrame, reference: ReferenceFronts, by: Grouping
) -> DataFrame:
    """Like ``additive_epsilon``, with a factor instead of a shift; null where an objective is zero or changes sign."""

    def compute_min_factors(ref_points, front):
        return find_minimax_points(ref_points, front, np.divide)[1]

    def get_common_signs(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
        signs = df.selectExpr(*keys, f"{_SIGNS} AS signs").distinct()
        return signs.groupBy(*keys).agg(
            expr(f"IF(count(*) = 1, min(signs), NULL) AS {alias}")
        )

    keys = grouping_keys(by)
    return (
        _aggregate_min_distances(
            points, Groups.of(points, by), reference.plain, compute_min_factors, "max"
        )
        .join(get_common_signs(points, keys, "own"), keys)
        .join(get_common_signs(reference.points, ["problem"], "other"), "problem")
        .selectExpr(
            *keys,
            "n_points",
            "IF(own = other AND NOT array_contains(own, 0), total, NULL) AS epsilon",
        )
    )


def spread(points: DataFrame, reference: ReferenceFronts, by: Grouping) -> DataFrame:
    """Compute ``spread`` from the lexicographically sorted front's spacing and its offset from the reference endpoints.

    Intended for two objectives. 0 is ideal, and a single-point front scores 1.
    """
    groups = Groups.of(points, by)
    endpoint_aggs = expr("min(objectives) AS head"), expr("max(objectives) AS tail")
    reference_endpoints = (
        reference.scale(reference.points).groupBy("problem").agg(*endpoint_aggs)
    )
    lagged_df = with_window_columns(
        reference.scale(points),
        groups,
        ["objectives", "point_id"],
        _before=lag_value("objectives"),
    )
    endpoint_distance = (
        f"{distance('head', 'ref_head')} + {distance('tail', 'ref_tail')}"
    )
    return (
        _gap_deviation(
            lagged_df.withColumn("gap", expr(distance("objectives", "_before"))),
            groups,
            *endpoint_aggs,
        )
        .join(reference_endpoints.toDF("problem", "ref_head", "ref_tail"), "problem")
        .selectExpr(
            *groups.keys, "n_points", f"{_spread_ratio(endpoint_distance)} AS spread"
        )
    )


def generalized_spread(
    points: DataFrame, reference: ReferenceFronts, by: Grouping
) -> DataFrame:
    """Compute ``generalized_spread``, which extends ``spread`` to any number of objectives.

    Gaps are distances to the nearest distinct point, and the endpoints are the reference points that
    maximize each objective. A front whose points are all equal scores 1.
    """
    groups = Groups.of(points, by)
    normalized_df = reference.scale(points)
    extreme_points = (
        reference.scale(reference.points)
        .selectExpr("*", "explode(sequence(1L, size(objectives))) AS axis")
        .groupBy("problem", "axis")
        .agg(
            expr(
                "max_by(objectives, struct(reverse(slice(objectives, 1, axis)), ref_id)) AS objectives"
            )
        )
    )
    extreme_distances = _aggregate_min_distances(
        normalized_df,
        groups,
        LookupTable(extreme_points, ["problem"]),
        nearest_gaps,
        "sum",
    )
    gaps = with_neighbors(normalized_df, groups, "point_id", 1, apart=True).selectExpr(
        *groups.keys, "get(neighbor_distances, 0) AS gap"
    )
    return (
        _gap_deviation(gaps, groups)
        .join(extreme_distances.select(*groups.keys, "total"), list(groups.keys))
        .selectExpr(
            *groups.keys, "n_points", f"{_spread_ratio('total')} AS generalized_spread"
        )
    )


# The indicators of a study, keyed by the name of the file that stores their values.
INDICATORS = {
    "HV": front_hypervolume,
    "GD": generational_distance,
    "IGD": inverted_distance,
    "SPREAD": spread,
    "EPSILON": additive_epsilon,
}


def score_fronts(
    points: DataFrame,
    reference: ReferenceFronts,
    by: Grouping,
    names: Sequence[str] = tuple(INDICATORS),
) -> DataFrame:
    """Return one row per front, with a lower-case column for each of the requested ``INDICATORS``; null if undefined.

    Fronts that fit in a tile are shuffled once, and all their indicators are computed in a single pass.
    """
    if unknown := set(names) - set(INDICATORS):
        raise ValueError(
            f"unknown indicators {sorted(unknown)}; choose from {', '.join(INDICATORS)}"
        )
    groups = Groups.of(points, by, TILE_ROWS)
    keys = list(groups.keys)
    columns = [name.lower() for name in names]

    def compute_indicators(front, ref_ids=None, others=None):
        values = (
            [np.nan] * len(names)
            if others is None
            else indicator_values(front, others, names)
        )
        return tuple([value] for value in values)

    def score_in_single_pass(small_df: DataFrame) -> DataFrame:
        output_schema = ", ".join(f"{column} double" for column in columns)
        scores = reference.plain.meet_groups(
            small_df,
            keys,
            compute_indicators,
            ["objectives"],
            output_schema,
            also_alone=True,
        )
        return scores.selectExpr(
            *keys, *(f"nanvl({column}, NULL) AS {column}" for column in columns)
        )

    def score_per_indicator(large_df: DataFrame) -> DataFrame:
        scores = (
            INDICATORS[name](large_df, reference, groups).select(*keys, name.lower())
            for name in names
        )
        return reduce(
            lambda acc, score_df: acc.join(score_df, keys, "left"),
            scores,
            large_df.select(*keys).distinct(),
        )

    return (
        groups.split(points, score_in_single_pass, score_per_indicator)
        if reference.plain.whole
        else score_per_indicator(points)
    )


def _squared_nearest_distances(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    return nearest_gaps(queries, others) ** 2


def _aggregate_min_distances(
    points: DataFrame,
    groups: Groups,
    lookup: LookupTable,
    distance_fn: Callable,
    agg_name: str,
    from_front: bool = False,
) -> DataFrame:
    """Aggregate each reference point's minimum distance to the front into a per-front ``total`` ("sum" or "max").

    With ``from_front`` the roles are swapped. A task that holds the entire opposite set aggregates its distances
    locally; otherwise it emits one per point, and the minimum across tasks is taken before aggregating.
    """
    keys = groups.keys
    has_full_reference = lookup.whole
    count_columns = (
        ("n_points", "n_reference") if from_front else ("n_reference", "n_points")
    )

    def compute_distances(point_ids, front, n_partitions, ref_ids, others):
        if from_front:
            ids = point_ids
            distances = distance_fn(front, others)
            n_opposite = len(others)
            is_complete = has_full_reference
        else:
            ids = ref_ids
            distances = distance_fn(others, front)
            n_opposite = len(front)
            is_complete = n_partitions[0] == 1
        if is_complete:
            return ids[:1], [getattr(distances, agg_name)()], [len(ids)], [n_opposite]
        return (
            ids,
            distances,
            np.ones(len(ids), np.int64),
            np.full(len(ids), n_opposite),
        )

    totals = lookup.meet_groups(
        groups.salted(points, "point_id"),
        [*keys, "_part"],
        compute_distances,
        ["point_id", "objectives", "_parts"],
        "id long, total double, own long, opposite long",
    )
    if groups.oversized is not None or not has_full_reference:
        totals = (
            totals.groupBy(*keys, "id")
            .agg(
                expr("min(total) AS total"),
                expr("max(own) AS own"),
                expr("sum(opposite) AS opposite"),
            )
            .groupBy(*keys)
            .agg(
                expr(f"{agg_name}(total) AS total"),
                expr("sum(own) AS own"),
                expr("max(opposite) AS opposite"),
            )
        )
    return totals.select(*keys, "total", "own", "opposite").toDF(
        *keys, "total", *count_columns
    )


def _gap_deviation(gaps: DataFrame, groups: Groups, *extra_aggs) -> DataFrame:
    """Return each front's total gap ``length`` and the summed absolute ``deviation`` from its mean gap."""
    gaps_with_mean = groups.with_totals(groups.pin(gaps), _mean="avg(gap)")
    agg_exprs = (
        "count(*) AS n_points",
        "sum(gap) AS length",
        "sum(abs(gap - _mean)) AS deviation",
    )
    return gaps_with_mean.groupBy(*groups.keys).agg(*map(expr, agg_exprs), *extra_aggs)


def _spread_ratio(endpoint_distance: str) -> str:
    return f"IF(length IS NULL, 1D, try_divide({endpoint_distance} + deviation, {endpoint_distance} + length))"
