"""Exact and near-duplicate detection for vector columns."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, min_by, xxhash64

from strandfront.functions.vectors import vector_sum
from strandfront.kernels.neighbors import box_distances, distances
from strandfront.kernels.space import Arrays
from strandfront.plans.groups import Grouping, Groups, grouping_keys
from strandfront.plans.limits import TASK_ROWS
from strandfront.plans.lineage import broadcast_if_small, checkpoint
from strandfront.plans.ordering import numbered
from strandfront.plans.tasks import reduce_groups

# Two solutions are duplicates if the distance between their variables is below this threshold.
DUPLICATE_TOLERANCE = 1e-10

_QUERY_BATCH_SIZE = 256


def distinct_vectors(df: DataFrame, by: Grouping, id_column: str) -> DataFrame:
    """Deduplicate ``objectives`` within each group, returning the lowest id and the distinct id count ``n_rows``."""
    return (
        df.groupBy(
            xxhash64("objectives").alias("_hash"),
            *grouping_keys(by),
            col("objectives").alias("_vector"),
        )
        .agg(
            F.min(id_column).alias(id_column),
            min_by("objectives", id_column).alias("objectives"),
            count_distinct(id_column).alias("n_rows"),
        )
        .drop("_hash", "_vector")
    )


def find_near_duplicates(
    df: DataFrame, by: Grouping, id_column: str, tolerance: float = DUPLICATE_TOLERANCE
) -> DataFrame:
    """Find rows whose ``variables`` are closer than ``tolerance`` to those of a lower id in the same group.

    Returns the grouping keys, the id, the lowest matching id as ``duplicate_of``, and the match count ``n_earlier``.
    Rows are bucketed by a locality-sensitive hash; only buckets with more than one row are searched.
    """
    keys = grouping_keys(by)
    bucket_keys = [*keys, "_bucket"]
    bucketed = _assign_buckets(
        df.selectExpr(*keys, f"bigint({id_column}) AS _id", "variables"), tolerance
    )
    collision_groups = Groups.measure(bucketed, bucket_keys, 1)
    groups = collision_groups.relaxed(TASK_ROWS(df.sparkSession))
    tiles = groups.split(
        collision_groups.large(bucketed).withColumn("_weight", expr("1L")),
        lambda small_df: small_df.selectExpr("*", "0L AS _block", "0L AS _part"),
        lambda large_df: _split_into_tiles(large_df, groups),
    )
    matches = reduce_groups(
        tiles,
        [*bucket_keys, "_block", "_part"],
        lambda *arrays: _find_earlier_matches(*arrays, tolerance),
        ["_id", "variables", "_weight", "_asks"],
        f"{id_column} long, duplicate_of long, n_earlier long",
    )
    return matches.groupBy(id_column, *keys).agg(
        expr("min(duplicate_of) AS duplicate_of"), expr("sum(n_earlier) AS n_earlier")
    )


def drop_near_duplicates(df: DataFrame, by: Grouping, id_column: str) -> DataFrame:
    """Drop the rows reported by ``find_near_duplicates``."""
    df = checkpoint(df)
    return df.join(
        find_near_duplicates(df, by, id_column),
        [*grouping_keys(by), id_column],
        "left_anti",
    )


def _assign_buckets(df: DataFrame, tolerance: float) -> DataFrame:
    """Assign each row to its own ``_bucket`` as a query row (``_asks``) and replicate it to nearby buckets.

    A bucket is a square grid cell in a 2D projection of the vectors. The projection never increases
    distances. It applies a sine to each coordinate so that large values do not cause large rounding errors.
    """
    sine_scale = 1e12 * tolerance
    cell_size = 1024 * tolerance
    margin = 4 * tolerance

    def project(frequency: float) -> str:
        terms = f"transform(variables, (_v, _i) -> sin(_v / {sine_scale!r}D) * cos({frequency}D * (_i + 1)))"
        return f"{vector_sum(terms)} * {sine_scale!r}D / sqrt(greatest(size(variables), 1))"

    def hash_cell(dx: float, dy: float) -> str:
        return f"xxhash64(floor((_x + {dx!r}D) / {cell_size!r}D), floor((_y + {dy!r}D) / {cell_size!r}D))"

    nearby_buckets = ", ".join(
        hash_cell(dx, dy) for dx in (-margin, margin) for dy in (-margin, margin)
    )
    return (
        df.selectExpr("*", f"{project(1.0)} AS _x", f"{project(2.4)} AS _y")
        .selectExpr("*", f"explode(array_distinct(array({nearby_buckets}))) AS _bucket")
        .selectExpr(*df.columns, "_bucket", f"_bucket = {hash_cell(0.0, 0.0)} AS _asks")
    )


def _split_into_tiles(df: DataFrame, groups: Groups) -> DataFrame:
    """Split oversized buckets into blocks of ids, pairing each block with the distinct vectors of earlier blocks."""
    bucket_keys = list(groups.keys)
    ranked = numbered(df, groups, ["_id"], "_place")
    blocks = checkpoint(
        ranked.selectExpr(*df.columns, f"_place div {groups.limit} AS _block")
    )
    vectors = blocks.groupBy(
        *bucket_keys, col("_block").alias("_source"), "variables"
    ).agg(expr("min(_id) AS _id"), expr("count(*) AS _weight"))
    vectors = numbered(vectors, groups, ["_id"], "_place")
    vectors = checkpoint(
        vectors.withColumn("_part", expr(f"_place div {groups.limit}"))
    )
    tile_bounds = vectors.groupBy(*bucket_keys).agg(
        expr("max(_source) AS _last_block"), expr("max(_part) AS _last_part")
    )
    tile_bounds = broadcast_if_small(tile_bounds)
    earlier_vectors = (
        vectors.join(tile_bounds, bucket_keys)
        .filter("_source < _last_block")
        .selectExpr(
            "*",
            "false AS _asks",
            "explode(sequence(_source + 1, _last_block)) AS _block",
        )
    )
    # A block's rows are replicated across parts. Weight them only in part 0 so that matches within the block count once.
    block_rows = (
        blocks.join(tile_bounds, bucket_keys)
        .withColumn("_part", expr("explode(sequence(0L, least(_block, _last_part)))"))
        .withColumn("_weight", expr("bigint(_part = 0)"))
    )
    columns = [*blocks.columns, "_part"]
    return block_rows.select(*columns).union(earlier_vectors.select(*columns))


def _find_earlier_matches(
    ids: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
    is_query: np.ndarray,
    tolerance: float,
) -> Arrays:
    """For each query row with earlier rows within ``tolerance``, return its id, their lowest id and their total weight."""
    order = np.argsort(ids)
    ids = ids[order]
    points = points[order]
    weights = weights[order]
    query_indices = np.flatnonzero(is_query[order])
    first_match = np.zeros(len(ids), np.intp)
    counts = np.zeros(len(ids), np.int64)
    for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
        batch = query_indices[start : start + _QUERY_BATCH_SIZE]
        low = points[batch].min(axis=0, keepdims=True)
        high = points[batch].max(axis=0, keepdims=True)
        earlier = points[: batch[-1] + 1]
        # Fast path for many duplicates: a row within tolerance of the batch's entire bounding box matches every query.
        matches_all = box_distances(high, low, earlier, earlier)[0] < tolerance
        matches_all[batch[0] :] = False
        candidates = np.flatnonzero(
            (box_distances(low, high, earlier, earlier)[0] < tolerance) & ~matches_all
        )
        is_match = (distances(points[batch], points[candidates]) < tolerance) & (
            candidates < batch[:, None]
        )
        counts[batch] = (
            weights[np.flatnonzero(matches_all)].sum() + is_match @ weights[candidates]
        )
        first_common_match = matches_all.argmax() if matches_all.any() else len(ids)
        first_match[batch] = np.where(is_match, candidates, len(ids)).min(
            axis=1, initial=first_common_match
        )
    has_match = counts > 0
    return ids[has_match], ids[first_match[has_match]], counts[has_match]
