"""Sharding by proportional stratified interleaving, using only SQL functions.

The rows of each source are shuffled by a seeded hash and ranked. Dividing rank by count spreads each source evenly
from 0 to 1, so any contiguous range in that order has the same source mix as the full dataset. Shards are
equal-sized ranges. Both rankings run over evenly sized blocks to avoid skew: no single task has to sort an entire
source or all rows of a duplicated key.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from strandfront.arguments import require_positive
from strandfront.llm.columns import named
from strandfront.plans.lineage import broadcast_if_small, store
from strandfront.plans.tasks import get_parallelism
from strandfront.storage import publishing

_BLOCKS_PER_TASK = 8


def assign_shards(
    df: DataFrame,
    shards: int,
    by: Sequence[str] = ("source",),
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot`` (position within the shard), replacing existing columns of those names.

    Shard sizes differ by at most one row. Every shard, and every contiguous range of its slots, contains each
    stratum of ``by`` in roughly its overall proportion. Null is a regular stratum. The result is determined by
    ``seed`` and the ``by`` and ``keys`` columns; rows that tie on those are distributed like any others, and
    only their order among themselves is nondeterministic. Identical texts are not co-located.
    Empty input gives empty output. With fewer rows than shards, some shards are empty. All columns are shuffled
    twice, so select only the ones you need.
    """
    require_positive(shards=shards)
    num_blocks = _BLOCKS_PER_TASK * get_parallelism(df)
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    stratum = to_json(struct(*map(named, by)))
    keyed = df.select(
        struct("*").alias("row"),
        stratum.alias("stratum"),
        struct(*map(named, keys)).alias("key"),
    )
    row_hash = shiftrightunsigned(xxhash64(lit(seed), "key", "copy"), 1)
    hashed = _with_copy_numbers(keyed).withColumns(
        {"draw": row_hash, "block": floor(row_hash / 2.0**63 * num_blocks)}
    )
    ranked = _with_group_rank(hashed, ["stratum"], ["draw", "key", "copy"])

    # Give each stratum its own offset; otherwise all small strata would land in the middle shard.
    offset = shiftrightunsigned(xxhash64(lit(seed), "stratum"), 11) / 2.0**53
    normalised = ranked.select(
        "row", "stratum", ((col("rank") + offset) / col("count")).alias("fraction")
    )
    normalised = store(
        normalised.withColumns(
            {"block": floor(col("fraction") * num_blocks), "all": lit(True)}
        )
    )
    interleaved = _with_group_rank(normalised, ["all"], ["fraction", "stratum"])

    sharded = interleaved.withColumn("shard", expr(f"int(rank * {shards} div count)"))
    slot = expr(f"rank - (shard * count + {shards - 1}) div {shards}")
    return sharded.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        slot.alias("slot"),
    )


def write_shards(
    df: DataFrame,
    output: str,
    shards: int,
    by: Sequence[str] = ("source",),
    key: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write full rows as Parquet partitioned by ``shard``; reading a shard's files in name order gives slot order.

    Only the ``key`` and ``by`` columns are ranked, and the assignments are then joined back. Every row gets a
    unique slot, even if its key is null or duplicated. Fails if ``output`` already exists.
    """
    row_id_col = f"identity_{uuid.uuid4().hex}"
    # Materialise the generated ids so they stay stable across task retries.
    indexed = store(
        df.drop("shard", "slot").withColumn(row_id_col, monotonically_increasing_id())
    )
    projected = indexed.select(row_id_col, *map(named, dict.fromkeys([key, *by])))
    assignments = assign_shards(projected, shards, by, [key], seed).select(
        row_id_col, "shard", "slot"
    )
    sharded = indexed.join(broadcast_if_small(assignments), row_id_col).drop(row_id_col)
    ordered = sharded.repartitionByRange(
        get_parallelism(df), "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    with publishing(df.sparkSession, output) as staging:
        ordered.write.partitionBy("shard").parquet(staging)


def _with_copy_numbers(keyed: DataFrame) -> DataFrame:
    """Add ``copy``, a sequence number among rows with the same ``stratum`` and ``key``; null for unique rows."""
    key_cols = ["stratum", "key"]
    keyed = store(keyed.withColumn("block", spark_partition_id()))
    duplicate_keys = broadcast_if_small(
        keyed.groupBy(*key_cols).count().filter("count > 1").drop("count")
    )
    duplicate_rows = _with_group_rank(
        store(keyed.join(duplicate_keys, key_cols, "semi")), key_cols, ["block"]
    )
    unique_rows = keyed.join(duplicate_keys, key_cols, "left_anti").select(
        "row", *key_cols, lit(None).cast("long").alias("copy")
    )
    return unique_rows.union(duplicate_rows.select("row", *key_cols, "rank"))


def _with_group_rank(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Add the 0-based ``rank`` within each group and its ``count``. ``block`` must be non-decreasing in ``order_by``."""
    group_window = Window.partitionBy(*keys)
    block_sizes = df.groupBy(*keys, "block").agg(count("*").alias("size"))
    block_offset = F.sum("size").over(group_window.orderBy("block")) - col("size")
    offsets = block_sizes.select(
        *keys,
        "block",
        block_offset.alias("earlier"),
        F.sum("size").over(group_window).alias("count"),
    )
    rank_in_block = (
        row_number().over(Window.partitionBy(*keys, "block").orderBy(*order_by)) - 1
    )
    return df.join(broadcast_if_small(offsets), [*keys, "block"]).withColumn(
        "rank", col("earlier") + rank_in_block
    )
