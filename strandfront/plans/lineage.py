"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from strandfront.plans.sizes import TableSize

_CHECKPOINTS: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's folder below ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not base_dir:
            if sc.master.partition("[")[0] not in ("local", "local-cluster"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            base_dir = tempfile.mkdtemp(prefix="strandfront-")
            atexit.register(shutil.rmtree, base_dir, ignore_errors=True)
        sc.setCheckpointDir(base_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate its lineage. An existing checkpoint is returned unchanged."""
    if rows not in _CHECKPOINTS:
        get_checkpoint_dir(rows.sparkSession)
        # toDF assigns new attribute IDs, so the result can be joined with its source without ambiguity.
        rows = rows.toDF(*rows.columns).checkpoint()
        _CHECKPOINTS.add(rows)
    return rows


def store(
    rows: DataFrame, partition_by: str | None = None, gathered: bool = True
) -> DataFrame:
    """Like ``checkpoint``, but materialize ``rows`` as a Parquet table.

    Downstream steps benefit from column and partition pruning. They are also planned with the actual size,
    whereas a checkpoint inherits a size estimate, which grows without bound across iterative joins.

    If ``gathered`` is true, each partition is rebalanced into a few files. Otherwise every task writes its
    own files, which preserves parallelism on read.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    output_df = (
        rows.hint("rebalance", partition_by) if partition_by and gathered else rows
    )
    output_df.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_join_hint(rows: DataFrame, size: TableSize | int) -> DataFrame:
    """Add a broadcast hint if ``size`` (a ``TableSize`` or row count) is small enough, or else a sort-merge hint."""
    size = size if isinstance(size, TableSize) else TableSize.of(rows, size)
    return rows.hint("broadcast" if size.fits_broadcast(rows.sparkSession) else "merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and measure ``rows`` to pick a join hint, avoiding a needless shuffle of the other side."""
    rows = checkpoint(rows)
    return with_join_hint(rows, TableSize.of(rows))
