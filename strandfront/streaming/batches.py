"""Helpers for running streaming queries, including ``foreachBatch`` queries that update stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strandfront.plans.lineage import checkpoint


def run_stream(writer: DataStreamWriter, folder: str, every: str | None = None) -> None:
    """Run a streaming query until all available input is processed, checkpointing under ``folder``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until it is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.trigger(**trigger).start(checkpointLocation=f"{folder}/_progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Run a query with ``run_stream``, calling ``process_batch(batch_df, batch_id)`` for each micro-batch.

    On restart, Spark may replay the last batch with the same ID. Tables that use the batch ID as their version
    ignore the replay, which makes their writes idempotent.
    """

    def checkpoint_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful batch must be computed exactly once, even if its result has already been stored.
        process_batch(checkpoint(batch_df), batch_id)

    run_stream(
        stream.writeStream.foreachBatch(checkpoint_and_process).outputMode(output_mode),
        folder,
        every,
    )
