"""Incremental skyline (non-dominated trials) per problem over a stream of trials."""

from pyspark.sql import DataFrame, SparkSession

from strandfront.jobs.archives import TRIAL_SCHEMA
from strandfront.operators.screening import filter_valid_rows
from strandfront.operators.skyline import skyline
from strandfront.sinks.tables import StoredTable
from strandfront.streaming.batches import run_batches


class LiveSkyline:
    """Maintains a stored archive of non-dominated trials, atomically overwritten by each batch.

    Late trials are always accepted, and trials are deduplicated by ``trial_id``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = StoredTable(spark, f"{folder}/archive", TRIAL_SCHEMA)

    def follow(
        self, trials: DataFrame, problems: DataFrame, every: str | None = None
    ) -> None:
        valid_trials = filter_valid_rows(
            trials.select(*self.table.schema.names), problems, "objectives", "violation"
        )
        run_batches(valid_trials, self.folder, self._apply, every=every)

    def _apply(self, trials: DataFrame, batch_id: int) -> None:
        candidates = self.table.read(before=batch_id).unionByName(trials)
        self.table.replace(
            batch_id, skyline(candidates, ["problem"]).dropDuplicates(["trial_id"])
        )
