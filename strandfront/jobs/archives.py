"""A persistent archive of non-dominated trials, merged incrementally by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from strandfront.jobs.daily import collect_distinct_days, filter_by_id_range, utc_day
from strandfront.operators.skyline import skyline
from strandfront.plans.lineage import store
from strandfront.sinks.tables import StoredTable

TRIAL_SCHEMA = (
    "trial_id long, problem string, objectives array<double>, violation double"
)


class DailyArchive:
    """History of trials that were non-dominated at the end of any day, valid from ``entered_on`` until ``left_on``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(
            spark,
            folder,
            f"{TRIAL_SCHEMA}, entered_on date, left_on date",
            ["trial_id"],
        )
        self.applied = StoredTable(spark, f"{folder}/applied", "trial_id long")

    def merge(self, trials: DataFrame) -> None:
        """Merge unprocessed trials, one ``logged_at`` day at a time. The trials must already be validated.

        A day's data may arrive in multiple batches and arbitrarily late. Subsequent days are then replayed from the
        archive alone, since a trial that never entered the archive cannot affect the result.
        """
        new_trials = trials.join(
            filter_by_id_range(self.applied, trials, "trial_id"),
            "trial_id",
            "left_anti",
        )
        new_trials = store(
            new_trials.selectExpr(*self.table.schema.names[:-2], utc_day("logged_at")),
            "day",
        )
        new_days = collect_distinct_days(new_trials)
        if not new_days:
            return
        entry_days = self.table.read().selectExpr("unix_date(entered_on) AS day")
        replay_days = collect_distinct_days(entry_days.filter(f"day > {new_days[0]}"))
        first_pending_day = new_days[0]
        for day in sorted({*new_days, *replay_days}):
            self._apply(day, new_trials.filter(f"day = {day}").drop("day"))
            if day >= max(replay_days, default=day):
                processed_trials = new_trials.filter(
                    col("day").between(first_pending_day, day)
                )
                self.applied.append(self.applied.next_version(), processed_trials)
                first_pending_day = day + 1

    def _apply(self, day: int, daily_trials: DataFrame) -> None:
        """Merge one day's trials. Dominance is transitive, so only archive rows active on that day are compared."""
        date_sql = f"date_from_unix_date({day})"
        active = self.table.read().filter(
            f"entered_on <= {date_sql} AND (left_on IS NULL OR left_on > {date_sql})"
        )
        candidates = daily_trials.selectExpr(
            "*", f"{date_sql} AS entered_on", "date(NULL) AS left_on"
        )
        non_dominated = skyline(active.unionByName(candidates), ["problem"])
        inserts = non_dominated.filter(
            f"entered_on = {date_sql} AND left_on IS NULL"
        ).dropDuplicates(["trial_id"])
        expired = active.join(non_dominated, "trial_id", "left_anti").withColumn(
            "left_on", expr(date_sql)
        )
        self.table.merge(
            self.table.next_version(),
            inserts.unionByName(expired),
            deleted="entered_on <=> left_on",
        )
