"""Jobs that ingest raw traffic speed readings and aggregate them into windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from strandfront.jobs.daily import collect_distinct_days, filter_by_id_range, utc_day
from strandfront.operators.windows import (
    WINDOW_SCHEMA,
    anchored_windows,
    as_instants,
    pending_instants,
)
from strandfront.plans.groups import Groups, join_group_summary
from strandfront.plans.lineage import checkpoint, store
from strandfront.sinks.quarantine import (
    QUARANTINE_FOLDER,
    raise_if_rejected,
    write_quarantine,
)
from strandfront.sinks.ranged_tables import RangePartitionedTable
from strandfront.sinks.tables import StoredTable
from strandfront.sources.traffic import classify_readings, extract_segment_codes
from strandfront.storage import publishing

_READING_COLUMNS = ("line_id", "tmc", "time_ms", "speed")
_SEGMENT_DAY_KEY = ["day", "tmc"]
_MS_PER_DAY = 24 * 60 * 60 * 1000


def write_windows(
    lines: DataFrame, output: str, strict: bool = False, true_mean: bool = False
) -> DataFrame:
    """Write speed windows as ``tmc:end_ms<tab>tmc:start_ms:end_ms:avg_speed`` lines, and return the windows.

    Invalid lines are quarantined. In ``strict`` mode an invalid speed fails the job. Fails if ``output`` already
    exists.
    """
    classified = classify_readings(lines)
    with publishing(lines.sparkSession, output) as staging:
        if strict:
            raise_if_rejected(
                classified.filter("status = 'bad_speed'").select(*lines.columns)
            )
        segments = Groups.of(extract_segment_codes(lines), ["tmc"])
        instants = as_instants(classified.filter("status = 'ok'"))
        windows = checkpoint(anchored_windows(instants, segments, true_mean=true_mean))
        line_sql = r"concat(tmc, ':', end_ms, '\t', concat_ws(':', tmc, start_ms, end_ms, avg_speed))"
        windows.selectExpr(line_sql).write.text(staging)
        write_quarantine(
            classified.filter("status != 'ok'").select(*lines.columns, "status"),
            staging,
        )
    return windows


class ReadingStore:
    """Stores parsed readings and quarantined lines, deduplicated by ``line_id`` across deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        common_ddl = "line_id long, received_at timestamp_ltz, feed string"
        self.readings = StoredTable(
            spark,
            f"{folder}/readings",
            f"{common_ddl}, tmc string, time_ms long, speed int",
        )
        self.rejected = StoredTable(
            spark,
            f"{folder}/{QUARANTINE_FOLDER}",
            f"{common_ddl}, line string, status string",
        )
        self.report = StoredTable(
            spark, f"{folder}/report", "status string, count long"
        )

    def ingest(self, lines: DataFrame) -> DataFrame:
        """Append lines that are not stored yet, and overwrite the report with this load's counts per status.

        Returns the load's deduplicated, classified lines with their ``n_deliveries``.
        """
        deduplicated = lines.groupBy("line_id", "received_at", "feed", "line").agg(
            expr("count(*) AS n_deliveries")
        )
        classified = checkpoint(classify_readings(deduplicated))
        for table, condition in (
            (self.readings, "status = 'ok'"),
            (self.rejected, "status != 'ok'"),
        ):
            existing = filter_by_id_range(table, classified, "line_id")
            table.append(
                table.next_version(),
                classified.filter(condition).join(existing, "line_id", "left_anti"),
            )
        self.report.replace(
            self.report.next_version(), classified.groupBy("status").count()
        )
        return classified


class WindowStore:
    """Incrementally maintains speed windows from daily loads, including arbitrarily late readings.

    Each step commits one version of three tables, in order: the ``readings`` it applies, the ``restarts``, which
    record the end of each segment's last window per day, and the ``windows``. Readings and windows are partitioned
    by day and segment, so a step reads and rewrites only the affected segment ranges of the days it recomputes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        readings_schema = "tmc string, time_ms long, speed int, line_id long, received int, load_id string, n long, step long"
        key = [*_SEGMENT_DAY_KEY, "time_ms", "speed", "line_id", "received", "load_id"]
        self.readings = RangePartitionedTable(
            spark,
            f"{folder}/readings",
            readings_schema,
            key,
            day=_epoch_day_sql("time_ms"),
        )
        self.restarts = RangePartitionedTable(
            spark,
            f"{folder}/restarts",
            "tmc string, day int, last_end long",
            ["tmc", "day"],
        )
        key = [*_SEGMENT_DAY_KEY, "start_ms"]
        self.windows = RangePartitionedTable(
            spark, f"{folder}/windows", WINDOW_SCHEMA, key, day=_epoch_day_sql("end_ms")
        )

    def load(self, lines: DataFrame, load_id: str = "") -> None:
        """Apply the lines that have not been applied yet, one ``received_at`` day at a time.

        A day may arrive in parts and arbitrarily late. Calls with the same ``load_id`` retry or resume one load, in
        which a line's count is its maximum count in any single call. The same line under a different ``load_id``
        counts as an additional delivery.
        """
        for step in range(self.windows.next_version(), self.readings.next_version()):
            self._finish(step)
        valid = (
            classify_readings(lines)
            .filter("status = 'ok'")
            .selectExpr(*_READING_COLUMNS, utc_day("received_at"))
        )
        incoming = valid.groupBy(*_READING_COLUMNS, col("day").alias("received")).agg(
            expr("count(*) AS n")
        )
        incoming = incoming.withColumns(
            {"load_id": lit(load_id), "day": expr(_epoch_day_sql("time_ms"))}
        )
        if self.readings.next_version():
            incoming = checkpoint(incoming)
            applied = self.readings.read_near(incoming).selectExpr(
                *self.readings.key, "n AS applied"
            )
            incoming = incoming.join(applied, self.readings.key, "left").filter(
                "n > coalesce(applied, 0)"
            )
        pending = store(incoming, "received", gathered=False)
        for day in collect_distinct_days(pending.selectExpr("received AS day")):
            step = self.readings.next_version()
            self.readings.merge(
                step, pending.filter(f"received = {day}").withColumn("step", lit(step))
            )
            self._finish(step)

    def _finish(self, step: int) -> None:
        """Recompute the days affected by a step's readings, and merge the windows that changed."""
        affected_days = self._due_days(step)
        readings = join_group_summary(
            self.readings.read_near(affected_days), affected_days, _SEGMENT_DAY_KEY
        )
        instants = readings.selectExpr(
            "tmc",
            "time_ms",
            "n",
            "n * speed AS total",
            "speed AS slowest",
            "used_until",
        )
        pending = checkpoint(pending_instants(instants))
        new_windows = checkpoint(
            anchored_windows(pending).withColumn("day", expr(_epoch_day_sql("end_ms")))
        )

        retained_ends = affected_days.selectExpr(
            *_SEGMENT_DAY_KEY,
            f"IF(day = {_epoch_day_sql('used_until')}, used_until, NULL) AS end_ms",
        )
        window_ends = retained_ends.union(new_windows.select(*retained_ends.columns))
        self.restarts.merge(
            step,
            window_ends.groupBy(*_SEGMENT_DAY_KEY).agg(expr("max(end_ms) AS last_end")),
        )

        values_sql = "struct(end_ms, n_readings, avg_speed)"
        existing = self.windows.read_near(affected_days).join(
            affected_days, _SEGMENT_DAY_KEY
        )
        old_windows = existing.filter("(end_ms > used_until) IS NOT FALSE").selectExpr(
            *self.windows.key, f"{values_sql} AS old"
        )
        changes = new_windows.join(old_windows, self.windows.key, "full").filter(
            f"NOT old <=> {values_sql}"
        )
        changes = changes.withColumn("end_ms", coalesce("end_ms", "old.end_ms"))
        self.windows.merge(step, changes, deleted="n_readings IS NULL")

    def _due_days(self, step: int) -> DataFrame:
        """Return the days to recompute for each segment that received readings in ``step``.

        These are the segment's days with readings, starting on the day of ``used_until``, which is its last restart
        point before the earliest new reading.
        """
        new_readings = self.readings.written_by(step).filter(f"step = {step}")
        new_readings = new_readings.groupBy(*_SEGMENT_DAY_KEY).agg(
            expr("min(time_ms) AS earliest")
        )
        days = self.restarts.read_near(
            new_readings.select("tmc"), before=step
        ).unionByName(new_readings, allowMissingColumns=True)
        # The size of each segment's window partition is bounded by the number of calendar days.
        return checkpoint(
            days.withColumn("earliest", expr("min(earliest) OVER (PARTITION BY tmc)"))
            .withColumn(
                "used_until",
                expr(
                    "max(IF(last_end < earliest, last_end, NULL)) OVER (PARTITION BY tmc)"
                ),
            )
            .filter(
                f"earliest IS NOT NULL AND (day >= {_epoch_day_sql('used_until')}) IS NOT FALSE"
            )
            .select(*_SEGMENT_DAY_KEY, "used_until")
            .distinct()
        )


def _epoch_day_sql(time_ms: str) -> str:
    return f"int(floor({time_ms} / {_MS_PER_DAY}))"
