"""Anchored speed windows from a live feed, with keyed state and an event-time watermark."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strandfront.operators.windows import INSTANT_SCHEMA, WINDOW_MS, Timeline
from strandfront.plans.limits import settings
from strandfront.plans.tasks import get_parallelism
from strandfront.sources.traffic import classify_readings
from strandfront.storage import exists, make_folder
from strandfront.streaming.batches import run_stream

TOLERANCE_MS = 10 * 60 * 1000

_TIMESTAMP_AGG_COLUMNS = ["time_ms", "n", "total", "slowest"]
_STATE_SCHEMA = "final_before long, latest long, instants binary"
_OUTPUT_COLUMNS = [
    "status",
    "tmc",
    "start_ms",
    "end_ms",
    "n_readings",
    "total",
    "line_id",
]
_OUTPUT_SCHEMA = "status string, tmc string, start_ms long, end_ms long, n_readings long, total long, line_id long"
_MIN_TIME_MS = -(2**62)


@dataclass(frozen=True)
class _OutputView:
    """A view of one ``kind`` partition of the stream's committed output."""

    spark: SparkSession
    folder: str
    kind: str
    columns: tuple[str, ...]

    def read(self) -> DataFrame:
        df = self.spark.read.schema(
            f"{_OUTPUT_SCHEMA}, line string, kind string"
        ).parquet(self.folder)
        return df.where(col("kind") == self.kind).selectExpr(*self.columns)


class LiveWindows:
    """Appends each window to Parquet files, exactly once, when no further reading can change it.

    Lines must arrive in ``received_at`` order, and a reading's event time must be within the tolerance of its
    ``received_at``. The watermark is the latest ``received_at`` minus the tolerance; everything older is final.

    A segment's state holds its open window and its pending readings, aggregated per millisecond, so its size is
    bounded by twice the tolerance regardless of throughput. Readings are pre-aggregated the same way before the
    shuffle. A batch processes only the segments that have new readings or an expired event-time timeout.

    ``rejected`` holds malformed lines and lines outside the tolerance (``untimely``). Out-of-order readings behind the
    watermark appear there as ``late``, aggregated by segment and millisecond with their minimum ``line_id``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tolerance_ms: int = TOLERANCE_MS
    ):
        self.spark = spark
        self.folder = folder
        self.tolerance_ms = tolerance_ms
        window_columns = (
            "tmc",
            "start_ms",
            "end_ms",
            "n_readings",
            "total div (n_readings - 1) AS avg_speed",
        )
        rejected_columns = (
            "line_id",
            "line",
            "status",
            "tmc",
            "start_ms AS time_ms",
            "n_readings",
            "total",
        )
        self.windows = _OutputView(spark, f"{folder}/output", "window", window_columns)
        self.rejected = _OutputView(
            spark, f"{folder}/output", "rejected", rejected_columns
        )

    def follow(self, lines: DataFrame, every: str | None = None) -> None:
        """Process incoming lines. See ``run_stream`` for trigger behavior."""
        exceeds_tolerance = f"abs(time_ms * 1000 - unix_micros(received_at)) > {self.tolerance_ms * 1000}"
        classified = classify_readings(lines).withColumn(
            "status", expr(f"IF({exceeds_tolerance}, 'untimely', status)")
        )
        invalid_df = classified.where("status != 'ok'").selectExpr(
            "status", "tmc", "time_ms AS start_ms", "line_id", "line"
        )
        output_df = self._closed(classified.where("status = 'ok'")).unionByName(
            invalid_df, allowMissingColumns=True
        )
        output_df = output_df.withColumn(
            "kind", expr("IF(status = 'ok', 'window', 'rejected')")
        )
        writer = (
            output_df.writeStream.format("parquet")
            .partitionBy("kind")
            .option("path", self.windows.folder)
        )
        # The number of state store partitions is fixed when the query first starts.
        with settings(
            self.spark, {"spark.sql.shuffle.partitions": get_parallelism(lines)}
        ):
            run_stream(writer, self.folder, every)

    def finish(self, lines: DataFrame) -> None:
        """Process the available input, then signal end of input to finalize all pending readings."""
        self.follow(lines)
        if exists(self.spark, f"{self.folder}/_progress/state"):
            state_df = self.spark.read.load(
                f"{self.folder}/_progress", "statestore"
            ).select("value.groupState.*")
            latest_ms = (
                state_df.where("latest >= final_before").agg(F.max("latest")).first()[0]
            )
            if latest_ms is not None:
                heartbeat_expr = f"timestamp_millis({max(latest_ms, 1) + 1 + self.tolerance_ms}) AS tick"
                self.spark.range(1, numPartitions=1).selectExpr(
                    heartbeat_expr
                ).write.parquet(f"{self.folder}/_endings", "append")
                self.follow(lines)

    def _closed(self, readings: DataFrame) -> DataFrame:
        """Return closed windows (status ``ok``) and per-millisecond aggregates of late readings (status ``late``).

        Only heartbeat rows set the event-time column ``tick``: either the latest ``received_at`` that a task saw or an
        end-of-input marker. This advances the watermark without Spark silently dropping late readings. Spark's
        watermark lags by one batch, so each aggregate also carries the ``next_watermark`` that its heartbeat will
        produce. This lets a segment close those windows immediately, without a second state function call.
        """
        tolerance_ms = self.tolerance_ms

        def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _preaggregate_with_heartbeats(batches, tolerance_ms)

        def update_state(
            key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            return _update_segment_state(key[0], frames, state, tolerance_ms)

        make_folder(self.spark, f"{self.folder}/_endings")
        end_markers = self.spark.readStream.schema("tick timestamp_ltz").parquet(
            f"{self.folder}/_endings"
        )
        return (
            readings.select("tmc", "time_ms", "speed", "line_id", "received_at")
            .mapInArrow(
                preaggregate,
                f"{INSTANT_SCHEMA}, line_id long, next_watermark long, tick timestamp_ltz",
            )
            .unionByName(end_markers, allowMissingColumns=True)
            .withWatermark("tick", f"{tolerance_ms} milliseconds")
            .where("tick IS NULL")
            .groupBy("tmc")
            .applyInPandasWithState(
                update_state,
                _OUTPUT_SCHEMA,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )


def _preaggregate_with_heartbeats(
    batches: Iterator[pa.RecordBatch], tolerance_ms: int
) -> Iterator[pa.RecordBatch]:
    agg_specs = [
        ("speed", "count"),
        ("speed", "sum"),
        ("speed", "min"),
        ("line_id", "min"),
    ]
    for batch in batches:
        grouped = (
            pa.Table.from_batches([batch])
            .group_by(["tmc", "time_ms"], use_threads=False)
            .aggregate(agg_specs)
        )
        max_received_at = pc.max(batch["received_at"])
        # As in Spark, a watermark of 0 means that none is set.
        watermark = pa.repeat(
            max((max_received_at.value or 0) // 1000 - tolerance_ms, 0),
            grouped.num_rows,
        )
        aggregates = grouped.rename_columns(
            ["tmc", *_TIMESTAMP_AGG_COLUMNS, "line_id"]
        ).append_column("next_watermark", watermark)
        tables = [
            aggregates,
            pa.table({"tick": pa.repeat(max_received_at, 1).drop_null()}),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _update_segment_state(
    tmc: str, frames: Iterator[pd.DataFrame], state: GroupState, tolerance_ms: int
) -> Iterator[pd.DataFrame]:
    """Merge new aggregates into a segment's state, emitting late readings and windows closed by the watermark.

    The state is a matrix of per-millisecond aggregates. Its first row may summarize the entire open window.
    """
    watermark, _, state_bytes = state.getOption or (_MIN_TIME_MS, None, b"")
    watermark = max(watermark, state.getCurrentWatermarkMs() or _MIN_TIME_MS)
    chunks = [
        np.frombuffer(state_bytes, np.int64).reshape(-1, len(_TIMESTAMP_AGG_COLUMNS))
    ]
    next_watermark = 0
    for frame in () if state.hasTimedOut else frames:
        new_rows = np.column_stack(
            [frame[name].to_numpy(np.int64) for name in _TIMESTAMP_AGG_COLUMNS]
        )
        if (is_late := new_rows[:, 0] < watermark).any():
            yield _build_output_frame(
                "late",
                tmc,
                new_rows[is_late, 0],
                *new_rows[is_late, :3].T,
                frame["line_id"].to_numpy()[is_late],
            )
        chunks.append(new_rows[~is_late])
        next_watermark = max(
            next_watermark, int(frame["next_watermark"].to_numpy().max())
        )
        if sum(map(len, chunks)) > 2 * len(chunks[0]):
            chunks = [_merge_by_timestamp(chunks)]
    if len(aggregates := _merge_by_timestamp(chunks)) == 0:
        return

    # Even without a heartbeat, the latest event time gives a lower bound on received_at, and so on the watermark.
    latest_ms = int(aggregates[-1, 0])
    watermark = max(
        watermark, latest_ms - 2 * tolerance_ms, next_watermark or _MIN_TIME_MS
    )
    finalized, pending = np.split(
        aggregates, [np.searchsorted(aggregates[:, 0], watermark)]
    )
    if len(finalized):
        timeline = Timeline(*finalized.T, WINDOW_MS)
        starts, ends, counts, totals = timeline.windows()
        if len(ends):
            yield _build_output_frame("ok", tmc, starts, ends, counts, totals, None)
        if open_count := timeline.n - counts.sum():
            open_start = (
                timeline.next_start[np.searchsorted(timeline.times, ends[-1])]
                if len(ends)
                else finalized[0, 0]
            )
            pending = np.vstack(
                [[open_start, open_count, timeline.total - totals.sum(), 0], pending]
            )

    state.update((watermark, latest_ms, pending.tobytes()))
    if len(pending) and len(
        closing_rows := pending[pending[:, 0] >= pending[0, 0] + WINDOW_MS]
    ):
        state.setTimeoutTimestamp(max(int(closing_rows[0, 0]), 1))


def _merge_by_timestamp(chunks: list[np.ndarray]) -> np.ndarray:
    """Merge partial aggregates into one row per millisecond, sorted by timestamp."""
    rows = np.vstack(chunks)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 0]))]
    group_starts = np.flatnonzero(np.diff(rows[:, 0], prepend=_MIN_TIME_MS))
    merged = rows[group_starts]
    merged[:, 1:3] = np.add.reduceat(rows[:, 1:3], group_starts)
    return merged


def _build_output_frame(*columns) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(_OUTPUT_COLUMNS, columns, strict=True)))
