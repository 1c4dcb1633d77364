"""Speed aggregation over time windows anchored on the readings of each road segment.

Readings are ordered by time, then speed. A window opens at the first unconsumed reading and closes with the
first reading at least five minutes later. Each window's start therefore depends on all earlier windows,
which tumbling and session windows cannot express.

The operators work on *instants*: rows of ``tmc`` and ``time_ms`` that aggregate ``n`` readings into their
``total`` and ``slowest`` speed. This is sufficient because only an instant's slowest reading can close a window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandfront.arguments import require_positive
from strandfront.kernels.space import Arrays
from strandfront.plans.arrays import OutputSchema
from strandfront.plans.groups import Grouping, Groups
from strandfront.plans.lineage import checkpoint
from strandfront.plans.tasks import reduce_cogroups, reduce_groups, spread

WINDOW_MS = 5 * 60 * 1000
INSTANT_SCHEMA = "tmc string, time_ms long, n long, total long, slowest int"
WINDOW_SCHEMA = (
    "tmc string, start_ms long, end_ms long, n_readings long, avg_speed long"
)

_INSTANT_COLUMNS = ["time_ms", "n", "total", "slowest"]
_CLOSED_WINDOW_SCHEMA = "start_ms long, end_ms long, n_readings long, total long"
_OPEN_WINDOW_COLUMNS = ["open_start", "open_n", "open_total"]
_WINDOWS_PER_BLOCK = 24
_MAX_TIMESTAMP = np.iinfo(np.int64).max


def as_instants(readings_df: DataFrame) -> DataFrame:
    """Convert each reading (``tmc``, ``time_ms``, ``speed``) to an instant."""
    return readings_df.selectExpr(
        "tmc", "time_ms", "1L AS n", "bigint(speed) AS total", "speed AS slowest"
    )


def merge_instants(instants_df: DataFrame, *segment_columns: str) -> DataFrame:
    """Aggregate to one instant per segment and millisecond, retaining ``segment_columns``."""
    aggregations = "sum(n) AS n", "sum(total) AS total", "min(slowest) AS slowest"
    return instants_df.groupBy("tmc", "time_ms", *segment_columns).agg(
        *map(expr, aggregations)
    )


def anchored_windows(
    instants_df: DataFrame,
    segments: Grouping = ("tmc",),
    window_ms: int = WINDOW_MS,
    true_mean: bool = False,
) -> DataFrame:
    """Return the closed windows with schema ``WINDOW_SCHEMA``.

    By default ``avg_speed`` divides the speed sum by ``n_readings - 1`` to match existing reports;
    ``true_mean`` divides by ``n_readings`` instead. Both truncate toward zero.
    """
    require_positive(window_ms=window_ms)
    groups = Groups.of(instants_df, segments)

    def compute_segment_windows(*columns):
        return Timeline(*columns, window_ms).windows()

    closed_df = groups.split(
        instants_df,
        lambda small_df: reduce_groups(
            small_df,
            ["tmc"],
            compute_segment_windows,
            _INSTANT_COLUMNS,
            _CLOSED_WINDOW_SCHEMA,
        ),
        lambda large_df: _window_by_time_blocks(large_df, window_ms),
    )
    divisor = "n_readings" if true_mean else "(n_readings - 1)"
    return closed_df.withColumn("avg_speed", expr(f"total div {divisor}")).drop("total")


def pending_instants(instants_df: DataFrame) -> DataFrame:
    """Merge instants, excluding the readings already consumed by their segment's closed windows.

    ``used_until`` is the end of the segment's last closed window, or null if it has none.
    """
    is_closing_sql = "time_ms <=> used_until"
    return (
        merge_instants(
            instants_df.filter("used_until IS NULL OR time_ms >= used_until"),
            "used_until",
        )
        .withColumns(
            {
                "n": expr(f"n - int({is_closing_sql})"),
                "total": expr(f"total - IF({is_closing_sql}, slowest, 0)"),
            }
        )
        .filter("n > 0")
        .drop("used_until")
    )


def _window_by_time_blocks(instants_df: DataFrame, window_ms: int) -> DataFrame:
    """Compute the windows of large segments in parallel by partitioning them into time blocks.

    Each block first builds a transition table from any incoming open window to the window it would leave open.
    One pass over these small tables resolves each block's initial state, after which the blocks are independent.
    """

    def compute_transitions(*columns):
        return Timeline(*columns, window_ms).outcomes()

    def compute_block_windows(*columns):
        return Timeline(*columns[:4], window_ms).windows(
            *(column[0] for column in columns[4:])
        )

    block_keys = ["tmc", "block"]
    block_id = expr(f"floor(time_ms / {_WINDOWS_PER_BLOCK * window_ms})")
    blocks_df = checkpoint(merge_instants(instants_df).withColumn("block", block_id))
    state_schema = ", ".join(f"{name} long" for name in _OPEN_WINDOW_COLUMNS)
    transitions_df = reduce_groups(
        blocks_df,
        block_keys,
        compute_transitions,
        _INSTANT_COLUMNS,
        f"due_by long, {state_schema}",
    )
    output = OutputSchema(transitions_df, block_keys, state_schema)
    initial_states_df = (
        spread(transitions_df, "tmc")
        .sortWithinPartitions(*block_keys, "due_by")
        .mapInArrow(
            lambda batches: _propagate_open_windows(batches, window_ms, output.arrow),
            output.schema,
        )
    )
    return reduce_cogroups(
        blocks_df,
        initial_states_df,
        block_keys,
        compute_block_windows,
        (_INSTANT_COLUMNS, _OPEN_WINDOW_COLUMNS),
        _CLOSED_WINDOW_SCHEMA,
    ).drop("block")


def _propagate_open_windows(
    batches: Iterator[pa.RecordBatch], window_ms: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the open window at the start of each block, given the sorted ``Timeline.outcomes`` of all blocks."""
    resolved_key = (None, None)
    start = 0
    n = 0
    total = 0
    for batch in batches:
        rows = []
        for tmc, block, due_by, *next_state in zip(*batch.to_pydict().values()):
            if tmc != resolved_key[0]:
                resolved_key = (tmc, None)
                start = 0
                n = 0
                total = 0
            if block != resolved_key[1] and (n == 0 or start + window_ms <= due_by):
                resolved_key = tmc, block
                rows.append(dict(zip(schema.names, (*resolved_key, start, n, total))))
                start, n, total = (
                    next_state
                    if due_by < _MAX_TIMESTAMP
                    else (start, n + next_state[1], total + next_state[2])
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


class Timeline:
    """Sorted instants, precomputed for windowing.

    For each instant, stores the cumulative count and speed sum consumed if it closes a window, and the index
    of the instant that closes the next window.
    """

    def __init__(self, times, counts, totals, min_speeds, window_ms: int):
        order = np.lexsort((min_speeds, times))
        times = times[order]
        counts = counts[order]
        totals = totals[order]
        self.times, self.window_ms = times, window_ms
        self.n, self.total = counts.sum(), totals.sum()
        self.used_n = np.cumsum(counts) - counts + 1
        self.used_total = np.cumsum(totals) - totals + min_speeds[order]
        self.next_start = np.where(counts > 1, times, np.append(times[1:], times[-1]))
        self.next_close = np.searchsorted(times, self.next_start + window_ms)

    def windows(self, start: int = 0, n: int = 0, total: int = 0) -> Arrays:
        """Return each closed window's start, end, count and speed sum, resuming an open window of ``n`` readings."""
        start = start if n else self.times[0]
        close_indices = []
        index = np.searchsorted(self.times, start + self.window_ms)
        while index < len(self.times):
            close_indices.append(index)
            index = self.next_close[index]
        close_indices = np.array(close_indices, np.intp)
        starts = np.append(start, self.next_start[close_indices])[:-1]
        counts = np.append(-n, self.used_n[close_indices])
        totals = np.append(-total, self.used_total[close_indices])
        return starts, self.times[close_indices], np.diff(counts), np.diff(totals)

    def outcomes(self) -> Arrays:
        """Return the transition table: the window left open, keyed by the incoming window's latest due time.

        The first row applies if there is no incoming window. The last applies if the incoming window stays
        open, and holds the count and speed sum to add to it.
        """
        n_instants = len(self.times)
        first_close = np.searchsorted(self.times, self.times[0] + self.window_ms)
        last_close = np.arange(min(first_close + 1, n_instants))
        while (has_next := self.next_close[last_close] < n_instants).any():
            last_close[has_next] = self.next_close[last_close[has_next]]
        open_states = (
            self.next_start[last_close],
            self.n - self.used_n[last_close],
            self.total - self.used_total[last_close],
        )
        transitions = np.column_stack([self.times[: len(last_close)], *open_states])
        whole_block_state = self.times[0], self.n, self.total
        default_state = (
            transitions[first_close, 1:]
            if first_close < n_instants
            else whole_block_state
        )
        is_run_end = np.append(last_close[1:] != last_close[:-1], True)
        return tuple(
            np.vstack(
                [
                    [-_MAX_TIMESTAMP, *default_state],
                    transitions[is_run_end],
                    [_MAX_TIMESTAMP, *whole_block_state],
                ]
            ).T
        )
