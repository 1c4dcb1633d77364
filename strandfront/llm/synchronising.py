"""Find runs (maximal repetitions) in integer sequences using string synchronising sets.

A run is a maximal substring that repeats its smallest period at least ``MIN_REPEATS`` times. At scale t, a position
is *synchronising* if, among the length-t windows starting in the next t + 1 positions, the first or the last has the
minimum hash (Kempa and Kociumaka, "String Synchronizing Sets", 2019). This depends only on the next 2t symbols,
called its context. A run with a period from t to 2t - 1 therefore has a synchronising position in every period,
and the next position with the same context is exactly one period later.

Windows inside a run with a period up to t / 4 are excluded to keep the set sparse; those runs were found at smaller
scales. Periods below the initial scale are found by comparing the sequence with a shifted copy of itself. Windows
are compared by exact ids and hashes only select positions, so hash collisions cannot affect the result.
"""

import numpy as np
import pyarrow as pa

from strandfront.llm.batches import lengths_to_offsets, expand_ranges

MIN_REPEATS = 4

_INITIAL_SCALE = 4
_HASH_SENTINEL = 1 << 32
_GOLDEN_RATIO = 0x9E3779B1


def runs_in(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return all runs as four array rows (sequence, start, length, period), sorted by sequence, start and period.

    Sequence i is ``symbols[bounds[i]:bounds[i + 1]]``. Symbols must be small non-negative integers.
    """
    # Sort by descending length, so the sequences long enough for a given scale form a prefix of the text.
    order = np.argsort(-np.diff(bounds), kind="stable")
    lengths = np.diff(bounds)[order]
    separators = symbols.max(initial=0) + 1 + np.arange(len(order))
    text = np.insert(
        symbols[expand_ranges(bounds[order], bounds[order + 1])[1]],
        np.cumsum(lengths),
        separators,
    )
    offsets = lengths_to_offsets(lengths + 1)

    runs = np.hstack(
        [_short_period_runs(text, period) for period in range(1, _INITIAL_SCALE)]
    )
    ids_by_level, scale = [text], 1
    while prefix_length := offsets[
        np.count_nonzero(lengths >= MIN_REPEATS * max(scale, _INITIAL_SCALE))
    ]:
        window_ids = ids_by_level[-1][:prefix_length]
        context_ids = _double_window_ranks(window_ids, scale)
        if scale >= _INITIAL_SCALE:
            positions = synchronising_positions(
                window_ids, _highly_periodic_mask(runs, scale, prefix_length), scale
            )
            runs = np.hstack(
                [
                    runs,
                    _extend_runs(
                        *_candidate_runs(positions, context_ids, scale), ids_by_level
                    ),
                ]
            )
        ids_by_level.append(context_ids)
        scale *= 2

    starts, ends, periods = runs
    sequence_indices = np.searchsorted(offsets, starts, "right") - 1
    result = np.stack(
        [
            order[sequence_indices],
            starts - offsets[sequence_indices],
            ends - starts,
            periods,
        ]
    )
    return result[:, np.lexsort(result[[3, 1, 0]])]


def synchronising_positions(
    window_ids: np.ndarray, excluded: np.ndarray, scale: int
) -> np.ndarray:
    """Return the synchronising positions, given the window id at each position and a mask of excluded windows."""
    size = len(window_ids)
    hashes = np.full((size // scale + 2) * scale, _HASH_SENTINEL)
    hashes[:size] = window_ids.astype(np.uint32) * np.uint32(_GOLDEN_RATIO)
    hashes[:size][excluded] = _HASH_SENTINEL
    blocks = hashes.reshape(-1, scale)
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:size]
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()[scale : scale + size]
    endpoint_min = np.minimum(hashes[:size], hashes[scale : scale + size])
    return np.flatnonzero(
        (endpoint_min == np.minimum(suffix_min, prefix_min))
        & (endpoint_min < _HASH_SENTINEL)
    )


def _short_period_runs(text: np.ndarray, period: int) -> np.ndarray:
    """Return the start, end and period of runs with the given period, which must be 1 or prime."""
    boundaries = np.flatnonzero(
        np.diff(text[period:] == text[:-period], prepend=False, append=False)
    )
    runs = _filter_short_runs(
        boundaries[::2],
        boundaries[1::2] + period,
        np.full(len(boundaries) // 2, period),
    )
    first_period = text[runs[0, :, None] + np.arange(period)]
    return runs[:, (period == 1) | (first_period != first_period[:, :1]).any(axis=1)]


def _double_window_ranks(window_ids: np.ndarray, width: int) -> np.ndarray:
    """Derive ids for windows of twice ``width`` by prefix doubling. Only equal windows share an id."""
    pairs = window_ids.astype(np.int64) << 32
    pairs[:-width] |= window_ids[width:]
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def _highly_periodic_mask(runs: np.ndarray, scale: int, size: int) -> np.ndarray:
    """Return a mask of the windows that repeat a period at least ``MIN_REPEATS`` times."""
    starts, ends, periods = runs
    selected = (
        (MIN_REPEATS * periods <= scale) & (ends - starts >= scale) & (starts < size)
    )
    mask = np.zeros(size, bool)
    mask[expand_ranges(starts[selected], ends[selected] - scale + 1)[1]] = True
    return mask


def _candidate_runs(
    positions: np.ndarray, context_ids: np.ndarray, scale: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end and period of substrings that recur one period later, from consecutive equal contexts."""
    keys = np.sort(context_ids[positions].astype(np.int64) << 32 | positions)
    distances = np.diff(keys)
    in_range = (distances >= scale) & (distances < 2 * scale)
    # Merge adjacent or overlapping contexts with the same period into one candidate.
    keys = np.sort(distances[in_range] << 32 | keys[:-1][in_range] & 0xFFFFFFFF)
    is_start = np.diff(keys, prepend=0) > 2 * scale
    periods, starts = np.divmod(keys, 1 << 32)
    return (
        starts[is_start],
        starts[np.roll(is_start, -1)] + 2 * scale,
        periods[is_start],
    )


def _extend_runs(
    starts: np.ndarray,
    ends: np.ndarray,
    periods: np.ndarray,
    ids_by_level: list[np.ndarray],
) -> np.ndarray:
    """Extend candidates to maximal runs. Each end needs extending by less than one period."""
    for level, window_ids in reversed(list(enumerate(ids_by_level))):
        new_starts = np.maximum(starts - (1 << level), 0)
        starts = np.where(
            window_ids[new_starts] == window_ids[new_starts + periods],
            new_starts,
            starts,
        )
        ends = np.where(
            window_ids[ends] == window_ids[ends + periods], ends + (1 << level), ends
        )
    return _filter_short_runs(starts, ends + periods, periods)


def _filter_short_runs(
    starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    return np.stack([starts, ends, periods])[:, ends - starts >= MIN_REPEATS * periods]
