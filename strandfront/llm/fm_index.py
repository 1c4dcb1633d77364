"""An FM-index over the documents of one shard, with vectorized batch search.

Symbols are positive integers, and 0 terminates each document (Ferragina and Manzini, "Opportunistic Data
Structures with Applications", 2000).
"""

import numpy as np

from strandfront.llm.batches import lengths_to_offsets


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = lengths_to_offsets(np.bitwise_count(self.words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """Supports rank queries on a symbol sequence. The nodes of a level share one bit vector, left children first."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_right = symbols & (1 << bit) != 0
            left_symbols = symbols.compress(~is_right)
            self.levels.append((RankBitVector(is_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_right)])
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.leaf_starts = np.zeros(symbols.max() + 1, np.int64)
        self.leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Every symbol must occur in the sequence."""
        for bit, (bits, n_left) in enumerate(self.levels):
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> bit & 1, n_left + n_ones, positions - n_ones
            )
        return positions - self.leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, (bits, n_left) in enumerate(self.levels):
            is_right = bits[positions]
            n_ones = bits.rank(positions)
            symbols += is_right * (1 << bit)
            positions = np.where(is_right, n_left + n_ones, positions - n_ones)
        return symbols, positions - self.leaf_starts[symbols]


class FMIndex:
    """The Burrows-Wheeler transform in a wavelet tree, with a suffix array sampled every ``sample_step`` positions."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 8):
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self.first_rows = lengths_to_offsets(np.bincount(symbols))
        self.tree = WaveletTree(bwt)
        # Also sample each document's start, so LF-mapping never crosses into the previous document.
        is_sampled = (suffix_array % sample_step == 0) | (bwt == 0)
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase ``symbols[start:end]``, return the range of rows whose suffixes start with it.

        Phrases must be non-empty and contain only symbols present in the index.
        """
        last_symbols = symbols[ends - 1]
        row_ranges = np.stack(
            [self.first_rows[last_symbols], self.first_rows[last_symbols + 1]]
        )
        active = np.arange(len(starts))
        for suffix_length in range(2, int((ends - starts).max(initial=0)) + 1):
            active = active[
                (row_ranges[0, active] < row_ranges[1, active])
                & (ends[active] - suffix_length >= starts[active])
            ]
            symbol = symbols[ends[active] - suffix_length]
            row_ranges[:, active] = self.first_rows[symbol] + self.tree.rank(
                symbol, row_ranges[:, active]
            )
        return row_ranges[0], row_ranges[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF-mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled[rows]
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.tree.read(rows[~is_sampled])
            rows = self.first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Document terminators are ranked by position, so ties between duplicate documents are broken at the terminator.
    """
    n_symbols = len(symbols)
    is_terminator = symbols == 0
    remapped_symbols = np.where(
        is_terminator, np.cumsum(is_terminator) - 1, symbols + is_terminator.sum() - 1
    )
    bit_width = max(int(remapped_symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bit_width, n_symbols)
    sort_keys = remapped_symbols.copy()
    for offset in range(1, prefix_length):
        sort_keys <<= bit_width
        sort_keys[:-offset] |= remapped_symbols[offset:]

    suffix_array = np.arange(n_symbols)
    ranks = np.empty(n_symbols, np.int64)
    rows = np.arange(n_symbols)
    while len(rows):
        order = np.argsort(sort_keys)
        sorted_suffixes = suffix_array[rows][order]
        is_group_start = np.diff(sort_keys[order], prepend=-1) != 0
        suffix_array[rows], ranks[sorted_suffixes] = (
            sorted_suffixes,
            np.maximum.accumulate(rows * is_group_start),
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        rows = rows[is_tied]
        sorted_suffixes = sorted_suffixes[is_tied]
        sort_keys = (
            ranks[sorted_suffixes] * n_symbols + ranks[sorted_suffixes + prefix_length]
        )
        prefix_length = 2 * prefix_length
    return suffix_array
