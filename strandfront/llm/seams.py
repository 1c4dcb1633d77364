"""Vectorized divide-and-conquer byte-pair encoding (BPE), which encodes each piece by joining its encoded halves.

Encodings form a monoid. A token sequence is the encoding of its bytes if and only if every adjacent token pair is
the encoding of its own bytes. Two encodings can therefore be joined by re-encoding only a window around the boundary
between them, doubling the window until its outermost tokens are unchanged. The tree reduction runs level by level
across all pieces at once.

An encoding is stored as an array aligned with its bytes: each token's ID is at the position of its first byte, and
all other positions hold ``EMPTY_SLOT``.
"""

from heapq import heapify, heappop, heappush

import numpy as np

from strandfront.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    get_bytes_and_offsets,
    binary_array_from_offsets,
)

EMPTY_SLOT = -1

_LEAF_BYTES = 4
# Windows up to these widths are batched as the rows of a padded matrix. Wider windows are rare.
_MATRIX_WIDTHS = (4, 8, 16, 48)
_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table from a token pair to its merged token, built from ``ranks``, a mapping of token bytes to rank."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pairs, self.pair_ranks = np.array(
            [*sorted(pairs.items()), (2**63 - 1, _NO_RANK)]
        ).T.copy()
        self.byte_pair_ranks = self._rank(self.byte_ids[:, None], self.byte_ids).astype(
            np.int32
        )

    def reduce(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode each piece of ``data``, delimited by consecutive ``offsets``, using a tree reduction."""

        def get_split_points(start: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
            counts = (np.diff(offsets) - start + stride - 1) // stride
            piece_ids, split_indices = expand_ranges(np.zeros_like(counts), counts)
            return (
                offsets[piece_ids] + start + stride * split_indices,
                offsets[piece_ids + 1],
            )

        tokens = self.merge(
            data, np.append(get_split_points(0, _LEAF_BYTES)[0], len(data))
        )
        half_width = _LEAF_BYTES
        while half_width < np.diff(offsets).max(initial=0):
            boundaries, piece_ends = get_split_points(half_width, 2 * half_width)
            self.join(
                data,
                tokens,
                boundaries - half_width,
                boundaries,
                np.minimum(boundaries + half_width, piece_ends),
            )
            half_width *= 2
        return tokens

    def join(
        self,
        data: np.ndarray,
        tokens: np.ndarray,
        starts: np.ndarray,
        boundaries: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Join the encodings of each ``[start, boundary)`` and ``[boundary, end)`` pair, updating ``tokens`` in place."""
        token_offsets = np.append(np.flatnonzero(tokens != EMPTY_SLOT), len(data))
        token_index = lengths_to_offsets(tokens != EMPTY_SLOT)
        windows = np.array(
            [
                token_index[starts],
                token_index[boundaries] - 1,
                token_index[boundaries],
                token_index[boundaries] + 1,
                token_index[ends],
            ]
        )
        while windows.size:
            min_left, left, boundary, right, max_right = windows
            window_ids, positions = expand_ranges(
                token_offsets[left], token_offsets[right]
            )
            offsets = lengths_to_offsets(token_offsets[right] - token_offsets[left])
            new_tokens = self.merge(data[positions], offsets)
            old_tokens = tokens[positions]
            first_token_pos = offsets[:-1]
            last_token_pos = offsets[1:] - (
                token_offsets[right] - token_offsets[right - 1]
            )
            left_stable = (left == min_left) | (
                new_tokens[first_token_pos] == old_tokens[first_token_pos]
            )
            right_stable = (right == max_right) | (
                new_tokens[last_token_pos] == old_tokens[last_token_pos]
            )
            converged = left_stable & right_stable
            tokens[positions] = np.where(converged[window_ids], new_tokens, old_tokens)
            np.maximum(2 * left - boundary, min_left, out=left, where=~left_stable)
            np.minimum(2 * right - boundary, max_right, out=right, where=~right_stable)
            windows = windows[:, ~converged]

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode each distinct leaf or window once with standard BPE: merge the lowest-rank pair, leftmost on ties."""
        windows = binary_array_from_offsets(data, offsets).dictionary_encode()
        data, offsets = get_bytes_and_offsets(windows.dictionary)
        tokens = np.empty(len(data), np.int32)
        width_buckets = np.searchsorted(_MATRIX_WIDTHS, np.diff(offsets))
        for bucket in np.flatnonzero(np.bincount(width_buckets)):
            starts = offsets[:-1][width_buckets == bucket]
            ends = offsets[1:][width_buckets == bucket]
            if bucket == len(_MATRIX_WIDTHS):
                for window in map(slice, starts, ends):
                    tokens[window] = self._merge_one(data[window].tobytes())
            else:
                positions = starts[:, None] + np.arange(_MATRIX_WIDTHS[bucket] + 1)
                valid_mask = positions < ends[:, None]
                tokens[positions[valid_mask]] = self._merge_rows(
                    data.take(positions, mode="clip"), valid_mask
                )[valid_mask]
        dict_indices = windows.indices.to_numpy()
        return tokens[
            expand_ranges(offsets[dict_indices], offsets[dict_indices + 1])[1]
        ]

    def _merge_rows(self, data: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
        """Run BPE on all rows in lockstep. Each row ends in padding (false in ``valid_mask``) to separate it from the next."""
        ranks = np.where(
            np.roll(valid_mask, -1) & valid_mask,
            self.byte_pair_ranks[data, np.roll(data, -1)],
            _NO_RANK,
        )
        tokens = np.where(valid_mask, self.byte_ids[data], EMPTY_SLOT).ravel()
        flat_ranks = ranks.ravel()
        next_pos = np.arange(1, data.size + 1)
        prev_pos = np.arange(-1, data.size - 1)
        active_rows = np.arange(len(data))
        while len(active_rows):
            left = active_rows * data.shape[1] + ranks.take(active_rows, axis=0).argmin(
                axis=1
            )
            mergeable = flat_ranks[left] != _NO_RANK
            active_rows = active_rows[mergeable]
            left = left[mergeable]
            before = prev_pos[left]
            right = next_pos[left]
            merged = flat_ranks[left].astype(np.int64)
            after = next_pos[right]
            tokens[left], tokens[right], next_pos[left], prev_pos[after] = (
                merged,
                EMPTY_SLOT,
                after,
                left,
            )
            flat_ranks[before], flat_ranks[left] = self._rank(
                tokens[before], merged
            ), self._rank(merged, tokens[after])
            flat_ranks[right] = _NO_RANK
        return tokens.reshape(data.shape)

    def _merge_one(self, data: bytes) -> list[int]:
        ranks, size = self.ranks, len(data)
        # ends[i] is the end of the token starting at i (0 if none); starts[i] is the start of the token ending at i.
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (ranks[pair], i, i + 2)
            for i in range(size - 1)
            if (pair := data[i : i + 2]) in ranks
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], starts[end] = end, 0, start
                if start and (pair := data[starts[start] : end]) in ranks:
                    heappush(heap, (ranks[pair], starts[start], end))
                if end < size and (pair := data[start : ends[end]]) in ranks:
                    heappush(heap, (ranks[pair], start, ends[end]))
        return [
            ranks[data[start:end]] if end else EMPTY_SLOT
            for start, end in enumerate(ends[:size])
        ]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, self.pair_ranks[indices], _NO_RANK)
