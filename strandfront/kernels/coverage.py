"""Antenna coverage calculations for radio network plans."""

import numpy as np

# Radio network planning: the terrain's side length and an antenna's range in each direction, both in cells.
TERRAIN_SIDE = 287
ANTENNA_RADIUS = 20
# A feasible plan must satisfy both constraints.
MAX_UNCOVERED_PCT = 10
MAX_ANTENNAS = 60

# Above this limit, so many sites cover each patch that rasterizing every plan's antennas is cheaper.
_MAX_PATCHED_SITES = 600


def covered_cells(
    plan_indices: np.ndarray, xs: np.ndarray, ys: np.ndarray, n_plans: int
) -> np.ndarray:
    """Count the cells covered by each of ``n_plans`` plans, given every antenna's plan index and coordinates.

    Each word packs 64 cells of a terrain column. An antenna's bitmask is set in its first column and 31 columns
    before its last. Five doubling steps then dilate all masks at once to a width of 32 columns.
    """
    margin = 2 * ANTENNA_RADIUS + 1
    centres = np.stack([xs, ys]).clip(
        -ANTENNA_RADIUS - 1, TERRAIN_SIDE + ANTENNA_RADIUS
    )
    (left, top), (right, bottom) = (
        np.ceil(centres - ANTENNA_RADIUS),
        np.floor(centres + ANTENNA_RADIUS) + 1,
    )
    low_bits = np.array([(1 << length) - 1 for length in range(65)], np.uint64)
    covered = np.zeros(n_plans, np.int32)
    for row_offset in range(0, TERRAIN_SIDE, 64):
        start, end = (
            (edge.clip(0, TERRAIN_SIDE) - row_offset).clip(0, 64).astype(int)
            for edge in (top, bottom)
        )
        words = np.zeros((TERRAIN_SIDE + 2 * margin, n_plans), np.uint64)
        for column in (left, right - 32):
            np.bitwise_or.at(
                words,
                (column.astype(int) + margin, plan_indices),
                low_bits[end] ^ low_bits[start],
            )
        for step in (1, 2, 4, 8, 16):
            words[step:] |= words[:-step]
        covered += np.bitwise_count(words[margin:-margin]).sum(axis=0, dtype=np.int32)
    return covered


class Terrain:
    """Scores many plans over the same ``sites``. Cells covered by the same set of sites are grouped into a patch."""

    def __init__(self, sites: np.ndarray):
        self.sites, self.layers = sites, None
        if not 0 < len(sites) <= _MAX_PATCHED_SITES:
            return
        cells = np.arange(TERRAIN_SIDE)[:, None, None]
        in_range = (cells >= sites.T - ANTENNA_RADIUS) & (
            cells <= sites.T + ANTENNA_RADIUS
        )
        x_masks, y_masks = np.packbits(in_range, axis=2).swapaxes(0, 1)
        site_bitsets = np.ascontiguousarray(x_masks[:, None] & y_masks).view(
            f"V{y_masks.shape[1]}"
        )
        patches, areas = np.unique(site_bitsets, return_counts=True)
        patch_sites = np.unpackbits(patches[:, None].view(np.uint8), axis=1)
        order = np.argsort(patch_sites.sum(axis=1), kind="stable")[::-1]
        patch_idx, site_idx = patch_sites[order].nonzero()
        layer_idx = np.arange(len(patch_idx)) - np.searchsorted(patch_idx, patch_idx)
        # Layer i holds the i-th site of each patch that has one. Patches are sorted by descending site count,
        # so these patches form a prefix.
        self.layers = [
            site_idx[layer_idx == layer].astype(np.int16)
            for layer in range(layer_idx.max(initial=-1) + 1)
        ]
        self.area_bits = [
            areas[order] >> bit & 1 == 1
            for bit in range((TERRAIN_SIDE**2).bit_length())
        ]

    def scores(self, plans: np.ndarray) -> np.ndarray:
        """Return each plan's antenna count, uncovered percentage and constraint violation, given one bit per site."""
        n_antennas = plans.sum(axis=1, dtype=np.int32)
        uncovered_pct = 100 - 100.0 * self._covered(plans) / TERRAIN_SIDE**2
        violation = np.minimum(MAX_UNCOVERED_PCT - uncovered_pct, 0) + np.minimum(
            MAX_ANTENNAS - n_antennas, 0
        )
        return np.column_stack([n_antennas, uncovered_pct, violation])

    def _covered(self, plans: np.ndarray) -> np.ndarray:
        """Count the cells covered by each plan.

        Each patch has one coverage bit per plan. Patch areas are summed for all plans at once, one bit at a time.
        """
        if self.layers is None or not len(plans):
            plan_idx, site_idx = plans.nonzero()
            return covered_cells(plan_idx, *self.sites[site_idx].T, len(plans))
        packed_plans = np.packbits(np.ascontiguousarray(plans.T), axis=1)
        covered = np.zeros((len(self.area_bits[0]), packed_plans.shape[1]), np.uint8)
        for layer in self.layers:
            covered[: len(layer)] |= packed_plans.take(layer, axis=0)
        total = np.zeros(len(plans), np.int32)
        carries = []
        for bit, patch_mask in enumerate(self.area_bits):
            rows = np.concatenate([covered.compress(patch_mask, axis=0), *carries])
            carries = []
            while len(rows) > np.iinfo(np.uint8).max:
                # Carry-save adder: reduce every three rows to a sum row and a carry row.
                a, b, c = rows[: len(rows) // 3 * 3].reshape(3, -1, rows.shape[1])
                partial_sum = a ^ b
                carries.append(a & b | partial_sum & c)
                c ^= partial_sum
                rows = rows[2 * len(a) :]
            bit_counts = np.unpackbits(rows, axis=1, count=len(plans)).sum(
                axis=0, dtype=np.uint8
            )
            total += bit_counts.astype(np.int32) << bit
        return total
