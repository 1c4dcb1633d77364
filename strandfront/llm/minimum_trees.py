"""Segment trees that track the leftmost minimum of each matrix row at their root."""

import numpy as np


class MinSegmentTrees:
    """One segment tree per row of a matrix whose width is a power of two. Cells are indexed in row-major order."""

    def __init__(self, values: np.ndarray):
        self.width = width = values.shape[1]
        # Pack the value and column into one integer so that ties resolve to the leftmost column.
        nodes = np.empty((len(values), 2 * width), np.int64)
        nodes[:, width:] = values * width + np.arange(width)
        while width := width // 2:
            children = nodes[:, 2 * width : 4 * width]
            nodes[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = nodes.ravel()

    def minimum(self, rows: np.ndarray | int) -> tuple:
        """Return the minimum of each given row and the index of the first cell that holds it."""
        values, columns = divmod(self.nodes[rows * (2 * self.width) + 1], self.width)
        return values, rows * self.width + columns

    def update(self, cells: np.ndarray, values: np.ndarray | int) -> None:
        """Set the given cells, at most one per row, and recompute their ancestor nodes."""
        columns = cells & (self.width - 1)
        tree_offsets = 2 * (cells - columns)
        nodes = columns + self.width
        packed_min = values * self.width + columns
        for _ in range(self.width.bit_length() - 1):
            indices = tree_offsets + nodes
            self.nodes[indices] = packed_min
            nodes = nodes >> 1
            packed_min = np.minimum(packed_min, self.nodes[indices ^ 1])
        self.nodes[tree_offsets + 1] = packed_min

    def update_one(self, cell: int, value: int) -> None:
        """Update a single cell, avoiding the array operation overhead of ``update``."""
        row, column = divmod(int(cell), self.width)
        tree = self.nodes.data[2 * row * self.width :]
        node = column + self.width
        packed_min = int(value) * self.width + column
        while node and tree[node] != packed_min:
            tree[node] = packed_min
            node, packed_min = node >> 1, min(packed_min, tree[node ^ 1])
