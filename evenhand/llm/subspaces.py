"""Geometry for the subspace join: vector rotation, distance budgets and spatial partitioning."""

from dataclasses import dataclass

import numpy as np

# Prevents rounding error from dropping a pair that lies exactly at the distance budget.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Subspaces:
    """Splits rotated unit vectors into blocks of ``block_dims`` coordinates.

    Unit vectors with cosine similarity of at least ``threshold`` have a squared distance of at most
    ``2 - 2 * threshold``, so in at least one block they are within that block's share of the bound.
    """

    threshold: float
    block_dims: int

    def blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate and normalise the vectors, then return one coordinate array per block.

        The rotation applies fixed random sign flips followed by the Hartley transform. It spreads
        every coordinate over all blocks and works in any dimension without a rotation matrix.
        """
        n_dims = vectors.shape[1]
        signs = np.random.default_rng(n_dims).choice([-1.0, 1.0], n_dims)
        half_spectrum = np.fft.rfft(vectors * signs, norm="ortho")
        mirrored = half_spectrum[:, 1 : (n_dims + 1) // 2]
        rotated = np.hstack(
            [half_spectrum.real - half_spectrum.imag, mirrored.real + mirrored.imag]
        )
        rotated /= np.sqrt(squared_norms(vectors))[:, None]
        return np.hsplit(rotated, range(self.block_dims, n_dims, self.block_dims))

    def budget(self, block: np.ndarray, n_dims: int) -> float:
        """Return the block's share of the maximum squared distance."""
        return (2 - 2 * self.threshold) * block.shape[1] / n_dims + _TOLERANCE


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


class RangePrefilter:
    """Finds the probes that may be within the distance budget of any point in a small leaf.

    Uses single precision with a margin larger than the rounding error to avoid false negatives.
    """

    def __init__(self, probes: np.ndarray, budget: float) -> None:
        self._budget = budget + 1e-6 * (probes.shape[1] + 8)
        # Two extra rows let a single matrix product compute the budget minus the squared distance.
        rows = [*probes.T, np.ones(len(probes)), self._budget - squared_norms(probes)]
        self._columns = np.array(rows, np.float32)

    def near(self, leaf: np.ndarray) -> np.ndarray:
        """Return candidate probe indices, pruning by bounding box before comparing leaf points."""
        leaf_coords = leaf.T.astype(np.float32)
        probe_coords = self._columns[:-2]
        deltas = probe_coords - np.clip(
            probe_coords,
            leaf_coords.min(axis=1, keepdims=True),
            leaf_coords.max(axis=1, keepdims=True),
        )
        candidates = np.flatnonzero(
            np.einsum("ij,ij->j", deltas, deltas) <= self._budget
        )
        augmented_leaf = np.column_stack(
            [2 * leaf, -squared_norms(leaf), np.ones(len(leaf))]
        )
        slack = augmented_leaf.astype(np.float32) @ self._columns.take(
            candidates, axis=1
        )
        return candidates[slack.max(axis=0) >= 0]


@dataclass(frozen=True)
class Cells:
    """Cells of a k-d tree. Cell 1 covers the whole space, and cell n has children 2n and 2n + 1."""

    lows: np.ndarray
    highs: np.ndarray
    depth: int

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "Cells":
        """Build the tree by splitting ``points`` at the median, cycling through the axes."""
        shape = (2 ** (depth + 1), points.shape[1])
        lows = np.full(shape, -np.inf)
        highs = np.full(shape, np.inf)
        points_by_cell = {1: points}
        for cell in range(1, 2**depth):
            cell_points = points_by_cell.pop(cell)
            axis = (cell.bit_length() - 1) % points.shape[1]
            split_value = np.median(cell_points[:, axis]) if len(cell_points) else 0.0
            split_value = np.clip(split_value, lows[cell, axis], highs[cell, axis])
            lows[2 * cell : 2 * cell + 2], highs[2 * cell : 2 * cell + 2] = (
                lows[cell],
                highs[cell],
            )
            highs[2 * cell, axis] = lows[2 * cell + 1, axis] = split_value
            is_above = cell_points[:, axis] > split_value
            points_by_cell[2 * cell], points_by_cell[2 * cell + 1] = (
                cell_points[~is_above],
                cell_points[is_above],
            )
        return cls(lows, highs, depth)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return each point's home cell: the leaf that contains it."""
        cells = np.ones(len(points), np.int64)
        for level in range(self.depth):
            axis = level % points.shape[1]
            cells = 2 * cells + (points[:, axis] > self.highs[2 * cells, axis])
        return cells

    def visits(self, points: np.ndarray, budget: float) -> tuple[np.ndarray, ...]:
        """Assign each point to its home cell and to all higher-numbered leaves within ``budget``.

        Returns (point index, cell, is home) arrays. For any pair within the budget, the point in
        the lower-numbered cell is therefore replicated to the other point's home cell.
        """
        home_cells = self.homes(points)
        rows = np.arange(len(points))
        cells = np.ones(len(points), np.int64)
        for levels_left in reversed(range(self.depth)):
            rows = np.repeat(rows, 2)
            cells = (2 * cells[:, None] + [0, 1]).ravel()
            coords = points[rows]
            deltas = coords - np.clip(coords, self.lows[cells], self.highs[cells])
            is_candidate = (squared_norms(deltas) <= budget) & (
                cells >= home_cells[rows] >> levels_left
            )
            rows = rows[is_candidate]
            cells = cells[is_candidate]
        return rows, cells, cells == home_cells[rows]
