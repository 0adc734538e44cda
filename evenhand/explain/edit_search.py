"""Branch-and-bound search over combinations of edits to a tree ensemble's inputs.

For each set of columns, edits are assigned one column at a time. While some columns are still
free, the most extreme reachable leaves bound a row's margin, and the branch is pruned if that
bound does not cross zero. Pruning never discards a combination that flips the prediction.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from evenhand.models.trees import BoundingForest, TreeEnsemble

_ROWS_PER_BATCH = 2**16
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _ColumnEdits:
    """Candidate edits for one column, with the bin each assigns to each of the column's slots."""

    slots: list[int]
    edit_nos: np.ndarray
    bins: np.ndarray


class EditSearch:
    """Search for combinations of edits that flip a prediction.

    Edit ``i`` sets ``columns[i]`` to its value in row ``i`` of the ``edited_inputs`` matrix.
    """

    def __init__(
        self, model: TreeEnsemble, columns: Sequence[str], edited_inputs: np.ndarray
    ) -> None:
        self.model = model
        self._bounds = {
            upward: BoundingForest(model.forest, upward) for upward in (False, True)
        }
        self._columns = []
        binned = model.bins.of(edited_inputs)
        for name in sorted(set(columns)):
            slots = model.encoder.slots_of(name)
            edit_nos = np.flatnonzero(np.array(columns) == name)
            self._columns.append(
                _ColumnEdits(slots, edit_nos, binned[slots][:, edit_nos])
            )

    def flips(
        self, inputs: np.ndarray, n_edits: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield every combination of edits to ``n_edits`` columns that flips a row's prediction.

        Each batch has a bounded size and holds row indices, a matrix of edits and the new p1.
        """
        binned = self.model.bins.of(inputs)
        denied = self._p1(binned) <= 0.5
        for upward in (False, True):
            row_indices = np.flatnonzero(denied == upward)
            for free_cols in combinations(self._columns, n_edits):
                yield from self._branch(
                    row_indices[:, None], binned[:, row_indices], free_cols, upward
                )

    def _branch(
        self,
        paths: np.ndarray,
        binned: np.ndarray,
        free_cols: Sequence[_ColumnEdits],
        upward: bool,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Prune paths that cannot flip, then branch on the next free column.

        Each path is a row index followed by the edits applied to that row so far.
        """
        if not free_cols:
            p1 = self._p1(binned)
            if (flipped := (p1 > 0.5) == upward).any():
                yield paths[flipped, 0], paths[flipped, 1:], p1[flipped]
            return
        fixed_bins = np.delete(
            binned, [slot for column in free_cols for slot in column.slots], axis=0
        )
        if len(fixed_bins):
            bound = self._bounds[upward].margins(fixed_bins)
            can_flip = (bound if upward else -bound) > -_ROUNDING_TOLERANCE
            paths = paths[can_flip]
            binned = binned[:, can_flip]

        column = free_cols[0]
        batch_size = max(_ROWS_PER_BATCH // len(free_cols[0].edit_nos), 1)
        for start in range(0, len(paths), batch_size):
            current_bins = binned[column.slots, start : start + batch_size]
            row_indices, edit_indices = np.nonzero(
                (current_bins[:, :, None] != column.bins[:, None, :]).any(axis=0)
            )
            edited = binned.take(start + row_indices, axis=1)
            edited[column.slots] = column.bins[:, edit_indices]
            extended_paths = np.column_stack(
                [paths[start + row_indices], column.edit_nos[edit_indices]]
            )
            yield from self._branch(extended_paths, edited, free_cols[1:], upward)

    def _p1(self, binned: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.model.forest.margins(binned)))
