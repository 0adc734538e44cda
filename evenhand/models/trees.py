"""Decision tree ensembles with vectorized batch scoring.

Scoring uses bitmasks instead of tree traversal. Each input slot's values are binned, and each bin
has a bitmask of the leaves that its values can reach. ANDing the masks of a row's bins leaves one
set bit per tree (based on Lucchese et al. 2015, "QuickScorer").
"""

from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass

import numpy as np

from evenhand.models.encoder import Encoder

MAX_DEPTH = 6
_CELLS_PER_CHUNK = 2**15
_ROUNDS_PER_BATCH = 32


@dataclass(eq=False)
class Node:
    """A leaf with a ``value`` in log-odds, or a split that sends ``feature <= threshold`` left.

    ``cover`` is the number of training rows that reached the node.
    """

    feature_no: int = -1
    threshold: float = 0.0
    left: "Node | None" = None
    right: "Node | None" = None
    value: float = 0.0
    cover: int = 0

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        if not self.is_leaf:
            yield from self.left.walk()
            yield from self.right.walk()


class Bins:
    """Assigns a global index to the bins of all input slots.

    A numeric slot has one bin per interval defined by its cut points. For a categorical slot, the
    cuts are the levels that get a dedicated bin; all other levels share its first bin.
    """

    def __init__(self, encoder: Encoder, cuts: Sequence[Sequence[float]]) -> None:
        self.encoder = encoder
        self.tops = [
            np.unique(np.append(slot_cuts, 0.0 if slot.levels else np.inf))
            for slot, slot_cuts in zip(encoder.slots, cuts)
        ]
        offsets = np.cumsum([0, *map(len, self.tops)]).tolist()
        self.spans = [slice(start, stop) for start, stop in zip(offsets, offsets[1:])]
        self.size = offsets[-1]

    def of(self, inputs: np.ndarray) -> np.ndarray:
        """Return the bin indices of the inputs, with shape ``(n_slots, n_rows)``."""
        bins = np.empty(inputs.shape[::-1], dtype=np.min_scalar_type(self.size))
        for slot_idx, (slot, upper_bounds) in enumerate(
            zip(self.encoder.slots, self.tops)
        ):
            if slot.levels:
                level_to_bin = np.zeros(len(slot.levels) + 1, np.intp)
                level_to_bin[upper_bounds.astype(np.intp)] = np.arange(
                    len(upper_bounds)
                )
                local_bins = level_to_bin[inputs[:, slot_idx].astype(np.intp)]
            else:
                local_bins = np.searchsorted(upper_bounds, inputs[:, slot_idx])
            bins[slot_idx] = local_bins + self.spans[slot_idx].start
        return bins

    def splits(self) -> list[tuple[int, float] | None]:
        """Return the (feature, threshold) that splits after each bin or isolates its category."""
        slot_levels = zip(self.encoder.slot_of.tolist(), self.encoder.level_of.tolist())
        feature_map = {slot_level: idx for idx, slot_level in enumerate(slot_levels)}
        splits = []
        for slot_idx, (slot, edges) in enumerate(zip(self.encoder.slots, self.tops)):
            if slot.levels:
                splits += [
                    None,
                    *((feature_map[slot_idx, e], 0.5) for e in edges[1:].tolist()),
                ]
            else:
                splits += [
                    *((feature_map[slot_idx, 0], e) for e in edges[:-1].tolist()),
                    None,
                ]
        return splits

    def going_left(
        self, feature_idx: int, threshold: float
    ) -> tuple[slice, np.ndarray]:
        """Return the bin range of the feature's slot and a mask of the bins that go left."""
        slot_idx = self.encoder.slot_of[feature_idx]
        level = self.encoder.level_of[feature_idx]
        values = self.tops[slot_idx] == level if level else self.tops[slot_idx]
        return self.spans[slot_idx], values <= threshold


class LeafMasks:
    """Per-bin bitmasks of the reachable leaves in one tree; bit i is ``leaves[i]``."""

    def __init__(self, bins: Bins, root: Node) -> None:
        self.bins = bins
        self.root = root
        self.masks = np.ones(bins.size, dtype=np.uint64)
        self.leaves = [root]
        self.follow_splits(0)

    def follow_splits(self, bit: int) -> None:
        """Recursively assign bits to the leaves under ``leaves[bit]`` if it has been split."""
        node = self.leaves[bit]
        if node.is_leaf:
            return
        right_bit = len(self.leaves)
        self.leaves[bit] = node.left
        self.leaves.append(node.right)
        self.masks |= (self.masks >> bit & 1) << right_bit
        span, goes_left = self.bins.going_left(node.feature_no, node.threshold)
        self.masks[span] &= ~np.where(
            goes_left, np.uint64(1 << right_bit), np.uint64(1 << bit)
        )
        self.follow_splits(bit)
        self.follow_splits(right_bit)


class Forest:
    """The masks and leaf values of multiple trees, stored as arrays for vectorized scoring."""

    def __init__(self, bins: Bins, trees: Sequence[LeafMasks]) -> None:
        max_leaves = max((len(tree.leaves) for tree in trees), default=1)
        self.masks = np.zeros(
            (bins.size, len(trees)), dtype=np.min_scalar_type(2**max_leaves - 1)
        )
        self.values = np.zeros((len(trees), max_leaves))
        for tree_idx, tree in enumerate(trees):
            self.masks[:, tree_idx] = tree.masks
            self.values[tree_idx, : len(tree.leaves)] = [
                leaf.value for leaf in tree.leaves
            ]

    def __len__(self) -> int:
        return len(self.values)

    def leaves(self, binned: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in each tree, with shape ``(n_rows, n_trees)``."""
        return np.bitwise_count(intersect_masks(self.masks, binned) - 1)

    def steps(self, binned: np.ndarray) -> np.ndarray:
        """Return each tree's contribution to each row's margin."""
        n_trees, max_leaves = self.values.shape
        return gather(
            self.values.ravel(), self.leaves(binned) + np.arange(n_trees) * max_leaves
        )

    def margins(self, binned: np.ndarray) -> np.ndarray:
        """Return each row's margin, summed over all trees."""
        margins = np.zeros(binned.shape[1])
        for chunk in self._chunks(binned):
            margins[chunk] = self.steps(binned[:, chunk]).sum(axis=1)
        return margins

    def staged_margins(self, binned: np.ndarray) -> np.ndarray:
        """Return each row's cumulative margin after each tree."""
        staged = np.empty((binned.shape[1], len(self)), order="F")
        for chunk in self._chunks(binned):
            staged[chunk] = self.steps(binned[:, chunk]).cumsum(axis=1)
        return staged

    def later_margins(
        self, binned: np.ndarray, after_round: int
    ) -> Iterator[np.ndarray]:
        """Yield staged margins for each round after ``after_round``, batched to bound memory."""
        margins = self._part(slice(after_round)).margins(binned)
        for start in range(after_round, len(self), _ROUNDS_PER_BATCH):
            subforest = self._part(slice(start, start + _ROUNDS_PER_BATCH))
            contributions = np.empty((len(subforest), len(margins)))
            for chunk in subforest._chunks(binned):
                contributions[:, chunk] = subforest.steps(binned[:, chunk]).T
            for contribution in contributions:
                margins = margins + contribution
                yield margins

    def _part(self, tree_slice: slice) -> "Forest":
        subset = copy(self)
        subset.masks, subset.values = (
            self.masks[:, tree_slice].copy(),
            self.values[tree_slice],
        )
        return subset

    def _chunks(self, binned: np.ndarray) -> Iterator[slice]:
        """Return row slices small enough for their masks to fit in the CPU cache."""
        chunk_size = max(_CELLS_PER_CHUNK // max(len(self), 1), 1)
        return (
            slice(start, start + chunk_size)
            for start in range(0, binned.shape[1], chunk_size)
        )


class BoundingForest(Forest):
    """Computes upper or lower margin bounds for rows where only some slots are known.

    A partial row can reach several leaves of a tree. Leaves are sorted by value, so the lowest set
    bit identifies the most extreme reachable leaf.
    """

    def __init__(self, forest: Forest, upper: bool) -> None:
        order = np.argsort(-forest.values if upper else forest.values, axis=1)
        self.values = np.take_along_axis(forest.values, order, axis=1)
        self.masks = np.zeros_like(forest.masks)
        for new_bit, old_bits in enumerate(order.T.astype(forest.masks.dtype)):
            self.masks |= (forest.masks >> old_bits & 1) << new_bit

    def leaves(self, binned: np.ndarray) -> np.ndarray:
        bits = intersect_masks(self.masks, binned)
        return np.bitwise_count(~bits & (bits - 1))


def intersect_masks(masks: np.ndarray, binned: np.ndarray) -> np.ndarray:
    """Return the bitwise AND of the masks selected by each row's bins."""
    bits = gather(masks, binned[0])
    for slot_bins in binned[1:]:
        bits &= gather(masks, slot_bins)
    return bits


def gather(values: np.ndarray, indices: np.ndarray, axis: int = 0) -> np.ndarray:
    """Take values at indices known to be valid; bounds checking would double the runtime."""
    return values.take(indices, axis, mode="wrap")


class TreeEnsemble:
    """A classifier whose margin, in log-odds, is the sum of the leaf values that a row reaches."""

    def __init__(self, encoder: Encoder, trees: Sequence[Node]) -> None:
        self.encoder = encoder
        self.trees = list(trees)
        self.splits = {
            (n.feature_no, n.threshold)
            for t in trees
            for n in t.walk()
            if not n.is_leaf
        }
        if unknown := {
            idx for idx, _ in self.splits if not 0 <= idx < len(encoder.features)
        }:
            raise ValueError(
                f"The trees split on features that the encoder lacks: {sorted(unknown)}"
            )
        if any(_depth(tree) > MAX_DEPTH for tree in trees):
            raise ValueError(f"Trees may be at most {MAX_DEPTH} splits deep")
        cuts = [[] for _ in encoder.slots]
        for feature_idx, threshold in self.splits:
            cuts[encoder.slot_of[feature_idx]].append(
                encoder.level_of[feature_idx] or threshold
            )
        self.bins = Bins(encoder, cuts)
        self.forest = Forest(self.bins, [LeafMasks(self.bins, tree) for tree in trees])

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        return self.forest.margins(self.bins.of(inputs))

    def staged_margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the margins after each boosting round, with shape ``(n_rows, n_rounds)``."""
        return self.forest.staged_margins(self.bins.of(inputs))

    def signatures(self, inputs: np.ndarray) -> list[bytes]:
        """Pack each row's split decisions; no tree can distinguish rows with equal signatures."""
        splits = sorted(self.splits)
        values = self.encoder.expand(inputs, [feature_idx for feature_idx, _ in splits])
        decisions = np.packbits(
            values <= [threshold for _, threshold in splits], axis=1
        )
        return [row.tobytes() for row in decisions]


def _depth(node: Node) -> int:
    return 0 if node.is_leaf else 1 + max(_depth(node.left), _depth(node.right))
