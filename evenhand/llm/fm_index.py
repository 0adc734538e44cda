"""An FM-index over many short tokenized passages (Ferragina and Manzini 2000).

The passages are stored only as their Burrows-Wheeler transform, in a bit-packed wavelet tree.
Backward search extends a match to the left and, on a mismatch, shortens it from the right
(Ohlebusch, Gog and Kuegel 2010). Each search step is vectorized across queries.
"""

import numpy as np

from evenhand.llm.arrays import segment_ids, run_offsets

_LOW_BIT_MASKS = (1 << np.arange(32, dtype=np.int64)) - 1
_QUERIES_PER_BATCH = 2**14


class BitVector:
    """A bit vector for rank queries: 32-bit words, each with the count of set bits before it."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(32 - len(bits) % 32, bool))
        self._words = (
            np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
        )
        self._words[1:] |= (
            np.cumsum(np.bitwise_count(self._words[:-1]), dtype=np.int64) << 32
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        words = self._words.take(positions >> 5)
        return (words >> 32) + np.bitwise_count(
            words & _LOW_BIT_MASKS.take(positions & 31)
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per level (the wavelet matrix layout).

    Levels partition the symbols by least significant bit first, so the leaves are in sorted order.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.largest = int(symbols.max(initial=0))
        self._levels = []
        for bit in range(self.largest.bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append(
                (BitVector(is_set), len(is_set) - np.count_nonzero(is_set))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus rank(symbol, position)."""
        for bit, (level, n_zeros) in enumerate(self._levels):
            rank1 = level.ones_before(positions)
            bit_values = symbols >> bit & 1
            rank0 = positions - rank1
            positions = rank0 + bit_values * (n_zeros + rank1 - rank0)
        return positions


class FMIndex:
    """Indexes passages of non-negative symbols, split at ``offsets``, for matches up to ``depth``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, depth: int) -> None:
        self._depth = depth
        text = np.insert(symbols + 1, offsets[1:], 0).astype(np.int32)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text, depth)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._shared = np.pad(lcp, (0, 1))
        self._before, self._after = _nearest_smaller(self._shared)
        is_group_start = lcp < depth
        self._groups = BitVector(is_group_start)
        positions = suffix_array - segment_ids(np.diff(offsets) + 1)[suffix_array]
        self._first_places = np.minimum.reduceat(
            positions, np.flatnonzero(is_group_start)
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, least: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length starting at each query position, capped at ``depth``.

        ``least`` is the minimum occurrence count for each query; 2 excludes an indexed passage's
        self-match. Also returns the first indexed position of each full-depth match, otherwise -1.
        """
        lengths, rows = np.zeros((2, len(symbols)), np.int64)
        for start in range(0, len(least), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            self._search(
                symbols,
                offsets[:-1][batch],
                offsets[1:][batch],
                least[batch],
                lengths,
                rows,
            )
        first_positions = self._first_places[self._groups.ones_before(rows + 1) - 1]
        return lengths, np.where(lengths == self._depth, first_positions, -1)

    def _search(self, symbols, starts, ends, least, lengths, rows) -> None:
        """Fill in the match length and first matching row for every position in a query batch."""
        positions = ends - 1
        match_len = np.zeros(len(ends), np.int64)
        intervals = np.repeat([[0], [len(self._shared) - 1]], len(ends), axis=1)
        while (active := positions >= starts).any():
            if not active.all():
                positions = positions[active]
                starts = starts[active]
                least = least[active]
                match_len = match_len[active]
                intervals = intervals.compress(active, axis=1)
            next_symbols = symbols[positions] + 1
            narrowed = self._transform.sorted_places(next_symbols, intervals)
            can_extend = (narrowed[1] - narrowed[0] >= least) & (
                next_symbols <= self._transform.largest
            )
            can_advance = can_extend | (match_len == 0)
            intervals = np.where(can_extend, narrowed, intervals)
            match_len = match_len + can_extend

            # Fall back to the parent LCP interval if a match cannot extend or exceeds the depth.
            boundary_lcp = self._shared[intervals]
            parent_lcp = boundary_lcp.max(axis=0)
            bounds = np.where(boundary_lcp[0] == parent_lcp, intervals[0], intervals[1])
            use_parent = ~can_advance | (parent_lcp == self._depth)
            intervals = np.where(
                use_parent, [self._before[bounds], self._after[bounds]], intervals
            )
            match_len = np.where(
                can_advance, np.minimum(match_len, self._depth), parent_lcp
            )
            lengths[positions], rows[positions] = match_len, intervals[0]
            positions = positions - can_advance


def _build_suffix_and_lcp_arrays(
    text: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) array.

    LCP values are capped at ``depth``. Each end marker is treated as a distinct symbol, so
    comparisons never cross a passage boundary. A suffix's rank is the first row of its group of
    equal prefixes, so fully sorted groups can be skipped in later rounds.
    """
    size = len(text)
    keys = np.where(text == 0, np.arange(size) - size, text)
    suffix_array = np.arange(size)
    rows = np.arange(size)
    ranks, rank_history = np.zeros(size, np.int32), []
    while len(rows):
        order = np.argsort(keys)
        suffixes = suffix_array[rows][order]
        suffix_array[rows] = suffixes
        group_offsets = run_offsets(keys[order])
        sizes = np.diff(group_offsets)
        ranks[suffixes] = np.repeat(rows[group_offsets[:-1]], sizes)
        is_tied = np.repeat(sizes > 1, sizes)
        rows = rows[is_tied]
        suffixes = suffixes[is_tied]
        width = 2 ** len(rank_history)
        keys = ranks[suffixes].astype(np.int64) * size + ranks[suffixes + width]
        rank_history.append(ranks.copy() if width <= depth else None)

    lcp = np.zeros(size, np.int64)
    for power in reversed(range(min(depth.bit_length(), len(rank_history)))):
        left, right = (
            rank_history[power][starts + lcp[1:]]
            for starts in (suffix_array[:-1], suffix_array[1:])
        )
        lcp[1:] += (left == right) * 2**power
    return suffix_array, np.minimum(lcp, depth).astype(np.min_scalar_type(depth))


def _nearest_smaller(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the previous and next smaller values; zeros map to the array ends."""
    before = np.zeros(len(values), np.int32)
    after = np.full(len(values), len(values) - 1, np.int32)
    indices = np.arange(len(values))
    while (max_value := values.max()) > 0:
        maxima = np.flatnonzero(values == max_value)
        max_indices = indices[maxima]
        n_smaller_before = maxima - np.arange(len(maxima))
        indices = indices.compress(values < max_value)
        values = values.compress(values < max_value)
        before[max_indices], after[max_indices] = (
            indices[n_smaller_before - 1],
            indices[n_smaller_before],
        )
    return before, after
