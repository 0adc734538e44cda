"""Positional posting lists and phrase search for one block of documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenhand.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    unpack,
)
from evenhand.llm.words import Words, unpack_terms

_CANDIDATES_AT_ONCE = 2**19


def posting_gaps(words: Words) -> np.ndarray:
    """Encode postings for storage: all posting list lengths, then the delta-encoded positions."""
    postings = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
    positions = postings & (2**32 - 1)
    sizes = np.bincount(words.codes)
    gaps = np.diff(positions, prepend=0)
    list_starts = lengths_to_offsets(sizes)[:-1]
    gaps[list_starts] = positions[list_starts]
    return np.concatenate([sizes, gaps])


@dataclass(frozen=True)
class _PhraseTree:
    """A trie of phrases with terms ordered rarest first, so shared prefixes are intersected once.

    Overlapping windows usually share their rarest terms, and phrases of only frequent words share
    long posting lists. The roots are the ``rarest_terms``. Each level holds the child offsets of
    the previous level, the child terms, and their positions relative to the rarest term.
    """

    rarest_terms: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    phrases: np.ndarray
    rarest_offsets: np.ndarray

    @classmethod
    def of(cls, phrases: np.ndarray, list_sizes: np.ndarray) -> "_PhraseTree":
        offsets = np.argsort(list_sizes[phrases], axis=1, kind="stable")
        terms = np.take_along_axis(phrases, offsets, axis=1)
        shifts = offsets - offsets[:, :1]
        keys = terms * (2 * phrases.shape[1]) + shifts
        order = np.lexsort(keys.T[::-1])
        is_new_node = np.logical_or.accumulate(
            np.diff(keys[order], axis=0, prepend=-1) != 0, 1
        )
        node_starts = [np.flatnonzero(mask) for mask in is_new_node.T]
        levels = []
        for depth, (parent_starts, starts) in enumerate(pairwise(node_starts), 1):
            child_offsets = np.append(
                np.searchsorted(starts, parent_starts), len(starts)
            )
            levels.append(
                (
                    child_offsets,
                    terms[order[starts], depth],
                    shifts[order[starts], depth],
                )
            )
        return cls(terms[order[node_starts[0]], 0], levels, order, offsets[order, 0])


@dataclass(frozen=True)
class Postings:
    """An inverted index from terms to sorted positions, numbered consecutively across the block.

    ``entries`` packs the term ID into the high 32 bits and the position into the low 32 bits, so a
    single binary search can probe any posting list.
    """

    terms: pa.Array
    list_offsets: np.ndarray
    entries: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def unpacked(
        cls, terms: bytes, gaps: bytes, text_lengths: np.ndarray
    ) -> "Postings":
        """Deserialize postings from a block's stored terms and :func:`posting_gaps` output."""
        vocabulary = unpack_terms(terms)
        sizes, deltas = np.split(unpack(gaps), [len(vocabulary)])
        offsets = lengths_to_offsets(sizes)
        prefix_sums = lengths_to_offsets(deltas)
        positions = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], sizes)
        entries = np.append(
            segment_ids(sizes) << 32 | positions, np.iinfo(np.int64).max
        )
        return cls(vocabulary, offsets, entries, lengths_to_offsets(text_lengths))

    def numbers_of(self, terms: pa.Array) -> np.ndarray:
        """Return each term's block-local ID, or -1 if the term is not in this block."""
        return pc.index_in(terms, self.terms).fill_null(-1).to_numpy().astype(np.int64)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.text_offsets, positions, "right") - 1

    def search(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (phrase, start, end) matches for distinct, equal-length phrases of term IDs.

        A phrase matches when its words appear in order within one text, with at most ``slop``
        intervening words in total. Candidate positions come from the rarest term's posting list.
        They are intersected with the other lists, rarest first, each shifted by its term's offset.
        """
        in_vocab_rows = np.flatnonzero((phrases >= 0).all(axis=1))
        tree = _PhraseTree.of(phrases[in_vocab_rows], np.diff(self.list_offsets))
        for leaves, positions in self._intersected(tree, slop):
            rows = in_vocab_rows[tree.phrases[leaves]]
            starts = (positions - tree.rarest_offsets[leaves])[:, None] - np.arange(
                slop + 1
            )
            rows = np.repeat(rows, (starts >= 0).sum(axis=1))
            starts = starts[starts >= 0]
            rows, starts, ends = self._in_order(phrases, rows, starts, slop)
            within_text = ends <= self.text_offsets[self.text_at(starts) + 1]
            yield rows[within_text], starts[within_text], ends[within_text]

    def _intersected(
        self, tree: _PhraseTree, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Intersect the lists along each trie path; yield bounded (leaves, positions) batches."""
        batch_size = _CANDIDATES_AT_ONCE // (slop + 1)
        root_terms = tree.rarest_terms
        sizes = np.diff(self.list_offsets)[root_terms]
        for roots in bounded_slices(sizes, batch_size):
            candidates = self.entries[
                concat_ranges(self.list_offsets[root_terms[roots]], sizes[roots])
            ]
            stack = [
                (0, roots.start + segment_ids(sizes[roots]), candidates & (2**32 - 1))
            ]
            while stack:
                depth, nodes, positions = stack.pop()
                if depth == len(tree.levels):
                    yield nodes, positions
                    continue
                child_offsets, terms, shifts = tree.levels[depth]
                n_children = child_offsets[nodes + 1] - child_offsets[nodes]
                batch = next(bounded_slices(n_children, batch_size))
                if batch.stop < len(nodes):
                    stack.append((depth, nodes[batch.stop :], positions[batch.stop :]))
                nodes = concat_ranges(child_offsets[nodes[batch]], n_children[batch])
                positions = np.repeat(positions[batch], n_children[batch])
                earliest = positions + shifts[nodes] - slop * (shifts[nodes] < 0)
                in_range = (
                    self._next(terms[nodes], np.maximum(earliest, 0)) <= earliest + slop
                )
                if in_range.any():
                    stack.append((depth + 1, nodes[in_range], positions[in_range]))

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or at least 2**32 if none."""
        return self.entries[np.searchsorted(self.entries, terms << 32 | positions)] - (
            terms << 32
        )

    def _in_order(self, phrases, rows, starts, slop: int) -> tuple[np.ndarray, ...]:
        """Keep candidates whose words appear in phrase order, and compute their end positions."""
        if slop == 0:
            return rows, starts, starts + phrases.shape[1]
        ends = starts
        for offset in range(phrases.shape[1]):
            next_positions = self._next(phrases[rows, offset], ends)
            in_range = next_positions <= starts + offset + (slop if offset else 0)
            rows = rows[in_range]
            starts = starts[in_range]
            ends = next_positions[in_range] + 1
        return rows, starts, ends
