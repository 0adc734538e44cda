"""A hierarchical index of 64-bit fingerprints for Hamming range search (Tang et al. 2015).

Fingerprints that are adjacent in Gray code order share most of their bits. A parent node stores
their common bits as a mask and a pattern, and its children store only the remaining bits. A search
accumulates the Hamming distance top-down and prunes a subtree once it exceeds the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from evenhand.llm.arrays import lengths_to_offsets, concat_ranges

FAN_OUT = 4
_VISITS_PER_BATCH = 2**16


def gray_rank(fingerprint: Column) -> Column:
    """Return a fingerprint's rank in the reflected Gray code, as a signed 64-bit integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprint = fingerprint.bitwiseXOR(F.shiftrightunsigned(fingerprint, shift))
    return fingerprint


@dataclass
class _Level:
    """The nodes of one tree level. ``ends`` is the exclusive end of each fingerprint range."""

    masks: np.ndarray
    patterns: np.ndarray
    ends: np.ndarray
    child_offsets: np.ndarray | None = None


class GrayIndex:
    """An index with one tree per page, a non-empty run of fingerprints in Gray code order."""

    def __init__(self, fingerprints: np.ndarray, page_sizes: np.ndarray) -> None:
        full_masks = np.full(len(fingerprints), 2**64 - 1, np.uint64)
        self._levels = [
            _Level(full_masks, fingerprints, np.arange(1, len(fingerprints) + 1))
        ]
        while page_sizes.max(initial=1) > 1:
            children = self._levels[-1]
            n_parents = -(-page_sizes // FAN_OUT)
            page_starts = np.repeat(lengths_to_offsets(page_sizes)[:-1], n_parents)
            child_starts = page_starts + FAN_OUT * concat_ranges(0, n_parents)
            offsets = np.append(child_starts, len(children.masks))
            ones = np.bitwise_and.reduceat(
                children.masks & children.patterns, child_starts
            )
            zeros = np.bitwise_and.reduceat(
                children.masks & ~children.patterns, child_starts
            )
            children.masks &= ~np.repeat(ones | zeros, np.diff(offsets))
            self._levels.append(
                _Level(ones | zeros, ones, children.ends[offsets[1:] - 1], offsets)
            )
            page_sizes = n_parents

    def search(
        self,
        queries: np.ndarray,
        pages: np.ndarray,
        starts: np.ndarray,
        max_distance: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, fingerprint) indices within ``max_distance`` bits.

        Query ``i`` searches only page ``pages[i]``, from fingerprint index ``starts[i]`` onward.
        """
        all_query_ids = np.arange(len(queries))
        stack = [
            (
                len(self._levels) - 1,
                all_query_ids,
                pages,
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            height, *visits = stack.pop()
            if len(visits[0]) > _VISITS_PER_BATCH:
                stack.append((height, *(array[_VISITS_PER_BATCH:] for array in visits)))
            query_ids, nodes, distances = (
                array[:_VISITS_PER_BATCH] for array in visits
            )
            level = self._levels[height]
            diff_bits = (queries[query_ids] ^ level.patterns[nodes]) & level.masks[
                nodes
            ]
            distances = distances + np.bitwise_count(diff_bits)
            in_range = (distances <= max_distance) & (
                level.ends[nodes] > starts[query_ids]
            )
            query_ids = query_ids[in_range]
            nodes = nodes[in_range]
            distances = distances[in_range]
            if height == 0:
                yield query_ids, nodes
                continue
            child_starts = level.child_offsets[nodes]
            n_children = level.child_offsets[nodes + 1] - child_starts
            query_ids = np.repeat(query_ids, n_children)
            distances = np.repeat(distances, n_children)
            stack.append(
                (
                    height - 1,
                    query_ids,
                    concat_ranges(child_starts, n_children),
                    distances,
                )
            )
