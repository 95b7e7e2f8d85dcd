"""T-occurrence search over the sets in a single tile.

DivideSkip and MergeSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (2008).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa

from chalkline.llm.batches import list_sizes, sizes_to_offsets, concat_ranges

# Cost of a binary search probe relative to a heap operation, from the paper. Sets the number of long lists.
_PROBE_COST = 0.0085


class InvertedLists:
    """Inverted index mapping each token to a sorted posting list of set ids."""

    def __init__(self, sets: pa.Array):
        self.sizes = list_sizes(sets)
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        _, self._list_of, self._lengths = np.unique(
            sets.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        self._set_starts, self._list_starts = sizes_to_offsets(
            self.sizes
        ), sizes_to_offsets(self._lengths)
        # Pack all postings into one sorted array: list id in the high 32 bits, set id in the low 32 bits.
        self._entries = np.sort(self._list_of << 32 | set_ids)
        self.shared = np.bincount(
            set_ids[self._lengths[self._list_of] > 1], minlength=len(sets)
        )

    def divide_skip(
        self, query_id: int, threshold: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlap counts of eligible sets in at least ``threshold`` of the query's posting lists.

        The long lists alone cannot reach the threshold, so every match must appear in the merge of the short
        lists. Only those candidates are looked up in the long lists.
        """
        list_ids = self._list_of[
            self._set_starts[query_id] : self._set_starts[query_id + 1]
        ]
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        n_long = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        long_lists = np.sort(list_ids[:n_long])
        short_lists = list_ids[n_long:]

        postings = self._entries[
            concat_ranges(self._list_starts[short_lists], self._lengths[short_lists])
        ]
        postings = postings[eligible[postings & 0xFFFFFFFF]]
        offsets = [
            *np.flatnonzero(np.diff(postings >> 32, prepend=-1)).tolist(),
            len(postings),
        ]
        merged = list(
            merge_skip((postings & 0xFFFFFFFF).tolist(), offsets, threshold - n_long)
        )
        candidates, counts = np.array(merged, np.int64).reshape(-1, 2).T

        probe_keys = long_lists[:, None] << 32 | candidates
        found_keys = self._entries.take(
            np.searchsorted(self._entries, probe_keys), mode="clip"
        )
        counts += (found_keys == probe_keys).sum(axis=0)
        return candidates[counts >= threshold], counts[counts >= threshold]


def merge_skip(
    postings: list[int], offsets: list[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values in at least ``threshold`` sorted lists delimited by ``offsets``."""
    heap = [
        (postings[start], start, end) for start, end in pairwise(offsets) if start < end
    ]
    heapify(heap)
    while len(heap) >= threshold:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield value, len(popped)
            target = value + 1
        else:
            # No value below the threshold-th smallest list head can occur in enough lists, so skip to it.
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, position, end in popped:
            if (position := bisect_left(postings, target, position, end)) < end:
                heappush(heap, (postings[position], position, end))
