"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008), run locally on the sets assigned to one task.

A set that shares T shingles with a query occurs in T of the query's posting lists. The L longest lists are
excluded from the merge. The short lists are merged with a heap, skipping values that cannot occur in T - L of them,
and each remaining candidate is then looked up in the long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

# Cost of a binary search relative to merging, as given in the paper.
_MU = 0.0085
_PROBES_PER_BATCH = 2**20


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values in at least ``threshold`` lists. Lists must be ascending and non-empty."""
    heap = [(values[0], list_id, 0) for list_id, values in enumerate(posting_lists)]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # No value below the head of the threshold-th list can reach the threshold.
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, position in popped:
            position = bisect_left(posting_lists[list_id], target, position)
            if position < len(posting_lists[list_id]):
                heapq.heappush(
                    heap, (posting_lists[list_id][position], list_id, position)
                )


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the ``members`` that contain it. Sets must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray], members: np.ndarray):
        self.members = members
        self._sizes = np.array([len(sets[member]) for member in members])
        shingles = np.concatenate([sets[member] for member in members])
        order = np.argsort(shingles, kind="stable")
        self._shingles, self._lengths = np.unique(shingles[order], return_counts=True)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._postings = np.arange(len(members)).repeat(self._sizes)[order]
        # Encode all posting lists in one sorted array so that a single call can probe many of them.
        self._entries = (
            np.arange(len(self._shingles)).repeat(self._lengths) * len(members)
            + self._postings
        )

    def similar(self, query: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the members with at least ``percent`` Jaccard similarity to the query, and their overlap sizes."""
        min_overlap = math.ceil(percent * len(query) / 100)
        min_candidate_size = max(min_overlap, self._sizes.min())
        threshold = max(
            min_overlap,
            math.ceil(percent * (len(query) + min_candidate_size) / (100 + percent)),
        )
        candidates, overlaps = self._occurring(query, threshold)
        is_similar = (100 + percent) * overlaps >= percent * (
            len(query) + self._sizes[candidates]
        )
        return self.members[candidates[is_similar]], overlaps[is_similar]

    def _occurring(
        self, query: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexed sets sharing at least ``threshold`` shingles with the query, and their overlap sizes."""
        list_ids = np.searchsorted(self._shingles, query).clip(
            max=len(self._shingles) - 1
        )
        list_ids = list_ids[self._shingles[list_ids] == query]
        if len(list_ids) < threshold:
            return np.zeros(0, int), np.zeros(0, int)
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        n_long = min(
            threshold - 1,
            int(threshold / (_MU * math.log2(self._lengths[list_ids[-1]]) + 1)),
        )
        short_ids, long_ids = np.split(list_ids, [len(list_ids) - n_long])

        postings = memoryview(self._postings)
        spans = zip(self._starts[short_ids].tolist(), self._lengths[short_ids].tolist())
        merged = merge_skip(
            [postings[start : start + length] for start, length in spans],
            threshold - n_long,
        )
        candidates, counts = np.array(list(merged), int).reshape(-1, 2).T
        lists_per_batch = _PROBES_PER_BATCH // (len(candidates) + 1) + 1
        for offset in range(0, len(long_ids), lists_per_batch):
            probe_keys = (
                long_ids[offset : offset + lists_per_batch, None] * len(self.members)
                + candidates
            )
            counts += (
                self._entries.take(
                    np.searchsorted(self._entries, probe_keys), mode="clip"
                )
                == probe_keys
            ).sum(axis=0)
        return candidates[counts >= threshold], counts[counts >= threshold]


def find_similar_sets(
    sets: Sequence[np.ndarray], queries: np.ndarray, members: np.ndarray, percent: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(query, member, overlap)`` for every query and each member similar to it."""
    if len(members):
        index = InvertedIndex(sets, members)
        for query in queries.tolist():
            matches, overlaps = index.similar(sets[query], percent)
            yield from (
                (query, member, overlap)
                for member, overlap in zip(matches.tolist(), overlaps.tolist())
            )


def label_connected_components(
    sets: Sequence[np.ndarray], initial_labels: np.ndarray, percent: int
) -> np.ndarray:
    """Label the connected components of the similarity graph. Sets with the same initial label are already connected.

    Visited sets are periodically dropped from the index, which avoids all-pairs search in clusters of near-duplicates.
    """
    _, initial_labels, sizes = np.unique(
        initial_labels, return_inverse=True, return_counts=True
    )
    labels, index = np.full(len(sets), -1), None
    for seed in np.argsort(-sizes[initial_labels], kind="stable").tolist():
        if labels[seed] >= 0:
            continue
        stack = np.flatnonzero(initial_labels == initial_labels[seed]).tolist()
        labels[stack] = seed
        while stack and len(unvisited := np.flatnonzero(labels < 0)):
            if index is None or 4 * len(unvisited) <= 3 * len(index.members):
                index = InvertedIndex(sets, unvisited)
            neighbors, _ = index.similar(sets[stack.pop()], percent)
            if len(neighbors := neighbors[labels[neighbors] < 0]):
                discovered = np.flatnonzero(
                    np.isin(initial_labels, initial_labels[neighbors])
                )
                labels[discovered] = seed
                stack += discovered.tolist()
    return labels
