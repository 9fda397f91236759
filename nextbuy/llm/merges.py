"""Apply BPE merges to independent fragments, merging the lowest-rank pair first and breaking ties left to right."""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

TOMBSTONE_ID = -1

# Each vectorized pass applies one merge per fragment, so longer fragments would need too many passes.
_MAX_MULTIPASS_LENGTH = 64


class MergeTable:
    """Lookup table of BPE merges, given as (left id, right id, merged id) in ascending rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = np.array([merged for _, _, merged in merges], np.int64)
        key_ranks = sorted(
            (left << 32 | right, rank) for (left, right), rank in self._rank_of.items()
        )
        self._keys, self._ranks = np.array(
            [*key_ranks, (2**63 - 1, len(merges))]
        ).T.copy()

    def _merge_in_passes(
        self, ids: np.ndarray, fragment_ids: np.ndarray, active: np.ndarray
    ) -> None:
        """Merge the fragments at the ``active`` indices in place, skipping finished fragments in later passes."""
        no_merge_rank = len(self._results)
        while n_active := len(active):
            starts = np.flatnonzero(np.diff(fragment_ids[active], prepend=-1))
            pair_keys = ids[active] << 32 | np.roll(ids[active], -1)
            key_indices = np.searchsorted(self._keys, pair_keys)
            ranks = np.where(
                self._keys[key_indices] == pair_keys,
                self._ranks[key_indices],
                no_merge_rank,
            )
            ranks[starts - 1] = no_merge_rank
            min_rank, left = np.divmod(
                np.minimum.reduceat(ranks * n_active + np.arange(n_active), starts),
                n_active,
            )
            has_merge = min_rank < no_merge_rank
            ids[active[left[has_merge]]] = self._results[min_rank[has_merge]]
            ids[active[left[has_merge] + 1]] = TOMBSTONE_ID
            active = active[
                np.repeat(has_merge, np.diff(starts, append=n_active))
                & (ids[active] != TOMBSTONE_ID)
            ]

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Merge one fragment in O(n log n), using a min-heap of pairs and a doubly linked list of symbols."""
        rank_of = self._rank_of
        heap = sorted(
            (rank_of[pair], left)
            for left, pair in enumerate(pairwise(ids))
            if pair in rank_of
        )
        # Append a sentinel node that marks both ends of the linked list.
        ids = [*ids, TOMBSTONE_ID]
        prev_index = list(range(-1, len(ids)))
        next_index = [*range(1, len(ids)), -1]
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_index[left]
            if rank_of.get((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = int(self._results[rank]), TOMBSTONE_ID
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left
            for pair_start in (prev_index[left], left):
                if (pair := (ids[pair_start], ids[next_index[pair_start]])) in rank_of:
                    heapq.heappush(heap, (rank_of[pair], pair_start))
        return ids[:-1]

    def apply(self, ids: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Merge each fragment between ``boundaries``. A token fills its first slot; the rest get ``TOMBSTONE_ID``."""
        ids = ids.astype(np.int64)
        sizes = np.diff(boundaries)
        for fragment_id in np.flatnonzero(sizes > _MAX_MULTIPASS_LENGTH):
            span = slice(boundaries[fragment_id], boundaries[fragment_id + 1])
            ids[span] = self._merge_by_heap(ids[span].tolist())
        fragment_ids = np.repeat(np.arange(len(sizes)), sizes)
        self._merge_in_passes(
            ids,
            fragment_ids,
            np.flatnonzero(sizes[fragment_ids] <= _MAX_MULTIPASS_LENGTH),
        )
        return ids
