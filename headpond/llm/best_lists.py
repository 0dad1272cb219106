"""Streaming top-k selection for many groups within a single task."""

from __future__ import annotations

import numpy as np


class TopKLists:
    """Track the top ``size`` scores per group that meet its threshold in ``floors``. Ties go to the smaller id.

    Once a group's list is full, its threshold is raised to the lowest score in the list.
    """

    def __init__(self, floors: np.ndarray, size: int):
        self.floors = np.array(floors, np.int64)
        self.size = size
        self._last_ids = np.full(len(floors), np.iinfo(np.int64).max)
        self._entries = [np.empty((3, 0), np.int64)]
        self._waiting = 0

    def offer(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Buffer candidates, merging once there are as many as ranked entries to bound time and memory."""
        thresholds = self.floors[groups]
        is_eligible = (scores > thresholds) | (scores == thresholds) & (
            ids <= self._last_ids[groups]
        )
        self._entries.append(
            np.stack([groups[is_eligible], scores[is_eligible], ids[is_eligible]])
        )
        self._waiting += is_eligible.sum()
        if self._waiting >= self._entries[0].shape[1]:
            self.settle()

    def settle(self) -> np.ndarray:
        """Merge buffered candidates, update the thresholds, and return the groups, scores and ids in ranked order."""
        if self._waiting:
            entries = np.concatenate(self._entries, axis=1)
            entries = entries[:, np.lexsort((entries[2], -entries[1], entries[0]))]
            ranks = np.arange(entries.shape[1]) - np.searchsorted(
                entries[0], entries[0]
            )
            full_groups, scores, ids = entries[:, ranks == self.size - 1]
            self.floors[full_groups], self._last_ids[full_groups] = scores, ids
            self._entries, self._waiting = [entries[:, ranks < self.size]], 0
        return self._entries[0]
