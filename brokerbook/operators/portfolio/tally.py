"""A multiset that finds its maximum value in logarithmic time."""

from __future__ import annotations

import heapq
from collections.abc import Iterator


class _DescendingKey:
    __slots__ = ("value",)

    def __init__(self, value):
        self.value = value

    def __lt__(self, other: _DescendingKey) -> bool:
        return other.value < self.value


class HeapCounter:
    """A counter backed by a max-heap with lazy deletion. The heap is built on first use."""

    def __init__(self):
        self._counts = {}
        self._heap = None

    def __iter__(self) -> Iterator:
        return iter(self._counts)

    def __len__(self) -> int:
        return len(self._counts)

    def add(self, value) -> None:
        """Increment the value's count."""
        if value not in self._counts and self._heap is not None:
            heapq.heappush(self._heap, _DescendingKey(value))
        self._counts[value] = self._counts.get(value, 0) + 1

    def remove(self, value) -> None:
        """Decrement the value's count."""
        self._counts[value] -= 1
        if not self._counts[value]:
            del self._counts[value]

    def highest(self):
        """Return the maximum value, or None if the counter is empty."""
        if self._heap is None or len(self._heap) > 2 * len(self._counts):
            self._heap = sorted(map(_DescendingKey, self._counts))
        while self._heap and self._heap[0].value not in self._counts:
            heapq.heappop(self._heap)
        return self._heap[0].value if self._heap else None
