"""Select the source row from which a new row inherits special rates as movements are applied in order."""

from __future__ import annotations

import heapq
from collections.abc import Callable
from datetime import date
from decimal import Decimal

Rates = tuple[Decimal | None, Decimal | None]
NO_RATES: Rates = (None, None)

_NULL_SORT_KEY = Decimal("Infinity")


class RateSourceQueue:
    """Priority queue of one broker's rows on a policy, ordered by expiry, issue rate and renewal rate, descending.

    A changed row is pushed again and stale entries are deleted lazily. ``is_current`` takes an entry's token and
    returns whether the entry is still valid.
    """

    def __init__(self, is_current: Callable[[object], bool]):
        self._still_holds = is_current
        self._heap = []
        self._offers = 0
        self._tidy_at = 64

    def offer(self, expiry: date | None, rates: Rates, token: object) -> None:
        """Add a row as a candidate rate source."""
        self._offers += 1
        priority = highest_first((expiry and expiry.toordinal(), *rates))
        heapq.heappush(self._heap, (priority, self._offers, rates, token))
        if len(self._heap) > self._tidy_at:
            self._heap = sorted(
                entry for entry in self._heap if self._still_holds(entry[-1])
            )
            self._tidy_at = max(self._tidy_at, 2 * len(self._heap))

    def best(self) -> Rates:
        """Return the rates that a new row would currently inherit. A zero rate means no special rate."""
        while self._heap:
            *_, (issue_rate, renewal_rate), token = self._heap[0]
            if self._still_holds(token):
                return issue_rate or None, renewal_rate or None
            heapq.heappop(self._heap)
        return NO_RATES


def highest_first(values: tuple) -> list:
    """Return a sort key for descending order with nulls last."""
    return [_NULL_SORT_KEY if value is None else -value for value in values]
