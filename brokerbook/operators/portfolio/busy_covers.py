"""Python implementation of :mod:`rules` for hot keys: rare covers with so many movements that array scans are quadratic.

A cover's movements stream through one task. Its rows are indexed so each movement only visits rows it can affect.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict, namedtuple
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from operator import attrgetter

from brokerbook.operators.portfolio.donors import (
    NO_RATES,
    RateSourceQueue,
    Rates,
    highest_first,
)
from brokerbook.operators.portfolio.rules import (
    ACTIVE,
    DATE_CHANGE,
    PENDING_TRANSFER,
    RATE_COLUMNS,
    RENEWAL,
    TERM_COLUMNS,
)
from brokerbook.operators.portfolio.tally import HeapCounter

Terms = namedtuple("Terms", [*TERM_COLUMNS, "details"])


@dataclass(eq=False)
class RowGroup:
    """Rows with the same terms. Rows updated together by a movement are permanently merged into one group.

    Each entry in ``rows`` holds an origin, two special rates and, for bonds, two sequence keys. The origin is either
    the stored terms, representing every row that had them, or None for a single inserted row.
    """

    terms: Terms
    rows: list[tuple]
    best_rates: Rates = NO_RATES


class CoverState(ABC):
    """A cover's row groups, indexed so that a movement only visits the groups it can affect."""

    def __init__(self):
        self.holdings = set()
        self.transfers = set()
        self.by_effect = defaultdict(set)
        self.by_expiry = defaultdict(set)
        self.expiries = defaultdict(HeapCounter)
        self.handover = None

    def add(self, group: RowGroup) -> None:
        """Add a row group to the cover and its indexes."""
        terms = group.terms
        year_key = self._term_year(group.terms)
        self.holdings.add(group)
        self.by_effect[_effective_date_key(terms)].add(group)
        if terms.expiry_date is not None:
            self.by_expiry[year_key, terms.expiry_date].add(group)
            self.expiries[year_key].add(terms.expiry_date)
        if terms.active == PENDING_TRANSFER:
            self.transfers.add(group)

    def remove(self, group: RowGroup) -> None:
        """Remove a row group from the cover and its indexes."""
        terms = group.terms
        year_key = self._term_year(group.terms)
        self.holdings.remove(group)
        self.by_effect[_effective_date_key(terms)].remove(group)
        if terms.expiry_date is not None:
            self.by_expiry[year_key, terms.expiry_date].remove(group)
            self.expiries[year_key].remove(terms.expiry_date)
        self.transfers.discard(group)

    def rewrite(self, groups: Collection[RowGroup], terms: Terms) -> None:
        """Merge the row groups into a single group with the given terms."""
        rows = max((group.rows for group in groups), key=len)
        for group in groups:
            self.remove(group)
            if group.rows is not rows:
                rows += group.rows
        self.add(
            RowGroup(
                terms,
                rows,
                min((group.best_rates for group in groups), key=highest_first),
            )
        )

    def apply(self, movement_type: int | None, new_terms: Terms) -> None:
        """Apply one movement."""
        if movement_type == RENEWAL:
            self.renew(new_terms)
        else:
            self.amend(new_terms, date_change=movement_type == DATE_CHANGE)

    def amend(self, new_terms: Terms, date_change: bool = False) -> None:
        """Upsert the broker's rows for this term. A date change to an earlier expiry reschedules pending transfers."""
        effect_key = _effective_date_key(new_terms)
        year_key = self._term_year(new_terms)
        date_change_applies = date_change and None not in year_key
        if (
            date_change_applies
            and (self.expiries[year_key].highest() or date.min) > new_terms.expiry_date
        ):
            self._hand_over_on(new_terms.expiry_date + timedelta(days=1))
        matches = set() if None in effect_key else set(self.by_effect[effect_key])
        if date_change_applies:
            matches |= self.by_expiry[year_key, new_terms.expiry_date]
        if matches:
            self.rewrite(matches, new_terms)
        else:
            self.insert(new_terms)

    def _hand_over_on(self, transfer_date: date) -> None:
        # Movements never create pending transfers, so all of them still start on the last transfer date applied.
        if transfer_date != self.handover:
            self.handover = transfer_date
            for group in list(self.transfers):
                self.rewrite(
                    [group],
                    group.terms._replace(
                        start_date=transfer_date, effect_date=transfer_date
                    ),
                )

    def _term_year(self, terms: Terms) -> tuple:
        return terms.position_name, terms.start_date, self.year_of(terms)

    @abstractmethod
    def year_of(self, terms: Terms) -> int | None:
        """Return the year used to match a date change to stored terms."""

    @abstractmethod
    def insert(self, new_terms: Terms) -> None:
        """Insert one new row."""

    @abstractmethod
    def renew(self, new_terms: Terms) -> None:
        """Apply a renewal for each eligible broker."""


class CreditPolicyState(CoverState):
    """State of a credit policy, with additional indexes for renewals and rate inheritance."""

    def __init__(self):
        super().__init__()
        self.years = HeapCounter()
        self.by_year = defaultdict(set)
        self.broker_terms = defaultdict(lambda: defaultdict(HeapCounter))
        self.donors = defaultdict(lambda: RateSourceQueue(self.holdings.__contains__))

    def add(self, group: RowGroup) -> None:
        super().add(group)
        terms = group.terms
        if terms.policy_year is not None:
            self.years.add(terms.policy_year)
        self.by_year[terms.policy_year, terms.position_name].add(group)
        self.broker_terms[terms.policy_year, terms.active][terms.position_name].add(
            _term_sort_key(terms)
        )
        if terms.position_name is not None:
            self.donors[terms.position_name].offer(
                terms.expiry_date, group.best_rates, group
            )

    def remove(self, group: RowGroup) -> None:
        super().remove(group)
        terms = group.terms
        if terms.policy_year is not None:
            self.years.remove(terms.policy_year)
        self.by_year[terms.policy_year, terms.position_name].remove(group)
        brokers = self.broker_terms[terms.policy_year, terms.active]
        brokers[terms.position_name].remove(_term_sort_key(terms))
        if not brokers[terms.position_name]:
            del brokers[terms.position_name]

    def year_of(self, terms: Terms) -> int | None:
        return terms.policy_year

    def insert(self, new_terms: Terms) -> None:
        rates = self.donors[new_terms.position_name].best()
        self.add(RowGroup(new_terms, [(None, *rates)], rates))

    def renew(self, new_terms: Terms) -> None:
        """Renew for the latest year's pending-transfer brokers, else its active brokers, else the movement's broker."""
        latest_year = self.years.highest()
        sources = (
            {}
            if latest_year is None
            else self.broker_terms[latest_year, PENDING_TRANSFER]
            or self.broker_terms[latest_year, ACTIVE]
        )
        latest_terms = {
            position: term_keys.highest()
            for position, term_keys in sources.items()
            if position is not None
        }
        for position, (_, start, _, end) in (
            latest_terms or {new_terms.position_name: _term_sort_key(new_terms)}
        ).items():
            renewed = new_terms._replace(position_name=position)
            if start and new_terms.start_date and start > new_terms.start_date:
                renewed = renewed._replace(start_date=start, end_date=end)
            matches = self._held(latest_year, position) & self.transfers | self._held(
                new_terms.policy_year, position
            )
            if matches:
                self.rewrite(matches, renewed._replace(active=ACTIVE))
            else:
                self.insert(renewed)

    def _held(self, year: int | None, position: str | None) -> set[RowGroup]:
        return set() if None in (year, position) else self.by_year[year, position]


class BondState(CoverState):
    """State of a surety bond. Its rows carry the sequence keys ``born`` and ``since``.

    An inserted row can inherit its rates from any bond of the policy, but other bonds are not available here. This
    class therefore only records when each row was inserted and the validity interval of each of its expiry dates.
    """

    def __init__(self):
        super().__init__()
        self.now = None
        self.ended = []
        self.brokers = defaultdict(HeapCounter)

    def add(self, group: RowGroup) -> None:
        super().add(group)
        self.brokers[group.terms.active].add(group.terms.position_name)

    def remove(self, group: RowGroup) -> None:
        super().remove(group)
        self.brokers[group.terms.active].remove(group.terms.position_name)

    def rewrite(self, groups: Collection[RowGroup], terms: Terms) -> None:
        for group in groups:
            if group.terms.expiry_date != terms.expiry_date:
                self.ended += [(*group.terms, *row, self.now) for row in group.rows]
                group.rows = [(*row[:-1], self.now) for row in group.rows]
        super().rewrite(groups, terms)

    def year_of(self, terms: Terms) -> int:
        return 0

    def insert(self, new_terms: Terms) -> None:
        self.add(RowGroup(new_terms, [(None, *NO_RATES, self.now, self.now)]))

    def renew(self, new_terms: Terms) -> None:
        """Renew for the pending-transfer brokers, else the active brokers, else the movement's broker."""
        sources = self.brokers[PENDING_TRANSFER] or self.brokers[ACTIVE]
        for position in set(sources) - {None} or [new_terms.position_name]:
            self.amend(new_terms._replace(position_name=position))


def fold_credit_policy(records: Iterator[tuple]) -> Iterator[tuple]:
    """Consume a policy's stored terms followed by its movements, and yield the changed terms and inserted rows."""
    policy = CreditPolicyState()
    for record in records:
        if record.row_id is None:
            policy.add(
                RowGroup(
                    _terms(record),
                    [(_get_term_values(record), *_get_rates(record))],
                    _get_rates(record),
                )
            )
        else:
            policy.apply(record.movement_type, _terms(record))
    for group in policy.holdings:
        for origin, *rates in group.rows:
            if origin is None or group.terms != (*origin, None):
                yield *group.terms, origin, *rates


def fold_bond(records: Iterator[tuple]) -> Iterator[tuple]:
    """Consume a bond's stored terms followed by its movements, and yield all historical and current row versions."""
    bond = BondState()
    for record in records:
        if record.row_id is None:
            bond.add(
                RowGroup(
                    _terms(record),
                    [(_get_term_values(record), *_get_rates(record), None, None)],
                )
            )
        else:
            bond.now = record.batch, record.row_id
            bond.apply(record.movement_type, _terms(record))
            yield from bond.ended
            bond.ended.clear()
    yield from (
        (*group.terms, *row, None) for group in bond.holdings for row in group.rows
    )


_get_term_values = attrgetter(*TERM_COLUMNS)
_get_rates = attrgetter(*RATE_COLUMNS)


def _terms(record: tuple) -> Terms:
    return Terms(*_get_term_values(record), record.details)


def _effective_date_key(terms: Terms) -> tuple:
    return terms.position_name, terms.start_date, terms.effect_date


def _term_sort_key(terms: Terms) -> tuple:
    """Return a sort key of the broker's start and end dates, each preceded by a flag so that nulls sort first."""
    return (
        terms.start_date is not None,
        terms.start_date,
        terms.end_date is not None,
        terms.end_date,
    )
