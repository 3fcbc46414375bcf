"""Rules for applying movements to the rows of a cover: one credit policy or one bond.

Each movement depends on the result of the previous ones, so a cover's rows are held in an array and its sorted
movements are folded into it with ``aggregate``, inside the JVM. Rows and movements share a struct schema, so a
movement can be inserted directly as a row. Comparisons with null never match.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    concat,
    date_add,
    exists,
    flatten,
    lit,
    size,
    struct,
    transform,
    when,
)

from brokerbook.functions.logic import all_of, let

# Movement types; any other type is treated as an amendment.
RENEWAL = 2
DATE_CHANGE = 3

# Values of a portfolio row's ``active`` column.
VOID = 0
ACTIVE = 1
PENDING_TRANSFER = 2

# Columns that the rules read and write. A row's ``details`` holds the remaining values of the last movement that
# wrote it, if any. Updates preserve its special rates and its ``origin``: the stored terms that it represents,
# or null if it was inserted.
TERM_COLUMNS = (
    "policy_year",
    "position_name",
    "effect_date",
    "expiry_date",
    "start_date",
    "end_date",
    "active",
)
RATE_COLUMNS = ("special_issue_rate", "special_renewal_rate")

Predicate = Callable[[Column], Column]


class CoverRules(ABC):
    """Base class for the rules shared by both lines of business."""

    def fold(self, records: Column) -> Column:
        """Return the cover's rows after applying its movements. Records with a null ``row_id`` are stored terms."""
        rows = F.filter(records, lambda record: record["row_id"].isNull())
        return aggregate(
            F.filter(records, lambda record: record["row_id"].isNotNull()),
            rows,
            self.apply,
        )

    def apply(self, rows: Column, movement: Column) -> Column:
        """Apply one movement and return the resulting rows."""
        return when(
            movement["movement_type"] == RENEWAL, self.renew(rows, movement)
        ).otherwise(self.amend(rows, movement))

    def amend(self, rows: Column, movement: Column) -> Column:
        """Upsert the broker's rows for this term. A date change to an earlier expiry reschedules pending transfers."""

        def matches_date_change(row: Column) -> Column:
            return (movement["movement_type"] == DATE_CHANGE) & _fields_equal(
                row, movement, "position_name", "start_date", *self.year
            )

        def is_target(row: Column) -> Column:
            return _has_same_term(row, movement) | (
                matches_date_change(row) & _fields_equal(row, movement, "expiry_date")
            )

        def reschedule_transfer(row: Column) -> Column:
            transfer_date = date_add(movement["expiry_date"], 1)
            rescheduled = replace_struct_fields(
                row, start_date=transfer_date, effect_date=transfer_date
            )
            return when(row["active"] == PENDING_TRANSFER, rescheduled).otherwise(row)

        has_earlier_expiry = exists(
            rows,
            lambda row: matches_date_change(row)
            & (row["expiry_date"] > movement["expiry_date"]),
        )
        adjusted_rows = when(
            has_earlier_expiry, transform(rows, reschedule_transfer)
        ).otherwise(rows)
        return let(
            adjusted_rows,
            lambda bound_rows: self.write(bound_rows, is_target, movement, movement),
        )

    def write(
        self, rows: Column, is_target: Predicate, update: Column, insert: Column
    ) -> Column:
        """Upsert: update the target rows, or insert a row if none match."""
        rows_with_insert = array_append(rows, self.inserted(rows, insert))
        return when(
            exists(rows, is_target), self.overwritten(rows, is_target, update)
        ).otherwise(rows_with_insert)

    @property
    @abstractmethod
    def year(self) -> tuple[str, ...]:
        """The columns that restrict a date change to one year of the cover."""

    @abstractmethod
    def renew(self, rows: Column, movement: Column) -> Column:
        """Apply a renewal for each eligible broker."""

    @abstractmethod
    def overwritten(
        self, rows: Column, is_target: Predicate, movement: Column
    ) -> Column:
        """Return all rows, with the target rows updated to the movement's values."""

    @abstractmethod
    def inserted(self, rows: Column, movement: Column) -> Column:
        """Build the row to insert for a movement."""


class CreditRules(CoverRules):
    """Rules for a credit policy, where new rows inherit their rates from the policy's existing rows."""

    year = ("policy_year",)

    def fold(self, records: Column) -> Column:
        """Apply the movements and return only the changed or inserted rows."""

        def has_changed(row: Column) -> Column:
            return row["details"].isNotNull() | (
                select_struct_fields(row, *TERM_COLUMNS) != row["origin"]
            )

        return F.filter(super().fold(records), has_changed)

    def renew(self, rows: Column, movement: Column) -> Column:
        """Renew for the latest year's brokers, keeping any stored term that starts later than the movement's."""

        def renew_from_year(latest_year: Column) -> Column:
            source_rows = _get_renewal_source_rows(
                F.filter(rows, lambda row: row["policy_year"] == latest_year)
            )

            def build_renewal(position: Column) -> Column:
                broker_rows = F.filter(
                    source_rows, lambda row: row["position_name"] == position
                )
                latest_term = array_max(
                    transform(
                        broker_rows,
                        lambda row: select_struct_fields(row, "start_date", "end_date"),
                    )
                )
                return let(
                    latest_term,
                    lambda term: keep_later_term(
                        replace_struct_fields(movement, position_name=position), term
                    ),
                )

            def keep_later_term(renewal: Column, term: Column) -> Column:
                with_stored_term = replace_struct_fields(
                    renewal, start_date=term["start_date"], end_date=term["end_date"]
                )
                return when(
                    term["start_date"] > movement["start_date"], with_stored_term
                ).otherwise(renewal)

            def upsert_renewal(acc: Column, renewal: Column) -> Column:
                def is_target(row: Column) -> Column:
                    is_pending_transfer = (row["policy_year"] == latest_year) & (
                        row["active"] == PENDING_TRANSFER
                    )
                    return _fields_equal(row, renewal, "position_name") & (
                        is_pending_transfer | _fields_equal(row, renewal, "policy_year")
                    )

                return self.write(
                    acc,
                    is_target,
                    replace_struct_fields(renewal, active=lit(ACTIVE)),
                    renewal,
                )

            return aggregate(
                transform(_get_position_names(source_rows, movement), build_renewal),
                rows,
                upsert_renewal,
            )

        return let(array_max(rows["policy_year"]), renew_from_year)

    def overwritten(
        self, rows: Column, is_target: Predicate, movement: Column
    ) -> Column:
        def update_row(row: Column) -> Column:
            updated = replace_struct_fields(
                movement, **{name: row[name] for name in ("origin", *RATE_COLUMNS)}
            )
            return when(is_target(row), updated).otherwise(row)

        return transform(rows, update_row)

    def inserted(self, rows: Column, movement: Column) -> Column:
        return inherit_best_rates(
            movement,
            F.filter(rows, lambda row: _fields_equal(row, movement, "position_name")),
        )


class BondRules(CoverRules):
    """Rules for a surety bond, where new rows can inherit their rates from any bond of the policy.

    Other bonds are not available here, so the rules only record when a row was inserted (``born``) and keep its
    version history. Each version has one expiry date and is valid from ``since`` to ``until``. A movement arrives
    with its own sequence key in ``born`` and ``since``.
    """

    year = ()

    def apply(self, rows: Column, movement: Column) -> Column:
        """Apply one movement to the current versions, leaving historical versions unchanged."""
        current_rows, base_apply = (
            F.filter(rows, lambda row: row["until"].isNull()),
            super().apply,
        )
        return concat(
            F.filter(rows, lambda row: row["until"].isNotNull()),
            let(current_rows, lambda bound_rows: base_apply(bound_rows, movement)),
        )

    def renew(self, rows: Column, movement: Column) -> Column:
        def upsert_renewal(acc: Column, position: Column) -> Column:
            renewal = replace_struct_fields(movement, position_name=position)
            return self.write(
                acc, lambda row: _has_same_term(row, renewal), renewal, renewal
            )

        return aggregate(
            _get_position_names(_get_renewal_source_rows(rows), movement),
            rows,
            upsert_renewal,
        )

    def overwritten(
        self, rows: Column, is_target: Predicate, movement: Column
    ) -> Column:
        def build_versions(row: Column) -> Column:
            updated = replace_struct_fields(
                movement,
                **{name: row[name] for name in ("origin", "born", *RATE_COLUMNS)},
            )
            same_version = array(replace_struct_fields(updated, since=row["since"]))
            closed_and_new_versions = array(
                replace_struct_fields(row, until=movement["since"]), updated
            )
            versions = when(
                row["expiry_date"].eqNullSafe(movement["expiry_date"]), same_version
            ).otherwise(closed_and_new_versions)
            return when(is_target(row), versions).otherwise(array(row))

        return flatten(transform(rows, build_versions))

    def inserted(self, rows: Column, movement: Column) -> Column:
        return movement


def replace_struct_fields(row: Column, **values: Column) -> Column:
    """Return the struct with the given fields replaced."""
    return reduce(lambda acc, name: acc.withField(name, values[name]), values, row)


def select_struct_fields(row: Column, *names: str) -> Column:
    """Return a struct containing only the named fields."""
    return struct(*(row[name].alias(name) for name in names))


def inherit_best_rates(new_row: Column, source_rows: Column) -> Column:
    """Copy the rates of the latest-expiring source row, breaking ties by highest rates. Zero rates become null."""
    best_source = array_max(
        transform(
            source_rows,
            lambda source: select_struct_fields(source, "expiry_date", *RATE_COLUMNS),
        )
    )
    return let(
        best_source,
        lambda source: replace_struct_fields(
            new_row,
            **{name: when(source[name] != 0, source[name]) for name in RATE_COLUMNS},
        ),
    )


def _fields_equal(row: Column, movement: Column, *names: str) -> Column:
    return all_of(row[name] == movement[name] for name in names)


def _has_same_term(row: Column, movement: Column) -> Column:
    return _fields_equal(row, movement, "position_name", "start_date", "effect_date")


def _get_renewal_source_rows(rows: Column) -> Column:
    """Return the rows whose brokers are eligible for renewal: pending transfers if any, otherwise active rows."""
    source_status = when(
        array_contains(rows["active"], PENDING_TRANSFER), PENDING_TRANSFER
    ).otherwise(ACTIVE)
    return let(
        source_status,
        lambda status: F.filter(rows, lambda row: row["active"] == status),
    )


def _get_position_names(source_rows: Column, movement: Column) -> Column:
    """Return the distinct brokers of the source rows, falling back to the movement's broker."""
    position_names = array_distinct(
        F.filter(source_rows["position_name"], lambda name: name.isNotNull())
    )
    return let(
        position_names,
        lambda names: when(size(names) > 0, names).otherwise(
            array(movement["position_name"])
        ),
    )
