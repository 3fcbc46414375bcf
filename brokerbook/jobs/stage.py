"""Staging tables from which the commission calculator imports transactions and their broker assignments."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from brokerbook.sources.scratch import materialize
from brokerbook.sources.warehouse import Snapshot, Table, Transaction

# Composite key that identifies a transaction in the calculator.
TXN_KEY = ("order_id", "line_no", "subline", "event_type")


@dataclass(frozen=True)
class StagingTables:
    """A transaction table and its broker assignment table.

    Both have ``batch`` and the ``key`` and ``shared`` columns. Only the assignment table has ``assignment_columns``.
    """

    name: str
    key: tuple[str, ...]
    shared: tuple[str, ...]
    assignment_columns: tuple[str, ...]

    @property
    def transactions(self) -> Table:
        """The table with one row per transaction."""
        return Table(f"{self.name}_transactions", slice_by="batch")

    @property
    def assignments(self) -> Table:
        """The table with one row per transaction and broker."""
        return Table(f"{self.name}_assignments", slice_by="batch")

    def replace(
        self, run: Transaction, df: DataFrame, batches: Collection[str]
    ) -> DataFrame:
        """Overwrite ``batches`` with transactions that have one assignment each, and return the materialized input."""
        df = materialize(df)
        run.replace(self.transactions, df.drop(*self.assignment_columns), batches)
        run.replace(self.assignments, self.assignments_in(df), batches)
        return df

    def assignments_in(self, df: DataFrame) -> DataFrame:
        """Select the columns of the assignment table."""
        return df.select("batch", *self.key, *self.shared, *self.assignment_columns)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return all staged transactions, left-joined to their assignments."""
        assignments = snapshot.read(self.assignments).drop(*self.shared)
        return snapshot.read(self.transactions).join(
            assignments, ["batch", *self.key], "left"
        )


def next_batch_name(run: Transaction, table: Table, prefix: str, run_day: date) -> str:
    """Return the table's next unused batch name, formatted as ``<prefix>_<yyyymmdd>_<sequence>``."""
    dated_prefix = f"{prefix}_{run_day:%Y%m%d}_"
    return f"{dated_prefix}{sum(name.startswith(dated_prefix) for name in run.slices(table)) + 1:03d}"
