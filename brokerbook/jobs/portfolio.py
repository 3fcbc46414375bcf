"""Load credit and surety movement files into the stored portfolio."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from brokerbook.codes import CREDIT, PENDING, SENT, SURETY
from brokerbook.jobs.buckets import overwrite_buckets, update_buckets
from brokerbook.jobs.line_counts import DUPLICATE
from brokerbook.jobs.loader import (
    Delivery,
    LoadContext,
    Loader,
    LoadOrder,
    parallel_step,
)
from brokerbook.jobs.upkeep import Retention, back_up, read_backup
from brokerbook.operators.deliveries import (
    CREDIT_MOVEMENTS,
    SURETY_MOVEMENTS,
    Feed,
    get_feed,
)
from brokerbook.operators.keyed import without
from brokerbook.operators.portfolio.broker_changes import find_broker_changes
from brokerbook.operators.portfolio.changes import portfolio_changes
from brokerbook.operators.portfolio.cover_gaps import find_cover_gaps
from brokerbook.operators.portfolio.merge import merge_credit, merge_surety
from brokerbook.operators.portfolio.movements import credit_movements, surety_movements
from brokerbook.operators.portfolio.transfers import find_unregistered_transfers
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import (
    Snapshot,
    Table,
    Transaction,
    Warehouse,
    bucketed,
)

TRANSFER_REGISTRATIONS = Table("transfer_registrations", slice_by="batch")
BACKUP_RETENTION = Retention(3, "months")


@dataclass(frozen=True)
class BusinessLine:
    """A line of business, with its movement parsing and merge functions and their output tables."""

    code: str
    feed: Feed
    type_movements: Callable[[DataFrame, DataFrame], DataFrame]
    merge: Callable[[DataFrame, DataFrame], DataFrame]

    @property
    def history(self) -> Table:
        """The table of parsed movements for this business line."""
        return Table(f"{self.feed.name}_movement_history", slice_by="batch")

    @property
    def portfolio(self) -> Table:
        """The portfolio table for this business line. The ``portfolio`` input is used until its first load."""
        return bucketed(
            f"{self.feed.name}_portfolio", ("policy_no",), rows_per_bucket=250_000
        )

    def store_history(self, load: LoadContext) -> None:
        """Overwrite the parsed movements of the loaded files, leaving them pending."""
        self._replace_history(
            load, self.type_movements(load.lines, load.inputs.classifiers)
        )

    def apply_files(self, load: LoadContext) -> None:
        """Store the files' movements and merge them into the portfolio, marking the applied ones as sent."""
        movements = self.type_movements(load.lines, load.inputs.classifiers)
        self._replace_history(load, movements.replace(PENDING, SENT, ["state"]))
        stored_movements = load.run.read(self.history, load.batches)
        self.apply_movements(
            load.run, load.inputs, stored_movements.replace(SENT, PENDING, ["state"])
        )

    def apply_movements(
        self, run: Transaction, inputs: Tables, movements: DataFrame
    ) -> None:
        """Merge parsed movements into the stored portfolio. ``movements`` is evaluated several times."""
        if run.has(self.portfolio):
            update_buckets(
                run,
                self.portfolio,
                movements,
                lambda existing: self.merge(existing, movements),
            )
        else:
            opening_portfolio = inputs.portfolio.where(
                col("business_line") == self.code
            )
            row_count_future = run.in_background(
                lambda: opening_portfolio.count() + movements.count()
            )
            overwrite_buckets(
                run,
                self.portfolio,
                self.merge(opening_portfolio, movements),
                row_count_future.result(),
            )

    def _replace_history(self, load: LoadContext, movements: DataFrame) -> None:
        load.run.replace(
            self.history, load.counts.watch(movements, written="true"), load.batches
        )
        load.counts.remaining_lines_are(DUPLICATE)


CREDIT_LINE = BusinessLine(CREDIT, CREDIT_MOVEMENTS, credit_movements, merge_credit)
SURETY_LINE = BusinessLine(SURETY, SURETY_MOVEMENTS, surety_movements, merge_surety)


def register_transfers(load: LoadContext) -> None:
    """Stage the files' transferred policies as one batch, skipping any already registered or staged."""
    run = load.run
    unregistered = find_unregistered_transfers(load.lines, load.inputs.classifiers)
    new_transfers = without(
        unregistered, run.read_or(TRANSFER_REGISTRATIONS), ["policy_no"]
    )
    batch = f"TRANSFERS_{len(run.slices(TRANSFER_REGISTRATIONS)) + 1:06d}"
    run.append(
        TRANSFER_REGISTRATIONS, new_transfers.withColumn("batch", lit(batch)), [batch]
    )


CREDIT_LOADER = Loader(
    "credit_load",
    CREDIT_MOVEMENTS,
    (parallel_step(CREDIT_LINE.apply_files, register_transfers),),
    order=LoadOrder.BY_NAME,
)
SURETY_LOADER = Loader(
    "surety_load", SURETY_MOVEMENTS, (SURETY_LINE.apply_files,), order=LoadOrder.BY_NAME
)
CREDIT_INGEST = Loader(
    "credit_ingest",
    CREDIT_MOVEMENTS,
    (CREDIT_LINE.store_history,),
    part_of=CREDIT_LOADER,
)
SURETY_INGEST = Loader(
    "surety_ingest",
    SURETY_MOVEMENTS,
    (SURETY_LINE.store_history,),
    part_of=SURETY_LOADER,
)


def load_policy_files(
    warehouse: Warehouse,
    inputs: Tables,
    run_day: date,
    file_name: str | None = None,
    loaders: tuple[Loader, ...] = (CREDIT_LOADER, SURETY_LOADER),
) -> list[Delivery]:
    """Back up the portfolio, then apply the named movement file or all pending files.

    The file name determines the line of business. Movements are incremental, so each file is applied once, in name
    order. The ledger records redelivered and out-of-order files as refused.
    """
    back_up_portfolio(warehouse, inputs, run_day)
    if file_name:
        loaders = tuple(
            loader
            for loader in loaders
            if loader.feed == get_feed("policy_feed", file_name)
        )
    return [
        delivery
        for loader in loaders
        for delivery in loader.load(warehouse, inputs, file_name)
    ]


def back_up_portfolio(warehouse: Warehouse, inputs: Tables, run_day: date) -> None:
    """Back up the current portfolio unless a backup already exists for ``run_day``."""
    back_up(
        warehouse,
        with_current_portfolio(warehouse.snapshot(), inputs),
        "portfolio",
        run_day,
        BACKUP_RETENTION,
    )


def audit_brokers(warehouse: Warehouse, inputs: Tables) -> DataFrame:
    """Find booked transactions whose brokers or shares do not match the current portfolio."""
    current_portfolio = with_current_portfolio(warehouse.snapshot(), inputs).portfolio
    return find_broker_changes(
        inputs.premium_txns, inputs.commission_credits, current_portfolio
    )


def audit_cover(warehouse: Warehouse, inputs: Tables) -> DataFrame:
    """Find insured days on which the current portfolio has no broker or the shares do not sum to 100%."""
    return find_cover_gaps(
        with_current_portfolio(warehouse.snapshot(), inputs).portfolio
    )


def compare_with_backup(
    warehouse: Warehouse, inputs: Tables, run_day: date
) -> DataFrame:
    """Return the portfolio rows changed since the latest backup taken on or before ``run_day``.

    A load takes the daily backup first, so passing its date returns all changes made by that day's and later files.
    """
    snapshot = warehouse.snapshot()
    backup = read_backup(snapshot, "portfolio", run_day)
    return portfolio_changes(backup, with_current_portfolio(snapshot, inputs).portfolio)


def with_maintained_portfolio(inputs: Tables) -> Tables:
    """Return the inputs with the portfolio filtered to the rows that policy files maintain.

    ``host_bond_no`` only applies to surety bonds and is set to null on other rows.
    """
    business_line = col("business_line")
    portfolio = inputs.portfolio.withColumn(
        "host_bond_no", when(business_line == SURETY, col("host_bond_no"))
    )
    return inputs.replacing(
        portfolio=portfolio.where(business_line.isin(CREDIT, SURETY))
    )


def with_current_portfolio(snapshot: Snapshot, inputs: Tables) -> Tables:
    """Return the inputs with each business line's opening portfolio replaced by its stored one, if any."""
    loaded_lines = [
        line for line in (CREDIT_LINE, SURETY_LINE) if snapshot.has(line.portfolio)
    ]
    opening_portfolio = inputs.portfolio.where(
        ~col("business_line").isin([line.code for line in loaded_lines])
    )
    return inputs.replacing(
        portfolio=union_by_name(
            [
                opening_portfolio,
                *(snapshot.read(line.portfolio) for line in loaded_lines),
            ]
        )
    )
