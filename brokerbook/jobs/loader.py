"""Shared file loading logic: find pending deliveries and record each run in the run ledger."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from enum import Enum
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from brokerbook.jobs.line_counts import OUTCOMES, LineCounts
from brokerbook.operators.deliveries import (
    DELIVERY_KEY,
    SOURCE_TABLES,
    Feed,
    count_records,
    feed_name,
    filter_feed_lines,
    assign_revisions,
    prepare_lines,
    with_delivery_time,
)
from brokerbook.operators.keyed import lookup
from brokerbook.operators.rows import union_by_name
from brokerbook.session import side_by_side
from brokerbook.sources.literals import create_literal_df
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Snapshot, Table, Transaction, Warehouse

log = logging.getLogger(__name__)

RUN_LEDGER = Table("run_ledger", slice_by="loader")

SUCCESS = "SUCCESS"
FAILED = "FAILED"
REFUSED = "REFUSED"
MAX_ERROR_LENGTH = 1_000
SUPERSEDED_MESSAGE = "a newer delivery of this file came before this one was loaded"

# Loader name for runs that register a delivery without loading it.
REGISTRATION_LOADER_NAME = "register"

DELIVERY_SCHEMA = "batch string, loaded_at timestamp_ntz"
RUN_COUNT_COLUMNS = ("line_count", "record_count", *OUTCOMES)


class Delivery(NamedTuple):
    """A single arrival of a file. ``loaded_at`` is None for tables that keep only one delivery per file."""

    batch: str
    loaded_at: datetime | None

    def __str__(self) -> str:
        return f"{self.batch} ({self.loaded_at})" if self.loaded_at else self.batch

    def arrival(self) -> tuple[datetime, str]:
        """Return the sort key: arrival time, then file name."""
        return self.loaded_at or datetime.min, self.batch


class LoadOrder(Enum):
    """The order in which a loader must apply deliveries. Each value is the refusal message for a late delivery."""

    WITHIN_FILE = "a newer delivery of this file has been loaded"
    BY_ARRIVAL = "a delivery that arrived later has been merged; deliver this file again to merge it now"
    BY_NAME = "this file, or one whose name sorts after it, has been applied; deliver it under a later name"

    def place(self, delivery: Delivery) -> tuple[str, object]:
        """Return the delivery's queue and its sort key within that queue."""
        queue = delivery.batch if self is LoadOrder.WITHIN_FILE else ""
        return queue, (
            delivery.batch if self is LoadOrder.BY_NAME else delivery.arrival()
        )


class OutOfOrderError(RuntimeError):
    """Raised when a requested file depends on an earlier file that is still pending. Nothing is loaded."""


@dataclass(frozen=True)
class LoadContext:
    """The inputs to a load step: the open transaction, the input tables, and the files' lines and names.

    Steps pass the rows they write through ``counts.watch`` so that the totals are recorded in the run ledger.
    """

    run: Transaction
    inputs: Tables
    lines: DataFrame
    batches: list[str]
    counts: LineCounts = field(default_factory=LineCounts)


LoadStep = Callable[[LoadContext], None]

# Selects the deliveries to load in a pass, given the pending and the completed deliveries.
DeliverySelector = Callable[[list[Delivery], list[Delivery]], list[Delivery]]


def parallel_step(*steps: LoadStep) -> LoadStep:
    """Combine steps into one that runs them concurrently. They must not use each other's tables."""
    return lambda context: side_by_side(
        context.run.spark, *(partial(step, context) for step in steps)
    )


@dataclass(frozen=True)
class Loader:
    """The steps that load one feed. The run ledger tracks each loader's progress under its ``name``.

    A ``reloadable`` loader overwrites a file's rows, so requesting a completed file reloads it. Other loaders
    add to the existing data and therefore process each delivery only once. A loader that is ``part_of`` a parent
    loader also treats the parent's completed deliveries as completed.
    """

    name: str
    feed: Feed
    steps: Sequence[LoadStep]
    reloadable: bool = False
    part_of: Loader | None = None
    order: LoadOrder = LoadOrder.WITHIN_FILE

    def load(
        self,
        warehouse: Warehouse,
        inputs: Tables,
        file_name: str | None = None,
        *,
        at_most: int | None = None,
    ) -> list[Delivery]:
        """Load the given file, or all pending files, in one pass and one commit, and return their deliveries.

        ``at_most`` limits the number of deliveries. A delivery that is late according to the loader's ``order`` is
        recorded as refused. If the pass fails, its deliveries are retried individually, so only bad ones are recorded
        as failed and any that depend on them stay pending. The first error from those retries is then raised.
        """
        if at_most is not None and at_most < 1:
            raise ValueError("a pass must take at least one delivery")
        lines_df = with_delivery_time(
            filter_feed_lines(self.feed, inputs.read(self.feed.source_table))
        )
        available = list_deliveries(lines_df)
        selector = (
            partial(self._named, available, file_name)
            if file_name
            else lambda pending, completed: pending
        )
        loaded = self._load_pass(
            warehouse,
            inputs,
            lines_df,
            available,
            lambda *state: selector(*state)[:at_most],
        )
        log.info(
            "%s loaded %d of the %d deliveries present",
            self.name,
            len(loaded),
            len(available),
        )
        return loaded

    def load_in_lots(
        self, warehouse: Warehouse, inputs: Tables, files_per_commit: int | None
    ) -> None:
        """Load all pending files in chunks of ``files_per_commit`` to limit the work lost if interrupted."""
        while (
            len(self.load(warehouse, inputs, at_most=files_per_commit))
            == files_per_commit
        ):
            pass

    def _load_pass(
        self,
        warehouse: Warehouse,
        inputs: Tables,
        lines_df: DataFrame,
        available: list[Delivery],
        selector: DeliverySelector,
    ) -> list[Delivery]:
        started_at, selected = _utc_now(), []
        try:
            with warehouse.transaction() as tx:
                pending, completed = self._admit(warehouse, tx.start, available)
                selected = selector(pending, completed)
                # On the first run, create the feed's empty tables even if there are no files.
                if selected or self.name not in tx.start.slices(RUN_LEDGER):
                    selected_df = prepare_lines(
                        self.feed,
                        (
                            lines_df
                            if set(selected) == set(available)
                            else filter_by_deliveries(lines_df, selected)
                        ),
                    )
                    context = LoadContext(
                        tx,
                        inputs,
                        selected_df,
                        sorted({batch for batch, _ in selected}),
                        LineCounts(selected),
                    )
                    run_counts = self._run_steps(context, selected)
                    self._record(tx, warehouse.snapshot(), run_counts, started_at)
        except Exception as error:
            if len(selected) > 1:
                return self._load_singly(
                    partial(self._load_pass, warehouse, inputs, lines_df, available),
                    selected,
                )
            if selected:
                self._record_alone(
                    warehouse,
                    selected,
                    started_at,
                    FAILED,
                    f"{type(error).__name__}: {error}",
                )
            raise
        return selected

    def _load_singly(
        self,
        load_pass: Callable[[DeliverySelector], object],
        deliveries: list[Delivery],
    ) -> list[Delivery]:
        errors = []
        for delivery in deliveries:
            try:
                load_pass(
                    lambda pending, completed, target=delivery: (
                        [target] if target in pending else []
                    )
                )
            except Exception as error:
                errors.append(error)
                if self.order is not LoadOrder.WITHIN_FILE:
                    break
        if errors:
            raise errors[0]
        return deliveries

    def _admit(
        self, warehouse: Warehouse, snapshot: Snapshot, available: list[Delivery]
    ) -> tuple[list[Delivery], list[Delivery]]:
        """Return the pending deliveries (in load order) and the completed ones. Record the rest as refused."""
        completed, processed = [], set()
        if loader_names := {self.name, (self.part_of or self).name}.intersection(
            snapshot.slices(RUN_LEDGER)
        ):
            runs = (
                snapshot.read(RUN_LEDGER, loader_names)
                .select("status", *DELIVERY_KEY)
                .distinct()
                .collect()
            )
            completed = [
                Delivery(*delivery) for status, *delivery in runs if status == SUCCESS
            ]
            processed = {
                Delivery(*delivery) for status, *delivery in runs if status != FAILED
            }
        high_watermarks = dict(sorted(map(self.order.place, completed)))
        latest_by_batch = {delivery.batch: delivery for delivery in available}

        by_refusal_reason = defaultdict(list)
        for delivery in (
            delivery for delivery in available if delivery not in processed
        ):
            queue, sort_key = self.order.place(delivery)
            if queue in high_watermarks and sort_key <= high_watermarks[queue]:
                by_refusal_reason[self.order.value].append(delivery)
            else:
                is_superseded = (
                    self.feed.latest_only
                    and delivery != latest_by_batch[delivery.batch]
                )
                by_refusal_reason[SUPERSEDED_MESSAGE if is_superseded else None].append(
                    delivery
                )
        pending = by_refusal_reason.pop(None, [])
        for reason, refused in by_refusal_reason.items():
            log.warning(
                "%s refused %s: %s", self.name, ", ".join(map(str, refused)), reason
            )
            self._record_alone(warehouse, refused, _utc_now(), REFUSED, reason)
        return (
            sorted(pending, key=lambda delivery: self.order.place(delivery)[1]),
            completed,
        )

    def _named(
        self,
        available: list[Delivery],
        file_name: str,
        pending: list[Delivery],
        completed: list[Delivery],
    ) -> list[Delivery]:
        def filter_by_file(deliveries: list[Delivery]) -> list[Delivery]:
            return sorted(
                (delivery for delivery in deliveries if delivery.batch == file_name),
                key=Delivery.arrival,
            )

        if self.reloadable and filter_by_file(completed):
            return (
                filter_by_file(pending)
                or filter_by_file(available)[-1:]
                or filter_by_file(completed)[-1:]
            )
        if not filter_by_file(available):
            raise LookupError(f"no {self.feed.name} file is named {file_name!r}")
        if self.order is LoadOrder.WITHIN_FILE:
            return filter_by_file(pending)
        if filter_by_file(pending) and pending[0].batch != file_name:
            raise OutOfOrderError(f"{pending[0]} must be loaded before {file_name}")
        return list(takewhile(lambda delivery: delivery.batch == file_name, pending))

    def _run_steps(
        self, context: LoadContext, deliveries: list[Delivery]
    ) -> list[tuple]:
        """Run the steps and return each delivery with its ``RUN_COUNT_COLUMNS`` values."""
        counts_future = context.run.in_background(count_records(context.lines).collect)
        for step in self.steps:
            step(context)
        context.run.wait()
        sizes_by_delivery = {
            (batch, loaded_at): sizes
            for batch, loaded_at, *sizes in counts_future.result()
        }
        sizes = [sizes_by_delivery.get(delivery, (0, 0)) for delivery in deliveries]
        outcome_counts = context.counts.totals([line_count for line_count, _ in sizes])
        return [
            (*delivery, *size, *counts)
            for delivery, size, counts in zip(deliveries, sizes, outcome_counts)
        ]

    def _record_alone(
        self, warehouse: Warehouse, deliveries: list[Delivery], *details: datetime | str
    ) -> None:
        with warehouse.transaction() as tx:
            self._record(
                tx,
                tx.start,
                [
                    (*delivery, *[None] * len(RUN_COUNT_COLUMNS))
                    for delivery in deliveries
                ],
                *details,
            )

    def _record(
        self,
        tx: Transaction,
        snapshot: Snapshot,
        run_counts: list[tuple],
        *details: datetime | str,
    ) -> None:
        runs_df = create_literal_df(
            tx.spark,
            run_counts,
            ", ".join([DELIVERY_SCHEMA, *map("{} bigint".format, RUN_COUNT_COLUMNS)]),
        )
        tx.append(
            RUN_LEDGER,
            _build_ledger_rows(
                snapshot, self.name, self.feed.source_table, runs_df, *details
            ),
            [self.name],
        )


def run_steps(
    warehouse: Warehouse, inputs: Tables, feed: Feed, *steps: LoadStep
) -> None:
    """Rebuild the steps' outputs from all of the feed's files, without reading or updating the run ledger."""
    lines_df = filter_feed_lines(feed, inputs.read(feed.source_table))
    batches = sorted({batch for batch, _ in list_deliveries(lines_df)})
    with warehouse.transaction() as tx:
        context = LoadContext(tx, inputs, prepare_lines(feed, lines_df), batches)
        for step in steps:
            step(context)


def register_deliveries(warehouse: Warehouse, inputs: Tables) -> None:
    """Record a run for every delivered file, with its feed and record count, without loading it."""
    started_at = _utc_now()
    with warehouse.transaction() as tx:
        count_futures = {
            name: tx.in_background(
                lambda lines_df=inputs.read(name): materialize(count_records(lines_df))
            )
            for name in SOURCE_TABLES
        }
        null_outcomes = dict.fromkeys(OUTCOMES, lit(None).cast("bigint"))
        counts_by_table = {
            name: future.result().withColumns(null_outcomes)
            for name, future in count_futures.items()
        }
        run_dfs = [
            _build_ledger_rows(
                tx.start, REGISTRATION_LOADER_NAME, name, counts_df, started_at
            )
            for name, counts_df in counts_by_table.items()
        ]
        tx.append(RUN_LEDGER, union_by_name(run_dfs), [REGISTRATION_LOADER_NAME])


def list_deliveries(lines_df: DataFrame) -> list[Delivery]:
    """Return the distinct deliveries in arrival order. Only one row per delivered file is collected to the driver."""
    delivery_rows = (
        with_delivery_time(lines_df).select(*DELIVERY_KEY).distinct().collect()
    )
    return sorted(map(Delivery._make, delivery_rows), key=Delivery.arrival)


def filter_by_deliveries(
    lines_df: DataFrame, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Return the lines of the given deliveries. The file name predicate is pushed down to the scan."""
    filtered_df = lines_df.where(
        col("batch").isin(sorted({batch for batch, _ in deliveries}))
    )
    if all(loaded_at is None for _, loaded_at in deliveries):
        return filtered_df
    return lookup(
        filtered_df,
        create_literal_df(lines_df.sparkSession, deliveries, DELIVERY_SCHEMA),
        DELIVERY_KEY,
        "left_semi",
    )


def _build_ledger_rows(
    snapshot: Snapshot,
    loader_name: str,
    source_table: str,
    runs_df: DataFrame,
    started_at: datetime,
    status: str = SUCCESS,
    message: str | None = None,
) -> DataFrame:
    previous_runs_df = (
        snapshot.read(RUN_LEDGER).where(col("source_table") == source_table)
        if snapshot.has(RUN_LEDGER)
        else None
    )
    return assign_revisions(runs_df, previous_runs_df).select(
        lit(source_table).alias("source_table"),
        "batch",
        "revision",
        feed_name(source_table).alias("feed"),
        *RUN_COUNT_COLUMNS,
        expr("line_count - rejected - written AS ignored"),
        "loaded_at",
        lit(loader_name).alias("loader"),
        lit(started_at.isoformat()).cast("timestamp_ntz").alias("started_at"),
        lit(_utc_now().isoformat()).cast("timestamp_ntz").alias("ended_at"),
        lit(status).alias("status"),
        lit(message and message[:MAX_ERROR_LENGTH]).cast("string").alias("error"),
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
