"""Build transactions from receipt events, publish each to the commission calculator once, and apply corrections.

The staging tables hold the current transaction for every event, partitioned by file. The published tables are
append-only. A file whose events have changed is not published until it has been restaged.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from brokerbook.codes import PENDING, TXN_SENT
from brokerbook.functions.logic import decode, sum_or_zero
from brokerbook.jobs.key_ranges import KeyRangeIndex
from brokerbook.jobs.portfolio import with_current_portfolio
from brokerbook.jobs.receipts import EVENTS, FILE_OUTCOMES, load_receipt_files
from brokerbook.jobs.stage import TXN_KEY, StagingTables
from brokerbook.operators.corrections import RESTATEMENT, REVERSAL
from brokerbook.operators.keyed import without
from brokerbook.operators.receipts import attribution, restaging
from brokerbook.operators.receipts.attribution import (
    ASSIGNMENT_COLUMNS,
    NO_BROKER,
    NO_PORTFOLIO,
)
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.literals import create_literal_df
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Snapshot, Table, Transaction, Warehouse

_SHARED_COLUMNS = ("row_id", "risk_code", "booking")
STAGED = StagingTables(
    "receipt", TXN_KEY, (*_SHARED_COLUMNS, "stage_status"), ASSIGNMENT_COLUMNS
)
PUBLISHED = StagingTables(
    "published_receipt", ("publication", *TXN_KEY), _SHARED_COLUMNS, ASSIGNMENT_COLUMNS
)
TRANSACTIONS = STAGED.transactions
ASSIGNMENTS = STAGED.assignments

# Files that have been staged since they were last published.
UNPUBLISHED = Table("unpublished_receipt_files", slice_by="batch")
# Change log with one partition per restaging of reloaded files.
CHANGES = Table("receipt_transaction_changes", slice_by="correction")
CHANGE_SCHEMA = """
    row_id bigint, released_by bigint, batch string, order_id string, action string, event_code string,
    old_amount decimal(18,3), new_amount decimal(18,3), correction string
"""

# An operation's transactions for one month span few files, so only those need scanning for existing ordinals.
MONTH_RANGE_INDEX = KeyRangeIndex(
    "receipt_transaction_ranges",
    group="xxhash64(left(order_id, 11))",
    position="line_no",
)

HELD_STATUSES = (NO_BROKER, NO_PORTFOLIO)


def load_and_publish(
    warehouse: Warehouse,
    inputs: Tables,
    file_name: str | None = None,
    *,
    lines_keep_ids: bool = False,
) -> None:
    """Load the named receipt file or all pending files, then stage and publish their events.

    Each of the three steps commits separately and detects its own pending work, so a rerun resumes after a failure.
    """
    load_receipt_files(warehouse, inputs, file_name)
    stage_transactions(warehouse, inputs, lines_keep_ids=lines_keep_ids)
    publish_transactions(warehouse)


def correct_receipt_files(
    warehouse: Warehouse,
    inputs: Tables,
    file_name: str | None = None,
    *,
    lines_keep_ids: bool = False,
) -> DataFrame:
    """Reload the named corrected file or all pending files, correct their transactions and return the changes.

    Unsent transactions are replaced or withdrawn, sent ones are restated or reversed, and new ones are added.
    """
    previous_corrections = warehouse.snapshot().slices(CHANGES)
    load_and_publish(warehouse, inputs, file_name, lines_keep_ids=lines_keep_ids)
    snapshot = warehouse.snapshot()
    return snapshot.read(
        CHANGES, set(snapshot.slices(CHANGES)).difference(previous_corrections)
    )


def stage_transactions(
    warehouse: Warehouse, inputs: Tables, *, lines_keep_ids: bool = False
) -> None:
    """Sync the transactions of each newly loaded or reloaded file with its events and store its outcome counts.

    Set ``lines_keep_ids`` if line IDs are stable across deliveries of a file, so a different ID means a different line.
    """
    with warehouse.transaction() as run:
        batches = sorted(set(run.slices(EVENTS)).difference(run.slices(FILE_OUTCOMES)))
        if not run.has(CHANGES):
            run.append(CHANGES, create_literal_df(run.spark, [], CHANGE_SCHEMA), [])
        elif not batches:
            return
        events = attribution.enrich_events(
            run.read(EVENTS, batches), inputs.classifiers
        )
        if reloaded_batches := sorted(
            set(batches).intersection(run.slices(TRANSACTIONS))
        ):
            txns, assignments = _restage(
                run, inputs, events, reloaded_batches, lines_keep_ids
            )
        else:
            txns, assignments = _build_stage_rows(
                _make(run, inputs, _assign_event_ordinals(run, events))
            )
        batches_df = create_literal_df(
            run.spark, [(batch,) for batch in batches], "batch string"
        )
        run.replace(TRANSACTIONS, txns, batches)
        run.replace(ASSIGNMENTS, assignments, batches)
        run.replace(FILE_OUTCOMES, _count_outcomes(txns, batches_df), batches)
        run.replace(UNPUBLISHED, batches_df, batches)
        MONTH_RANGE_INDEX.record(run, txns)


def publish_transactions(warehouse: Warehouse, before: str | None = None) -> None:
    """Publish pending receipt transactions with their assignments and mark them as sent, in one commit.

    If ``before`` is given, only files whose names sort before it are published. ``publication`` is a sequence
    number, and the latest row published for a transaction key supersedes earlier ones.
    """
    with warehouse.transaction() as run:
        ready_batches = set(run.slices(UNPUBLISHED)).intersection(
            run.slices(FILE_OUTCOMES)
        )
        batches = [batch for batch in ready_batches if before is None or batch < before]
        if not run.has(TRANSACTIONS) or (
            not batches and run.has(PUBLISHED.transactions)
        ):
            return
        publication = lit(run.write_count(PUBLISHED.transactions) + 1)
        for staging_table, published_table in (
            (TRANSACTIONS, PUBLISHED.transactions),
            (ASSIGNMENTS, PUBLISHED.assignments),
        ):
            staged_rows = run.read(staging_table, batches)
            booking_rows = restaging.to_booking_rows(
                staged_rows.where(col("stage_status") == PENDING)
            )
            run.append(
                published_table,
                booking_rows.withColumn("publication", publication),
                batches,
            )
            run.replace(
                staging_table,
                staged_rows.replace(PENDING, TXN_SENT, ["stage_status"]),
                batches,
            )
        run.withdraw(UNPUBLISHED, batches)


def record_as_sent(run: Transaction, df: DataFrame) -> None:
    """Upsert transactions published by another job into the staging tables, marked as sent.

    ``df`` has one row per transaction and broker.
    """
    if batches := [row.batch for row in df.select("batch").distinct().collect()]:
        sent_dfs = _build_stage_rows(df.withColumn("stage_status", lit(TXN_SENT)))
        for table, updates in zip((TRANSACTIONS, ASSIGNMENTS), sent_dfs):
            run.replace(
                table,
                without(run.read(table, batches), df, TXN_KEY).unionByName(updates),
                batches,
            )


def build_publication_report(snapshot: Snapshot) -> DataFrame:
    """Report each file's event count, events held for a missing portfolio or broker, and published totals.

    A restatement changes only the amount, and a reversal removes the original transaction from the totals.
    """
    count_delta = decode("booking", {RESTATEMENT: 0, REVERSAL: -1}, default=1)
    amount = when(~restaging.is_reversal(), col("amount")).alias("amount")
    metrics = union_by_name(
        [
            snapshot.read(FILE_OUTCOMES),
            snapshot.read(PUBLISHED.transactions).select(
                "batch", count_delta.alias("txns"), amount, "replaced_amount"
            ),
            snapshot.read(PUBLISHED.assignments).select(
                "batch", count_delta.alias("assignments")
            ),
        ]
    )
    return metrics.groupBy("batch").agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("event_count", "no_portfolio", "no_broker")
        ),
        *(
            sum_or_zero(name).alias(f"published_{name}")
            for name in ("txns", "assignments")
        ),
        (sum_or_zero("amount") - sum_or_zero("replaced_amount"))
        .cast("decimal(28,3)")
        .alias("published_amount"),
    )


def deduplicate_transactions(df: DataFrame) -> DataFrame:
    """Return one row per transaction from a DataFrame with one row per assignment."""
    return df.where("set_no IS NULL OR set_no = 1").drop(*ASSIGNMENT_COLUMNS)


def _restage(
    run: Transaction,
    inputs: Tables,
    events: DataFrame,
    reloaded_batches: Collection[str],
    lines_keep_ids: bool,
) -> tuple[DataFrame, DataFrame]:
    """Build the staging rows when some files were already staged, and append their changes to the change log."""
    joined = restaging.join_staged_with_events(
        run.read(TRANSACTIONS, reloaded_batches), events, lines_keep_ids
    )
    unsent = restaging.get_unsent_events(joined)
    numbered_events = union_by_name(
        [
            unsent.where("ordinal IS NOT NULL"),
            _assign_event_ordinals(run, unsent.where("ordinal IS NULL")),
        ]
    )
    txns, assignments = _build_stage_rows(_make(run, inputs, numbered_events))

    correction_id = f"CORRECTION_{len(run.slices(CHANGES)) + 1:06d}"
    changes = restaging.list_changes(joined, txns)
    changes = changes.where(
        col("batch").isin(*reloaded_batches) | (col("action") != restaging.ADDED)
    )
    run.append(
        CHANGES, changes.withColumn("correction", lit(correction_id)), [correction_id]
    )

    sent_txns = restaging.restage_sent_transactions(joined)
    stored_assignments = run.read(ASSIGNMENTS, reloaded_batches).select(
        *TXN_KEY, *ASSIGNMENT_COLUMNS
    )
    sent_assignments = sent_txns.join(stored_assignments, list(TXN_KEY)).withColumn(
        "broker_premium", attribution.broker_premium("amount")
    )
    return txns.unionByName(sent_txns), assignments.unionByName(
        STAGED.assignments_in(sent_assignments)
    )


def _assign_event_ordinals(run: Transaction, events: DataFrame) -> DataFrame:
    candidate_batches = MONTH_RANGE_INDEX.files_holding(
        run, events, among=run.slices(TRANSACTIONS)
    )
    return attribution.assign_event_ordinals(
        events, run.read(TRANSACTIONS, candidate_batches) if candidate_batches else None
    )


def _make(run: Transaction, inputs: Tables, numbered_events: DataFrame) -> DataFrame:
    portfolio = with_current_portfolio(run, inputs).portfolio
    return materialize(
        attribution.build_event_transactions(numbered_events, portfolio, inputs.brokers)
    )


def _build_stage_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    df = restaging.add_staging_columns(df)
    return deduplicate_transactions(df), STAGED.assignments_in(
        df.where("set_no IS NOT NULL")
    )


def _count_outcomes(txns: DataFrame, batches_df: DataFrame) -> DataFrame:
    status = col("stage_status")
    return (
        union_by_name(
            [txns.where(~restaging.is_reversal()).select("batch", status), batches_df]
        )
        .groupBy("batch")
        .agg(
            count(status).alias("event_count"),
            count_if(status == NO_PORTFOLIO).alias("no_portfolio"),
            count_if(status == NO_BROKER).alias("no_broker"),
        )
    )
