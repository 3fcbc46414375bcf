"""Book pending correction requests as a single batch."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from brokerbook.codes import PENDING, SENT
from brokerbook.jobs import receipts
from brokerbook.jobs.outbox import mark_sent, get_open_transactions
from brokerbook.jobs.stage import StagingTables, next_batch_name
from brokerbook.operators.corrections import (
    book_corrections,
    get_lines_for_replay,
    movements_to_replay,
    release_orphan_transactions,
    get_unbooked_outcomes,
)
from brokerbook.operators.keyed import upsert
from brokerbook.operators.receipts.history import get_new_movements
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Snapshot, Table, Transaction, Warehouse

log = logging.getLogger(__name__)

REQUESTS = Table("reprocess_requests")
REPLAYS = Table("movements_to_replay", slice_by="requested_in")
UNBOOKED_REQUESTS = Table("unbooked_requests", slice_by="batch")
STAGE = StagingTables(
    "correction",
    ("request_id", "action"),
    ("order_id", "line_no", "subline"),
    ("position_name", "broker_share", "special_rate"),
)


def book_requests(warehouse: Warehouse, inputs: Tables, run_day: date) -> str:
    """Book every pending request and mark it as sent, whether or not it matched. Return the batch name."""
    with warehouse.transaction() as txn:
        batch = next_batch_name(txn, STAGE.transactions, "CORRECTIONS", run_day)
        requests_df = get_current_requests(txn, inputs)
        replay_future = txn.in_background(
            lambda: queue_replays(txn, inputs, requests_df, batch)
        )
        mark_orphans_sent(txn, inputs, requests_df)
        mark_booked(txn, requests_df, batch)

        bookings_df = book_corrections(
            requests_df, inputs.premium_txns, inputs.brokers, run_day
        )
        bookings_df = STAGE.replace(
            txn, bookings_df.withColumn("batch", lit(batch)), [batch]
        )
        replay_future.result()
        unbooked_df = get_unbooked_outcomes(
            requests_df, bookings_df, txn.read(REPLAYS, [batch])
        )
        txn.append(
            UNBOOKED_REQUESTS, unbooked_df.withColumn("batch", lit(batch)), [batch]
        )
        log_replay_count(txn, batch)
    return batch


def mark_booked(
    txn: Transaction, requests_df: DataFrame, batch: str, kind_suffix: str | None = None
) -> None:
    """Overwrite the requests table, marking pending requests as sent in ``batch``.

    If ``kind_suffix`` is given, only requests whose ``kind`` ends with it are marked.
    """
    should_mark = col("status") == PENDING
    if kind_suffix:
        should_mark &= col("kind").endswith(kind_suffix)
    new_values = {"status": SENT, "booked_in": batch}
    updated_columns = {
        name: when(should_mark, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    txn.overwrite(REQUESTS, requests_df.withColumns(updated_columns))


def mark_orphans_sent(txn: Transaction, inputs: Tables, requests_df: DataFrame) -> None:
    """Mark as sent only the transactions whose missing broker is supplied by a pending request."""
    mark_sent(
        txn,
        release_orphan_transactions(get_open_transactions(txn, inputs), requests_df),
    )


def queue_replays(
    txn: Transaction, inputs: Tables, requests_df: DataFrame, batch: str
) -> None:
    """Queue each requested movement for replay once.

    If the history table does not exist, derive the movements from the feed lines of the requested operations.
    """
    if txn.has(receipts.HISTORY):
        history_df = txn.read(receipts.HISTORY)
    else:
        history_df = get_new_movements(
            materialize(get_lines_for_replay(requests_df, inputs.receipt_feed))
        )
    txn.append(
        REPLAYS,
        movements_to_replay(requests_df, history_df).withColumn(
            "requested_in", lit(batch)
        ),
        [batch],
    )


def log_replay_count(snapshot: Snapshot, batch: str) -> int:
    """Log and return the number of movements a batch queued for replay."""
    count = snapshot.read(REPLAYS, [batch]).count()
    log.info("%s queued %d receipt movements for replay", batch, count)
    return count


def read_request_actions(snapshot: Snapshot) -> DataFrame:
    """Return the actions recorded for each request: bookings, a replay or an unmatched outcome."""
    return union_by_name([STAGE.read(snapshot), snapshot.read(UNBOOKED_REQUESTS)])


def get_current_requests(txn: Transaction, inputs: Tables) -> DataFrame:
    """Merge the input requests with previously booked ones, which take precedence over the input."""
    input_df = inputs.reprocess_requests.withColumn(
        "booked_in", lit(None).cast("string")
    )
    if not txn.has(REQUESTS):
        return input_df
    return upsert(
        input_df, txn.read(REQUESTS).where("booked_in IS NOT NULL"), ["request_id"]
    )
