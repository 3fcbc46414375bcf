"""Publish pending transactions to the commission calculator.

Sent and held transactions are stored with their updated statuses in separate tables, so a run never rewrites
the sent ones, which make up nearly all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from brokerbook.codes import PENDING, TXN_SENT
from brokerbook.jobs.receipt_transactions import publish_transactions
from brokerbook.operators.keyed import without
from brokerbook.operators.rows import union_by_name
from brokerbook.operators.transactions import STAGE_KEY, explode_assignments
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Snapshot, Table, Transaction, Warehouse

SENT_TRANSACTIONS = Table("sent_transactions")
HELD_TRANSACTIONS = Table("held_transactions")
PURGED_TRANSACTIONS = Table("purged_transactions")
PUBLISHED_TRANSACTIONS = Table("published_transactions")
PUBLISHED_ASSIGNMENTS = Table("published_assignments")


def publish_outbox(warehouse: Warehouse, inputs: Tables) -> None:
    """Publish every pending transaction with its assignments and mark it as sent, in the same commit.

    Covers both the ``premium_txns`` input and the transactions staged from receipt files, which use separate tables.
    """
    publish_transactions(warehouse)
    with warehouse.transaction() as tx:
        txns_df = get_open_transactions(tx, inputs)
        pending_df = txns_df.where(col("stage_status") == PENDING)
        if tx.has(PUBLISHED_TRANSACTIONS) and pending_df.isEmpty():
            return
        tx.append(
            PUBLISHED_TRANSACTIONS, pending_df.drop("assignments", "stage_status")
        )
        tx.append(PUBLISHED_ASSIGNMENTS, explode_assignments(pending_df, *STAGE_KEY))
        write_statuses(tx, txns_df.replace(PENDING, TXN_SENT, ["stage_status"]))


def get_open_transactions(snapshot: Snapshot, inputs: Tables) -> DataFrame:
    """Return the input transactions not yet recorded as sent or purged, regardless of their input status."""
    txns_df = inputs.premium_txns
    for table in filter(snapshot.has, (SENT_TRANSACTIONS, PURGED_TRANSACTIONS)):
        txns_df = txns_df.join(snapshot.read(table), "txn_id", "left_anti")
    return txns_df


def write_statuses(tx: Transaction, txns_df: DataFrame) -> None:
    """Write the previously open transactions to the sent or held table according to their updated status."""
    is_sent = col("stage_status").eqNullSafe(TXN_SENT)
    tx.append(SENT_TRANSACTIONS, txns_df.where(is_sent))
    tx.overwrite(HELD_TRANSACTIONS, txns_df.where(~is_sent))


def mark_sent(tx: Transaction, txns_df: DataFrame) -> None:
    """Append the given open transactions to the sent table and remove them from the held table."""
    tx.append(SENT_TRANSACTIONS, txns_df)
    if tx.has(HELD_TRANSACTIONS):
        tx.overwrite(
            HELD_TRANSACTIONS, without(tx.read(HELD_TRANSACTIONS), txns_df, ["txn_id"])
        )


def read_transactions(snapshot: Snapshot) -> DataFrame:
    """Read the sent and held transactions with their current statuses. After publishing, this is the full set."""
    return union_by_name(
        snapshot.read(table)
        for table in (SENT_TRANSACTIONS, HELD_TRANSACTIONS)
        if snapshot.has(table)
    )


def get_publication_status(snapshot: Snapshot) -> DataFrame:
    """Return each transaction's status and its row counts in the two published tables."""
    published_df = union_by_name(
        [
            snapshot.read(PUBLISHED_TRANSACTIONS).selectExpr(
                "txn_id", "true AS published"
            ),
            snapshot.read(PUBLISHED_ASSIGNMENTS).select("txn_id", "set_no"),
        ]
    )
    counts_df = published_df.groupBy("txn_id").agg(
        count("published").alias("staged_txns"),
        count("set_no").alias("staged_assignments"),
    )
    return (
        read_transactions(snapshot)
        .select("txn_id", "stage_status")
        .join(counts_df, "txn_id", "left")
        .fillna(0)
    )
