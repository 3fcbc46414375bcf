"""Jobs that maintain the outbound queue of vendor records for the finance system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from brokerbook.codes import SENT
from brokerbook.operators.keyed import without
from brokerbook.operators.rows import union_by_name
from brokerbook.operators.vendors import (
    UNSENT,
    deduplicate_cases,
    build_tombstones,
    update_queue,
    build_vendor_records,
)
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Table, Warehouse

QUEUE = Table("vendor_queue", slice_by="state")
APPLIED_CASES = Table("vendor_cases")
REMOVALS = Table("vendor_removals")


def sync_vendor_queue(warehouse: Warehouse, inputs: Tables) -> None:
    """Apply all unprocessed forms (new brokers, modifications and new sub-keys) to the queue.

    Only the unsent partition is read and rewritten, so sent rows are never overwritten. Forms are ordered
    by event time: a late-arriving form that a newer one has already superseded is never queued.
    """
    with warehouse.transaction() as txn:
        new_cases_df = without(
            deduplicate_cases(inputs.vendor_changes),
            txn.read_or(APPLIED_CASES),
            ["case_id"],
        )
        txn.append(APPLIED_CASES, new_cases_df.select("case_id"))
        unsent_df = txn.read(QUEUE, [UNSENT]) if txn.has(QUEUE) else None
        records_df = materialize(build_vendor_records(new_cases_df, inputs.classifiers))
        tombstone_dfs = [
            build_tombstones(records_df),
            *([txn.read(REMOVALS)] if txn.has(REMOVALS) else []),
        ]
        txn.append(REMOVALS, tombstone_dfs[0])
        txn.replace(
            QUEUE,
            update_queue(unsent_df, records_df, union_by_name(tombstone_dfs)),
            [UNSENT],
        )


def drain_vendor_queue(warehouse: Warehouse) -> DataFrame:
    """Mark the unsent rows as sent and return them for delivery to the finance system."""
    with warehouse.transaction() as txn:
        sent_df = txn.read(QUEUE, [UNSENT]).withColumn("state", lit(SENT))
        txn.withdraw(QUEUE, [UNSENT])
        txn.append(QUEUE, sent_df, [SENT])
    return sent_df
