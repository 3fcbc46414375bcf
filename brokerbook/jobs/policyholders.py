"""Merge policyholder files into the policyholder table."""

from __future__ import annotations

from brokerbook.jobs.buckets import stored_rows, upsert_rows
from brokerbook.jobs.loader import Delivery, LoadContext, Loader, LoadOrder
from brokerbook.operators import policyholders
from brokerbook.operators.deliveries import POLICYHOLDERS
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Table, Warehouse, bucketed

POLICYHOLDERS_TABLE = bucketed("policyholders", ("policy_no",), rows_per_bucket=250_000)
SKIPPED_LINES = Table("policyholder_skipped_lines")
MERGE_COUNTS = Table("policyholder_merge_counts")


def merge_holders(load: LoadContext) -> None:
    """Upsert the deliveries in order, quarantine invalid lines and record change counts per delivery."""
    tx, lines_df = load.run, load.lines
    tx.append(
        SKIPPED_LINES,
        load.counts.watch(policyholders.skipped_lines(lines_df), rejected="true"),
    )
    existing_df = stored_rows(
        tx, POLICYHOLDERS_TABLE, policyholders.named_policies(lines_df)
    )
    changes_df = materialize(
        load.counts.watch(
            policyholders.holder_changes(lines_df, existing_df), written="true"
        )
    )
    upsert_rows(
        tx,
        POLICYHOLDERS_TABLE,
        policyholders.current_holders(changes_df),
        keys=changes_df,
    )
    tx.append(MERGE_COUNTS, policyholders.count_changes(lines_df, changes_df))


LOADER = Loader(
    "policyholder_load", POLICYHOLDERS, (merge_holders,), order=LoadOrder.BY_ARRIVAL
)


def load_policyholder_files(
    warehouse: Warehouse, inputs: Tables, file_name: str | None = None
) -> list[Delivery]:
    """Merge the deliveries of the given file, or all pending deliveries. Each delivery is merged at most once."""
    return LOADER.load(warehouse, inputs, file_name)
