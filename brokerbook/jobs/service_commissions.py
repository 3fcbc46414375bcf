"""Load service commission files, and build and query their settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from brokerbook.jobs.line_counts import WRITTEN
from brokerbook.jobs.loader import Delivery, LoadContext, Loader, parallel_step
from brokerbook.jobs.policyholders import POLICYHOLDERS_TABLE
from brokerbook.jobs.stage import TXN_KEY, StagingTables
from brokerbook.operators import settlements
from brokerbook.operators.deliveries import SERVICE_COMMISSIONS
from brokerbook.operators.policyholders import current_holders, holder_changes
from brokerbook.operators.service_commissions import (
    parse_service_lines,
    service_transactions,
)
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Table, Transaction, Warehouse

HISTORY = Table("service_history", slice_by="batch", folder_per_slice=True)
HEADERS = Table("settlement_headers", slice_by="batch")
DETAILS = Table("settlement_details", slice_by="batch")
FILE_TOTALS = Table("service_file_totals", slice_by="batch")
MONTH_TOTALS = Table("service_month_totals")
STAGE = StagingTables(
    "service", ("row_id",), TXN_KEY, ("position_name", "broker_share")
)


def store_history(load: LoadContext) -> None:
    """Overwrite each file's history rows with its latest delivery."""
    load.run.replace(
        HISTORY, parse_service_lines(load.lines, load.inputs.brokers), load.batches
    )
    load.counts.remaining_lines_are(WRITTEN)


def stage_collections(load: LoadContext) -> None:
    """Overwrite the files' staged transactions and assignments."""
    history = load.run.read(HISTORY, load.batches)
    STAGE.replace(
        load.run, service_transactions(history, load.inputs.classifiers), load.batches
    )


def settle_files(load: LoadContext) -> None:
    """Overwrite the files' settlement headers and details."""
    _write_settlements(load.run, load.inputs, load.batches)


def rename_holders(load: LoadContext) -> None:
    """Update the holder names on stored settlement lines after policyholder files have been merged."""
    run = load.run
    if not run.has(DETAILS):
        return
    changed_holders = run.read(
        POLICYHOLDERS_TABLE, run.written_slices(POLICYHOLDERS_TABLE)
    ).where(col("batch").isin(load.batches))
    renamed_details = settlements.with_new_holders(
        run.read(DETAILS), changed_holders
    ).where("renamed")
    if batches := [
        row.batch for row in renamed_details.select("batch").distinct().collect()
    ]:
        run.replace(
            DETAILS,
            settlements.with_new_holders(
                run.read(DETAILS, batches), changed_holders
            ).drop("renamed"),
            batches,
        )


def update_month_totals(load: LoadContext) -> None:
    """Overwrite the loaded files' totals, then recompute the monthly totals from the stored per-file totals."""
    history = parse_service_lines(load.lines, load.inputs.brokers)
    load.run.replace(FILE_TOTALS, settlements.header_totals(history), load.batches)
    load.run.overwrite(
        MONTH_TOTALS, settlements.totals_across_files(load.run.read(FILE_TOTALS))
    )


LOADER = Loader(
    "service_load",
    SERVICE_COMMISSIONS,
    (store_history, parallel_step(settle_files, stage_collections)),
    reloadable=True,
)
INGEST = Loader(
    "service_ingest",
    SERVICE_COMMISSIONS,
    (store_history,),
    reloadable=True,
    part_of=LOADER,
)


def load_service_files(
    warehouse: Warehouse, inputs: Tables, file_name: str | None = None
) -> list[Delivery]:
    """Load the named service file or all pending files into the history, settlement and staging tables."""
    return LOADER.load(warehouse, inputs, file_name)


def rebuild_settlements(
    warehouse: Warehouse, inputs: Tables, file_name: str | None = None
) -> None:
    """Rebuild the settlements of one stored file, or of all files if ``file_name`` is empty."""
    with warehouse.transaction() as run:
        _write_settlements(
            run, inputs, [file_name] if file_name else run.slices(HISTORY)
        )


def get_reader_settlements(
    warehouse: Warehouse, reader: str, grants: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return read-only views of the settlement headers and detail lines that ``reader`` has access to."""
    snapshot = warehouse.snapshot()
    headers = settlements.granted_to(reader, snapshot.read(HEADERS), grants)
    details = settlements.granted_to(reader, snapshot.read(DETAILS), grants)
    return headers, settlements.with_header_columns(details, headers)


def _write_settlements(run: Transaction, inputs: Tables, batches: list[str]) -> None:
    history = run.read(HISTORY, batches)
    totals = settlements.header_totals(history)
    if run.has(HEADERS):
        other_batches = set(run.slices(HEADERS)).difference(batches)
        headers = settlements.renumber_headers(
            totals, run.read(HEADERS, batches), run.read(HEADERS, other_batches)
        )
    else:
        headers = settlements.number_headers(totals)
    run.replace(
        HEADERS,
        settlements.describe_headers(headers, inputs.brokers, inputs.classifiers),
        batches,
    )

    holders = (
        run.read(POLICYHOLDERS_TABLE)
        if run.has(POLICYHOLDERS_TABLE)
        else current_holders(holder_changes(inputs.inbound_lines))
    )
    run.replace(DETAILS, settlements.detail_lines(history, headers, holders), batches)
