"""Land and load bulk policy files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_user

from brokerbook.jobs.loader import Delivery, LoadContext, Loader
from brokerbook.operators.bulk_policies import (
    ALREADY_LOADED,
    get_accepted_policies,
    validate_bulk_lines,
    get_rejected_lines,
    split_bulk_lines,
)
from brokerbook.operators.deliveries import (
    BULK_POLICIES,
    DELIVERY_KEY,
    filter_latest_deliveries,
)
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.schemas import BULK_FIELDS
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Snapshot, Table, Warehouse

LANDING = Table("bulk_landing", slice_by="batch")
INVALID_LINES = Table("bulk_unusable_lines", slice_by="batch")
HISTORY = Table("bulk_history", slice_by="batch")
QUARANTINE = Table("bulk_quarantine", slice_by="batch")


def store_landing(load: LoadContext) -> None:
    """Overwrite each file's landing partition with its latest delivery, recording the current user in ``loaded_by``."""
    lines_df = split_bulk_lines(filter_latest_deliveries(load.lines))
    well_formed_df = lines_df.where("well_formed").selectExpr(
        "row_id", *BULK_FIELDS, *DELIVERY_KEY
    )
    load.run.replace(
        LANDING, well_formed_df.withColumn("loaded_by", current_user()), load.batches
    )
    malformed_df = lines_df.where("NOT well_formed").select(
        "row_id", *DELIVERY_KEY, "raw_line"
    )
    load.run.replace(INVALID_LINES, malformed_df, load.batches)


def append_history(load: LoadContext) -> None:
    """Append valid lines from files not yet in the history table, and quarantine all other lines."""
    txn = load.run
    validated_df = validate_bulk_lines(
        load.lines, txn.read(HISTORY, load.batches) if txn.has(HISTORY) else None
    )
    txn.append(
        HISTORY,
        load.counts.watch(get_accepted_policies(validated_df), written="true"),
        load.batches,
    )
    is_already_loaded = f"outcome = '{ALREADY_LOADED}'"
    rejected_df = load.counts.watch(
        get_rejected_lines(validated_df),
        already_seen=is_already_loaded,
        rejected=f"NOT {is_already_loaded}",
    )
    txn.append(QUARANTINE, rejected_df, load.batches)


LANDING_LOADER = Loader(
    "bulk_landing", BULK_POLICIES, (store_landing,), reloadable=True
)
LOADER = Loader("bulk_load", BULK_POLICIES, (append_history,))


def land_bulk_files(
    warehouse: Warehouse, inputs: Tables, file_name: str | None = None
) -> list[Delivery]:
    """Land the named bulk file, or all pending files, as unvalidated strings."""
    return LANDING_LOADER.load(warehouse, inputs, file_name)


def load_bulk_files(
    warehouse: Warehouse, inputs: Tables, file_name: str | None = None
) -> list[Delivery]:
    """Validate and load the named bulk file, or all pending files, into the typed history table."""
    return LOADER.load(warehouse, inputs, file_name)


def read_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every loaded line with its ``outcome``. Typed fields are populated only for accepted lines."""
    return union_by_name([snapshot.read(HISTORY), snapshot.read(QUARANTINE)])
