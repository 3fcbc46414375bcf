"""Load premium receipt files into the quarantine, history, order and event tables.

Files take effect in name order, regardless of arrival order. A late or redelivered file therefore also corrects
the data stored for later files, so any load order gives the same result as a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from brokerbook.jobs.buckets import overwrite_buckets, stored_rows, upsert_rows
from brokerbook.jobs.key_ranges import KeyRangeIndex
from brokerbook.jobs.line_counts import DUPLICATE
from brokerbook.jobs.loader import Delivery, LoadContext, Loader, parallel_step
from brokerbook.operators.deliveries import RECEIPTS
from brokerbook.operators.key_filter import KeyBloomFilter
from brokerbook.operators.keyed import semi_join, without
from brokerbook.operators.receipts import events, history, state
from brokerbook.operators.receipts.history import MOVEMENT_KEY
from brokerbook.operators.rows import union_by_name
from brokerbook.session import side_by_side
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import (
    Snapshot,
    Table,
    Transaction,
    Warehouse,
    bucketed,
)

QUARANTINE = Table("receipt_quarantine", slice_by="batch")
HISTORY = Table("receipt_history", slice_by="batch", folder_per_slice=True)
# Movements already delivered by an earlier file. They move to the history if that file is reloaded without them.
RESENT_MOVEMENTS = Table("resent_movements", slice_by="batch")
ORDERS = Table("receipt_orders", slice_by="batch")
EVENTS = Table("receipt_events", slice_by="batch")
DEFERRED_COLLECTIONS = Table("parked_collections")
STATES = bucketed("receipt_states", state.RECEIPT_KEY, rows_per_bucket=1_000_000)
# Event outcome counts per file. A file has a partition here only while all its events are staged.
FILE_OUTCOMES = Table("receipt_file_outcomes", slice_by="batch")

# Receipt and movement numbers increase within a policy or bond, so each file covers a narrow key range.
MOVEMENT_RANGE_INDEX = KeyRangeIndex(
    "receipt_movement_ranges",
    group="xxhash64(operation_code, bond_code)",
    position="shiftleft(bigint(receipt_no), 32) + movement_no",
)


def store_quarantine(load: LoadContext) -> None:
    """Overwrite the files' quarantine partitions with their rejected lines."""
    load.run.replace(
        QUARANTINE,
        load.counts.watch(history.get_rejected_lines(load.lines), rejected="true"),
        load.batches,
    )


def store_history(load: LoadContext) -> None:
    """Overwrite the files' history rows, excluding movements already delivered by a file with an earlier name.

    Stored files are pruned by key range, so only those that may contain one of the movements are read.
    """
    run = load.run
    valid_movements = history.parse_valid_lines(load.lines)
    keys = valid_movements.select(*MOVEMENT_KEY)
    other_batches = set(run.slices(HISTORY)).difference(load.batches)
    if reloaded_batches := set(run.slices(HISTORY)).intersection(load.batches):
        keys = keys.union(run.read(HISTORY, reloaded_batches).select(*MOVEMENT_KEY))
    candidate_batches = MOVEMENT_RANGE_INDEX.files_holding(
        run, keys, among=other_batches
    )
    later_batches = _find_affected_later_files(
        run, [batch for batch in candidate_batches if batch > min(load.batches)], keys
    )
    side_by_side(
        run.spark,
        lambda: MOVEMENT_RANGE_INDEX.record(run, valid_movements),
        lambda: _write_movements(
            load,
            valid_movements,
            later_batches,
            sorted(set(candidate_batches).difference(later_batches)),
        ),
    )


def stage_orders(load: LoadContext) -> None:
    """Overwrite the staged orders of the files whose history has changed."""
    run, txns = load.run, load.inputs.premium_txns
    changed_batches = run.written_slices(HISTORY)
    movements = run.read(HISTORY, changed_batches)
    if run.start.has(HISTORY):
        txns = state.filter_transactions_by_history(txns, movements)
    run.replace(
        ORDERS,
        state.build_staging_orders(movements, txns, load.inputs.classifiers),
        changed_batches,
    )


def stage_events(load: LoadContext) -> None:
    """Book the files' events, release the collections that depend on them and defer the remaining collections.

    Reloading an old file can change which collections later files release. Only the affected files are rebooked.
    """
    run = load.run
    stored_batches = load.run.slices(HISTORY)
    earlier_batches = [
        batch
        for batch in stored_batches
        if all(batch < loaded_batch for loaded_batch in load.batches)
    ]
    batches_in_scope = set(stored_batches).difference(earlier_batches)
    unchanged_batches = batches_in_scope.intersection(run.slices(EVENTS)).difference(
        run.written_slices(HISTORY)
    )
    previously_released = (
        run.read(EVENTS, unchanged_batches).where("released_by IS NOT NULL")
        if unchanged_batches
        else None
    )
    _book_direct_events(run, batches_in_scope - unchanged_batches)

    candidates = run.read(HISTORY, batches_in_scope).selectExpr(*events.EVENT_FIELDS)
    if earlier_batches:
        candidates = candidates.union(
            _get_deferred_collections(run.start, earlier_batches).selectExpr(
                *events.EVENT_FIELDS
            )
        )
    early_collections = materialize(events.release_collections(candidates))
    released = early_collections.where("event_code IS NOT NULL")
    if unchanged_batches:
        release_diff = (
            released.union(previously_released)
            .groupBy(*released.columns)
            .count()
            .where("count = 1")
        )
        batches_to_rebook = unchanged_batches.intersection(
            row.batch for row in release_diff.select("batch").distinct().collect()
        )
        unchanged_batches -= batches_to_rebook
        if batches_to_rebook:
            _book_direct_events(run, batches_to_rebook)
    run.append(
        EVENTS,
        released.where(~col("batch").isin(*unchanged_batches)),
        batches_in_scope - unchanged_batches,
    )
    run.overwrite(DEFERRED_COLLECTIONS, early_collections.where("event_code IS NULL"))


def update_states(load: LoadContext) -> None:
    """Upsert the latest state of each receipt. A reload can remove movements, so it triggers a full rebuild."""
    run = load.run
    if set(run.written_slices(HISTORY)).isdisjoint(
        run.start.slices(HISTORY)
    ) and run.has(STATES):
        new_movements = run.read(HISTORY, load.batches)
        upsert_rows(
            run,
            STATES,
            state.merge_states(stored_rows(run, STATES, new_movements), new_movements),
            keys=new_movements,
        )
    else:
        overwrite_buckets(
            run,
            STATES,
            state.get_latest_states(run.read(HISTORY)),
            run.read(HISTORY).count(),
        )


_store_lines = parallel_step(store_history, store_quarantine)
LOADER = Loader(
    "receipt_load",
    RECEIPTS,
    (_store_lines, parallel_step(stage_orders, stage_events)),
    reloadable=True,
)
INGEST = Loader(
    "receipt_ingest", RECEIPTS, (_store_lines,), reloadable=True, part_of=LOADER
)


def load_receipt_files(
    warehouse: Warehouse, inputs: Tables, file_name: str | None = None
) -> list[Delivery]:
    """Load the named receipt file or all pending files into the quarantine, history, order and event tables."""
    return LOADER.load(warehouse, inputs, file_name)


def read_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every history row with its outcome: an event, a deferred collection or an order update only."""
    order_only = events.compute_direct_outcomes(snapshot.read(HISTORY)).where(
        col("state") == events.ORDER_ONLY_STATE
    )
    return union_by_name(
        [snapshot.read(EVENTS), snapshot.read(DEFERRED_COLLECTIONS), order_only]
    )


def _write_movements(
    load: LoadContext,
    valid_movements: DataFrame,
    later_batches: list[str],
    unchanged_batches: list[str],
) -> None:
    """Split the valid movements and those of ``later_batches`` into first occurrences and resends, and write both."""
    run = load.run
    later_dfs = [
        run.read(table, later_batches)
        for table in (HISTORY, RESENT_MOVEMENTS)
        if later_batches
    ]
    stored_dfs = (
        [*later_dfs, run.read(HISTORY, unchanged_batches)]
        if unchanged_batches
        else later_dfs
    )
    keys = union_by_name(
        df.select(*MOVEMENT_KEY) for df in (valid_movements, *stored_dfs)
    )
    duplicate_key_filter = KeyBloomFilter(keys, MOVEMENT_KEY, at_least=2)

    # Shuffle only the few rows with a possibly duplicated key for the full-row comparison.
    possible_duplicates, unique_key_rows = duplicate_key_filter.split(valid_movements)
    deduplicated = materialize(
        history.deduplicate_movements(possible_duplicates).drop("copies")
    )
    occurrences = union_by_name(
        [deduplicated, *(duplicate_key_filter.split(df)[0] for df in stored_dfs)]
    )
    flagged = history.flag_already_seen(
        union_by_name([deduplicated, *later_dfs]),
        materialize(history.find_duplicate_keys(occurrences)),
    )
    first_seen, resent = (
        flagged.where(col("already_seen") == seen).drop("already_seen")
        for seen in (False, True)
    )
    # Rebalance so that every task does not write a small file to every batch's folder. Spark adds megabytes of open
    # cost per file when planning a scan, so small files would occupy most tasks and skew the large files onto a few.
    new_movements = history.get_unique_key_movements(unique_key_rows).unionByName(
        first_seen.hint("rebalance", "batch")
    )
    run.replace(
        HISTORY,
        load.counts.watch(new_movements, written="true"),
        [*load.batches, *later_batches],
    )
    run.replace(
        RESENT_MOVEMENTS,
        load.counts.watch(resent, already_seen="true"),
        [*load.batches, *later_batches],
    )
    load.counts.remaining_lines_are(DUPLICATE)


def _find_affected_later_files(
    run: Transaction, later_batches: list[str], keys: DataFrame
) -> list[str]:
    """Return the later files that contain at least one of the movement keys."""
    if not later_batches:
        return []
    matching_rows = semi_join(
        run.read(HISTORY, later_batches).union(
            run.read(RESENT_MOVEMENTS, later_batches)
        ),
        keys,
        MOVEMENT_KEY,
    )
    return sorted(
        row.batch for row in matching_rows.select("batch").distinct().collect()
    )


def _book_direct_events(run: Transaction, batches: set[str]) -> None:
    """Overwrite the files' events with those that have no prerequisite, and mark the files for restaging."""
    run.replace(
        EVENTS,
        events.compute_direct_outcomes(run.read(HISTORY, batches)).where(
            "event_code IS NOT NULL"
        ),
        batches,
    )
    run.withdraw(FILE_OUTCOMES, batches)


def _get_deferred_collections(snapshot: Snapshot, batches: list[str]) -> DataFrame:
    """Return the collections still deferred after booking ``batches``, which must be the oldest files."""
    if snapshot.slices(EVENTS) == batches:
        return snapshot.read(DEFERRED_COLLECTIONS)
    early_collections = snapshot.read(HISTORY, batches).where(
        events.matches_type_and_status(events.EARLY_COLLECTION)
    )
    released = (
        snapshot.read(EVENTS, batches).where("released_by IS NOT NULL")
        if snapshot.has(EVENTS)
        else None
    )
    return without(early_collections, released, ["row_id"])
