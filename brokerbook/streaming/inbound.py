"""Ingest the text files of every feed as they arrive in an inbox.

Each micro-batch first lands its raw lines, then runs the loaders on every landed delivery that the run ledger does
not mark as processed. Both steps commit their progress, so a micro-batch replayed after a restart skips completed
work and finishes the rest.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from brokerbook.jobs import intake, landing
from brokerbook.jobs.loader import FAILED, RUN_LEDGER
from brokerbook.operators.deliveries import SOURCE_TABLES
from brokerbook.operators.keyed import without
from brokerbook.operators.rows import union_by_name
from brokerbook.session import side_by_side
from brokerbook.sources.delimited import Dialect
from brokerbook.sources.filesystem import FileSystem
from brokerbook.sources.inbox import Inbox
from brokerbook.sources.schemas import FEED_FIELDS
from brokerbook.sources.scratch import materialize, scratch_scope
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Snapshot, Warehouse

# The dialect that :func:`write_to_inbox` uses for its records, which are prefixed with their ``row_id``.
LOSSLESS_DIALECT = Dialect(quote='"', lossless=True)


def watch_inbox(
    warehouse: Warehouse,
    inputs: Tables,
    inbox: Inbox,
    dialect: Dialect = Dialect(),
    *,
    numbered: bool = False,
    run_day: date | None = None,
    interval: str | None = None,
    files_per_commit: int | None = None,
) -> StreamingQuery:
    """Start a query that runs each incoming file through its full loader, resuming from the last checkpoint.

    A redelivered file is loaded as its next revision. If a file fails, the failure is recorded and the query
    terminates. With an ``interval`` the query runs until stopped; without one it processes the available data and
    terminates. The portfolio is backed up under ``run_day``, which defaults to the date of each micro-batch.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            _ingest_raw_files(warehouse, inbox, batch_df)
            snapshot = warehouse.snapshot()
            if not (pending_files := _list_pending_files(snapshot)) and snapshot.has(
                RUN_LEDGER
            ):
                return
            feeds = landing.with_landed_feeds(
                snapshot, inputs, dialect, numbered=numbered, batches=pending_files
            )
            parsed_dfs = side_by_side(
                spark,
                *(partial(materialize, feeds.read(name)) for name in SOURCE_TABLES),
            )
            pending_inputs = inputs.replacing(**dict(zip(SOURCE_TABLES, parsed_dfs)))
            intake.load_all_files(
                warehouse, pending_inputs, run_day or date.today(), files_per_commit
            )

    # This source always advances its offset but emits no rows, so every trigger checks for files overwritten in place.
    heartbeat_df = (
        spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        .where("value < 0")
        .select()
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        union_by_name([inbox.stream(), heartbeat_df])
        .writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{warehouse.root}/_streams/inbox")


def write_to_inbox(inbox: Inbox, source_table: str, lines_df: DataFrame) -> None:
    """Write complete deliveries of a feed table to an inbox as lossless text. Requires a ``loaded_at`` column.

    Part files go to a hidden staging folder in parallel. Each delivery is then published by one rename, oldest first.
    """
    fs = FileSystem(inbox.spark, inbox.path)
    target_dir = f"{inbox.path}/{source_table}"
    record = LOSSLESS_DIALECT.record(
        [col(name) for name in ("row_id", *FEED_FIELDS[source_table])]
    )
    partition_cols = ("loaded_at", "batch")
    sorted_df = lines_df.repartitionByRange(
        *partition_cols, "row_id"
    ).sortWithinPartitions(*partition_cols, "row_id")
    with fs.own_folder(f"{inbox.path}/_drafts") as staging_dir:
        sorted_df.select(*partition_cols, record).write.partitionBy(
            *partition_cols
        ).mode("append").text(staging_dir)
        for partition in (
            name for name in fs.names(staging_dir) if name.startswith("loaded_at=")
        ):
            fs.make_folder(f"{target_dir}/{partition}")
            for batch in fs.names(f"{staging_dir}/{partition}"):
                fs.publish(
                    f"{staging_dir}/{partition}/{batch}",
                    f"{target_dir}/{partition}/{batch}",
                )


def _ingest_raw_files(warehouse: Warehouse, inbox: Inbox, lines_df: DataFrame) -> None:
    """Land the micro-batch's source files, plus the empty or overwritten files that Spark's file source misses."""
    read_uris = {row.uri for row in lines_df.select("uri").distinct().collect()}
    inbox_files = inbox.files()
    if missing_uris := read_uris.difference(file.uri for file in inbox_files):
        raise FileNotFoundError(f"no longer in the inbox: {sorted(missing_uris)}")
    with warehouse.transaction() as txn:
        new_files = landing.find_unlanded_files(txn, inbox_files)
        if unread_files := [file for file in new_files if file.uri not in read_uris]:
            lines_df = lines_df.union(inbox.lines(unread_files))
        landing.land_lines(txn, new_files, lines_df)


def _list_pending_files(snapshot: Snapshot) -> list[str]:
    """Return the names of landed files with a delivery that has been neither loaded nor rejected."""
    processed_df = (
        snapshot.read(RUN_LEDGER).where(col("status") != FAILED)
        if snapshot.has(RUN_LEDGER)
        else None
    )
    return [
        row.batch
        for row in without(
            snapshot.read(landing.LANDED_FILES), processed_df, landing.FILE_KEY
        ).collect()
    ]
