"""Run a loader on each micro-batch of a feed.

Pending collections and receipt states never expire, and other jobs need to read them, so state is stored in
warehouse tables rather than a watermarked state store. The run ledger is committed in the same transaction,
so replaying a micro-batch after a restart is a no-op.
"""

from __future__ import annotations

from itertools import batched
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brokerbook.jobs import policyholders, portfolio, receipts, service_commissions
from brokerbook.jobs.loader import Loader, filter_by_deliveries, list_deliveries
from brokerbook.operators.deliveries import (
    RECEIPTS,
    SERVICE_COMMISSIONS,
    filter_feed_lines,
)
from brokerbook.sources.scratch import scratch_scope
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Warehouse
from brokerbook.streaming.arrivals import FeedStreamSource

RECEIPT_INGEST = receipts.INGEST
RECEIPT_EVENTS = Loader(
    "receipt_events",
    RECEIPTS,
    (receipts.store_history, receipts.stage_events),
    reloadable=True,
)
RECEIPT_STATES = Loader(
    "receipt_states",
    RECEIPTS,
    (receipts.store_history, receipts.update_states),
    reloadable=True,
)
CREDIT_PORTFOLIO = portfolio.CREDIT_LOADER
SURETY_PORTFOLIO = portfolio.SURETY_LOADER
POLICYHOLDERS = policyholders.LOADER
SERVICE_TOTALS = Loader(
    "service_totals",
    SERVICE_COMMISSIONS,
    (service_commissions.update_month_totals,),
    reloadable=True,
)

STREAMS = {
    "receipt-ingest": RECEIPT_INGEST,
    "receipt-events": RECEIPT_EVENTS,
    "receipt-states": RECEIPT_STATES,
    "credit-portfolio": CREDIT_PORTFOLIO,
    "surety-portfolio": SURETY_PORTFOLIO,
    "policyholders": POLICYHOLDERS,
    "service-totals": SERVICE_TOTALS,
}


def start_stream(
    loader: Loader,
    warehouse: Warehouse,
    inputs: Tables,
    folder: str,
    *,
    interval: str | None = None,
    files_per_commit: int | None = None,
) -> StreamingQuery:
    """Start a query that loads the deliveries arriving in ``folder``, resuming from the loader's checkpoint.

    With an ``interval`` such as ``"5 minutes"`` the query runs until stopped; without one it processes the available
    data and terminates. ``inputs`` supplies the static tables. ``files_per_commit`` counts complete deliveries,
    regardless of how many part files each has.
    """
    source_table = loader.feed.source_table

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            loader.load_in_lots(
                warehouse,
                inputs.replacing(**{source_table: batch_df}),
                files_per_commit,
            )

    stream_df = FeedStreamSource(warehouse.spark, folder, source_table).stream()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = f"{warehouse.root}/_streams/{loader.name}"
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_path)
    )


def backfill(
    loader: Loader,
    warehouse: Warehouse,
    inputs: Tables,
    folder: str,
    num_chunks: int = 2,
) -> None:
    """Replay the deliveries already in the feed table through the stream, oldest first.

    The backlog is split into at most ``num_chunks`` chunks and the query is restarted for each, so a long backlog
    is committed incrementally. A later query on the same folder resumes where the backfill ended.
    """
    source = FeedStreamSource(warehouse.spark, folder, loader.feed.source_table)
    lines_df = filter_feed_lines(loader.feed, inputs.read(loader.feed.source_table))
    backlog = list_deliveries(lines_df)
    for chunk in batched(backlog, ceil(len(backlog) / num_chunks)) if backlog else [()]:
        source.deliver(filter_by_deliveries(lines_df, chunk))
        start_stream(loader, warehouse, inputs, folder).awaitTermination()
