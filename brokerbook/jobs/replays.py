"""Replay receipt movements that were loaded before their policy, once the policy is in the portfolio."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from brokerbook.codes import PENDING
from brokerbook.jobs.corrections import (
    REPLAYS,
    get_current_requests,
    mark_booked,
    queue_replays,
)
from brokerbook.jobs.portfolio import with_current_portfolio
from brokerbook.jobs.receipt_transactions import (
    TRANSACTIONS,
    record_as_sent,
    stage_transactions,
    deduplicate_transactions,
)
from brokerbook.jobs.receipts import EVENTS
from brokerbook.jobs.stage import TXN_KEY, StagingTables, next_batch_name
from brokerbook.operators.corrections import NO_PORTFOLIO_SUFFIX
from brokerbook.operators.keyed import lookup_stored, semi_join
from brokerbook.operators.receipts.attribution import (
    ASSIGNED,
    ASSIGNMENT_COLUMNS,
    NO_PORTFOLIO,
    enrich_events,
    build_event_transactions,
)
from brokerbook.operators.receipts.restaging import is_reversal
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Table, Transaction, Warehouse

# The outcome of every replayed movement, partitioned by the batch that booked it. The batches that queued it get
# an empty partition, which marks them as processed.
OUTCOMES = Table("replay_outcomes", slice_by="batch")
PUBLISHED = StagingTables("published_replay", ("row_id",), TXN_KEY, ASSIGNMENT_COLUMNS)

NO_EVENT = "NO_EVENT"


def book_replays(warehouse: Warehouse, inputs: Tables, run_day: date) -> str:
    """Replay the movements referenced by pending requests or queued by corrections, and return the batch name.

    Each movement is attributed once against the current portfolio and published if it now has a broker. It keeps
    its order, line and subline, so the calculator treats it as a restatement of any earlier transaction for that
    movement. The receipt files must already be loaded; any unstaged files are staged first.
    """
    stage_transactions(warehouse, inputs)
    with warehouse.transaction() as run:
        batch = next_batch_name(run, OUTCOMES, "REPLAYS", run_day)
        requests = get_current_requests(run, inputs)
        queue_replays(run, inputs, requests, batch)
        mark_booked(run, requests, batch, NO_PORTFOLIO_SUFFIX)

        pending_batches = set(run.slices(REPLAYS)).difference(run.slices(OUTCOMES))
        pending_movements = (
            run.read(REPLAYS, pending_batches)
            .groupBy("row_id")
            .agg(F.sum("request_count").alias("request_count"))
        )
        portfolio = with_current_portfolio(run, inputs).portfolio
        txns = materialize(
            build_event_transactions(
                _get_numbered_events(run, inputs, pending_movements),
                portfolio,
                inputs.brokers,
            )
        )
        outcomes = materialize(
            _with_outcomes(pending_movements, txns).withColumn("batch", lit(batch))
        )
        run.append(OUTCOMES, outcomes, pending_batches)

        assigned = outcomes.where(col("outcome") == ASSIGNED).drop(
            "outcome", "request_count"
        )
        run.append(PUBLISHED.transactions, deduplicate_transactions(assigned), [batch])
        run.append(PUBLISHED.assignments, PUBLISHED.assignments_in(assigned), [batch])
        record_as_sent(run, txns.where(col("stage_status") == PENDING))
    return batch


def _get_numbered_events(
    run: Transaction, inputs: Tables, movements: DataFrame
) -> DataFrame:
    """Return the movements' events with the ordinals assigned during staging."""
    staged_txns = semi_join(
        run.read(TRANSACTIONS).where(~is_reversal()), movements, ["row_id"]
    )
    ordinals = materialize(staged_txns.select("row_id", "batch", "ordinal"))
    events = run.read(
        EVENTS, [row.batch for row in ordinals.select("batch").distinct().collect()]
    )
    return lookup_stored(
        enrich_events(events, inputs.classifiers),
        ordinals.drop("batch"),
        ["row_id"],
        "inner",
    )


def _with_outcomes(movements: DataFrame, txns: DataFrame) -> DataFrame:
    """Add each movement's ``outcome``. Transaction columns are null if it has no event or no portfolio."""
    status = col("stage_status")
    outcome = (
        when(status == PENDING, ASSIGNED)
        .otherwise(coalesce(status, lit(NO_EVENT)))
        .alias("outcome")
    )
    value_columns = [
        name
        for name in txns.columns
        if name not in ("row_id", "stage_status", "event_digest")
    ]
    masked_columns = [
        when(status != NO_PORTFOLIO, col(name)).alias(name) for name in value_columns
    ]
    return lookup_stored(movements, txns, ["row_id"]).select(
        "row_id", outcome, "request_count", *masked_columns
    )
