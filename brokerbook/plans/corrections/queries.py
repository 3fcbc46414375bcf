"""Queries for the bookings generated by pending correction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerbook.jobs import corrections as job
from brokerbook.jobs import portfolio, receipts, replays
from brokerbook.jobs.loader import run_steps
from brokerbook.jobs.outbox import read_transactions
from brokerbook.operators import corrections
from brokerbook.operators.corrections import (
    ASSIGNMENT,
    BOOKING_COLUMNS,
    REBOOKING,
    RESTATEMENT,
    REVERSAL,
)
from brokerbook.operators.deliveries import RECEIPTS
from brokerbook.plans.common import RUN_DAY, run_change_to_snapshot, run_job_to_snapshot
from brokerbook.session import side_by_side
from brokerbook.sources.schemas import names
from brokerbook.sources.tables import Tables


def reprocess_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Book all pending requests as one batch and return the actions taken for each request."""
    actions = job.read_request_actions(
        run_job_to_snapshot(spark, folder, job.book_requests, RUN_DAY)
    )
    return actions.select(
        "request_id", "action", *BOOKING_COLUMNS, *corrections.RISK_COLUMNS
    )


def reprocess_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reversal events that offset credited transactions in closed months."""
    inputs = Tables(spark, folder)
    bookings = corrections.book_corrections(
        inputs.reprocess_requests, inputs.premium_txns, None, RUN_DAY, [REVERSAL]
    )
    return bookings.select("request_id", *BOOKING_COLUMNS)


def reprocess_rebookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return closed-month transactions rebooked with their new broker, rate and date."""
    return _book_corrections(Tables(spark, folder), REBOOKING).select(
        "request_id", *BOOKING_COLUMNS
    )


def reprocess_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return open-month transactions restated in place with their new broker and rate."""
    return _book_corrections(Tables(spark, folder), RESTATEMENT).select(
        "request_id", *BOOKING_COLUMNS
    )


def reprocess_net_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net effect of closed-month corrections on each broker's premium."""
    return corrections.compute_net_effect(
        _book_corrections(Tables(spark, folder), REVERSAL, REBOOKING)
    )


def _book_corrections(inputs: Tables, *actions: str) -> DataFrame:
    requests = inputs.reprocess_requests
    txns = inputs.premium_txns
    return corrections.book_corrections(
        requests, txns, inputs.brokers, RUN_DAY, actions
    )
