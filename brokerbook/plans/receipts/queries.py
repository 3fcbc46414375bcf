"""Queries on premium receipts, from raw lines to transactions and control reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brokerbook.jobs import receipt_transactions, receipts
from brokerbook.jobs.loader import RUN_LEDGER, run_steps
from brokerbook.operators.deliveries import RECEIPTS
from brokerbook.operators.products import PRODUCT_COLUMNS
from brokerbook.operators.receipts import (
    attribution,
    cancellation,
    events,
    reports,
    state,
)
from brokerbook.operators.receipts.history import (
    get_movements_with_duplicates,
    get_new_movements,
)
from brokerbook.plans.common import RUN_DAY, run_job_to_snapshot
from brokerbook.sources.schemas import names
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables

# The risk model trains on receipts issued before this date, since they have had time to be cancelled.
TRAINING_CUTOFF_DATE = date(2024, 9, 1)


def receipt_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all receipt files and return each movement's outcome: event, parked, or order update only."""
    outcomes_df = receipts.read_outcomes(
        run_job_to_snapshot(spark, folder, receipts.load_receipt_files)
    )
    return outcomes_df.select(
        *names(
            "row_id batch order_id event_code state released_by data_date policy_year_date period_no risk_amount"
        )
    )


def receipt_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines rejected by validation, each with its first failed check."""
    snapshot = run_job_to_snapshot(
        spark, folder, run_steps, RECEIPTS, receipts.store_quarantine
    )
    return snapshot.read(receipts.QUARANTINE).select("row_id", "batch", "reason")


def receipt_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed movements, deduplicated within each file and against earlier files."""
    return run_job_to_snapshot(
        spark, folder, run_steps, RECEIPTS, receipts.store_history
    ).read(receipts.HISTORY)


def receipt_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest movement for each receipt across all files."""
    columns = names("""
        order_id movement_no real_receipt_no movement_type status_code status_date issue_date collection_date
        total_amount collected_amount currency_code insured_name
    """)
    return _get_latest_states(spark, folder).select(*state.RECEIPT_KEY, *columns)


def receipt_order_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged order for each receipt in each file."""
    snapshot = run_job_to_snapshot(
        spark,
        folder,
        run_steps,
        RECEIPTS,
        receipts.store_history,
        receipts.stage_orders,
    )
    return snapshot.read(receipts.ORDERS)


def receipt_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each file's input lines against their load outcomes."""
    return reports.reconcile_files(Tables(spark, folder).receipt_feed)


def receipt_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's rejected, dropped and written line counts, as recorded in the run ledger by the load."""
    ledger_df = run_job_to_snapshot(spark, folder, receipts.INGEST.load).read(
        RUN_LEDGER
    )
    return ledger_df.select(
        "batch", "line_count", "rejected", "repeated", "already_seen", "written"
    )


def product_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the product, business unit and default rates for every raw line, including invalid ones."""
    tables = Tables(spark, folder)
    return state.add_receipt_product(tables.receipt_feed, tables.classifiers).select(
        "row_id", *PRODUCT_COLUMNS
    )


def receipt_broker_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's brokers and their premium shares, or the reason no broker was attributed."""
    attributed_df = attribution.attribute_events(
        _build_events(spark, folder), Tables(spark, folder).portfolio
    )
    return attributed_df.select(
        "row_id",
        "position_name",
        "event_code",
        "outcome",
        "share_pct",
        "broker_premium",
    )


def receipt_transaction_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Build the transaction for each event, with one row per broker assignment."""
    tables = Tables(spark, folder)
    events_df = attribution.assign_event_ordinals(
        attribution.enrich_events(_build_events(spark, folder), tables.classifiers)
    )
    return attribution.build_event_transactions(
        events_df, tables.portfolio, tables.brokers
    ).drop("event_digest")


def parked_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the collections still awaiting their issue movement, with amounts and age."""
    return reports.summarize_pending_collections(_build_history(spark, folder), RUN_DAY)


def receipt_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate issued but uncollected premium by modality, currency and age."""
    return reports.age_open_receipts(_get_latest_states(spark, folder), RUN_DAY)


def collection_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the delay between premium issue and collection."""
    return reports.compute_collection_delays(_build_history(spark, folder))


def receipt_cancellation_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each issued receipt's cancellation probability using a model trained on older receipts."""
    movements_df = get_movements_with_duplicates(Tables(spark, folder).receipt_feed)
    return cancellation.score_receipts(
        cancellation.issued_receipts(movements_df, TRAINING_CUTOFF_DATE)
    )


def _build_history(spark: SparkSession, folder: str) -> DataFrame:
    return get_new_movements(Tables(spark, folder).receipt_feed)


def _get_latest_states(spark: SparkSession, folder: str) -> DataFrame:
    return state.get_latest_states(
        get_movements_with_duplicates(Tables(spark, folder).receipt_feed)
    )


def _build_events(spark: SparkSession, folder: str) -> DataFrame:
    history_df = materialize(
        _build_history(spark, folder).selectExpr(*events.EVENT_FIELDS)
    )
    return events.compute_movement_outcomes(history_df).where("event_code IS NOT NULL")
