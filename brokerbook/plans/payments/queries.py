"""Queries on broker payments, from the calculator's payment trace to numbered invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerbook.jobs import invoicing
from brokerbook.operators import payments
from brokerbook.operators.invoices import INVOICE_COLUMNS
from brokerbook.plans.common import RUN_DAY, run_change_to_snapshot, run_job_to_snapshot
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables


def invoice_run(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice the unreceipted payments of all periods and return the invoices and credit notes."""
    return (
        run_job_to_snapshot(spark, folder, invoicing.run_invoicing, RUN_DAY)
        .read(invoicing.INVOICES)
        .select(*INVOICE_COLUMNS)
    )


def payment_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a receipt for each unreceipted payment, with its vendor code, paying entity and payment terms."""
    return _build_receipts(Tables(spark, folder)).select(*payments.RECEIPT_COLUMNS)


def payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credits and orders paid by each new receipt, or a placeholder line if none match."""
    tables = Tables(spark, folder)
    receipts_df = materialize(_build_receipts(tables))
    return payments.add_placeholder_lines(
        _build_traced_lines(tables, receipts_df), receipts_df
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each payable receipt's amount against the sum of its traced lines."""
    tables = Tables(spark, folder)
    receipts_df = materialize(_build_receipts(tables))
    return payments.reconcile_receipts(
        receipts_df, _build_traced_lines(tables, receipts_df)
    )


def credit_payment_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each commission credit to its final payment, if any."""
    tables = Tables(spark, folder)
    return payments.resolve_final_payments(
        tables.commission_credits, tables.payment_trace
    )


def _build_receipts(tables: Tables) -> DataFrame:
    return payments.build_payable_receipts(
        tables.payment_trace, tables.brokers, tables.classifiers
    )


def _build_traced_lines(tables: Tables, receipts_df: DataFrame) -> DataFrame:
    return payments.build_traced_lines(
        receipts_df,
        tables.payment_trace,
        tables.commission_credits,
        tables.premium_txns,
    )
