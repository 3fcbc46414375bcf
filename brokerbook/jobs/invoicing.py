"""Generate receipts, traced receipt lines and numbered invoices from broker payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from brokerbook.codes import SENT
from brokerbook.jobs.stage import next_batch_name
from brokerbook.operators import invoices, payments
from brokerbook.operators.keyed import upsert, without
from brokerbook.operators.transactions import filter_by_period
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import COMPACT, Table, Transaction, Warehouse

RECEIPTS = Table("payment_receipts")
RECEIPT_LINES = Table("payment_receipt_lines", options=COMPACT)
INVOICES = Table("invoices")
INVOICE_LINES = Table("invoice_lines")
COUNTERS = Table("invoice_counters")
SETTLED_ORDERS = Table("settled_orders", slice_by="batch")


def run_invoicing(
    warehouse: Warehouse,
    inputs: Tables,
    run_day: date,
    period: str | None = None,
    *,
    update_orders: bool = False,
) -> None:
    """Create receipts and invoices for new payments in one period, or in all periods.

    Receipts, invoices and counters are committed atomically, so an interruption cannot skip an invoice number or
    invoice a payment twice. With ``update_orders``, the paid orders are also restaged as settled.
    """
    with warehouse.transaction() as txn:
        receipts_df = build_new_receipts(txn, inputs, period)
        traced_df = payments.build_traced_lines(
            receipts_df,
            inputs.payment_trace,
            inputs.commission_credits,
            inputs.premium_txns,
        )
        lines_future = txn.in_background(
            lambda: payments.add_placeholder_lines(traced_df, receipts_df)
        )
        issue_invoices(txn, inputs, receipts_df, run_day)
        txn.append(RECEIPT_LINES, lines_future.result())
        if update_orders:
            stage_settled_orders(txn, inputs, lines_future.result(), run_day)


def build_new_receipts(
    txn: Transaction, inputs: Tables, period: str | None = None
) -> DataFrame:
    """Build receipts for payments that do not have one yet."""
    payable_df = filter_by_period(
        payments.build_payable_receipts(
            inputs.payment_trace, inputs.brokers, inputs.classifiers
        ),
        period,
    )
    if txn.has(RECEIPTS):
        payable_df = payable_df.join(
            filter_by_period(txn.read(RECEIPTS), period), "payment_id", "left_anti"
        )
    return materialize(payable_df)


def issue_invoices(
    txn: Transaction, inputs: Tables, receipts_df: DataFrame, run_day: date
) -> None:
    """Write the receipts, their invoices and the updated counters.

    Persisted counters take precedence over the initial values in the brokers table.
    """
    counters_df = invoices.get_initial_counters(inputs.brokers)
    if txn.has(COUNTERS):
        counters_df = upsert(
            counters_df, txn.read(COUNTERS).drop("issued"), invoices.SERIES_KEY
        )
    txn.append(
        RECEIPTS,
        receipts_df.withColumn(
            "state", when(invoices.needs_invoice(), SENT).otherwise(col("state"))
        ),
    )
    txn.overwrite(
        COUNTERS, invoices.advance_counters(receipts_df, counters_df, run_day)
    )
    txn.append(INVOICES, invoices.number_invoices(receipts_df, counters_df, run_day))


def stage_settled_orders(
    txn: Transaction, inputs: Tables, receipt_lines_df: DataFrame, run_day: date
) -> None:
    """Stage the orders paid by the receipt lines as a single batch."""
    batch = next_batch_name(txn, SETTLED_ORDERS, "SETTLED", run_day)
    orders_df = payments.settle_orders(receipt_lines_df, inputs.premium_txns, run_day)
    txn.append(SETTLED_ORDERS, orders_df.withColumn("batch", lit(batch)), [batch])


def write_invoice_lines(warehouse: Warehouse) -> None:
    """Write accounting lines for every invoice that does not have any yet."""
    with warehouse.transaction() as txn:
        invoices_without_lines_df = without(
            txn.read(INVOICES), txn.read_or(INVOICE_LINES), ["payment_id"]
        )
        txn.append(
            INVOICE_LINES,
            invoices.build_accounting_lines(
                invoices_without_lines_df, txn.read(RECEIPT_LINES)
            ),
        )
