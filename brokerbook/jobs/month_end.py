"""Month-end close: produce a period's commission return, ledger export and invoices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from brokerbook.codes import SENT
from brokerbook.functions.logic import first_match, sum_or_zero
from brokerbook.jobs import invoicing, ledger, returns
from brokerbook.operators.commissions.postings import get_eligible_credits
from brokerbook.operators.invoices import CREDIT_NOTE, INVOICE
from brokerbook.operators.keyed import lookup_stored
from brokerbook.operators.payments import INFORMATIVE
from brokerbook.operators.rows import union_by_name
from brokerbook.session import side_by_side
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Snapshot, Warehouse


def close_periods(
    warehouse: Warehouse, inputs: Tables, run_day: date, period: str | None = None
) -> None:
    """Close the given period, or all periods if none is given.

    The three outputs are committed independently, so a restart produces only the missing ones. A commission return
    is rewritten if its input has been corrected since it was written.
    """
    side_by_side(
        warehouse.spark,
        lambda: returns.write_returns(warehouse, inputs, period, skip_unchanged=True),
        lambda: ledger.post_and_export(warehouse, inputs, period),
        lambda: invoicing.run_invoicing(warehouse, inputs, run_day, period),
    )


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Aggregate the record counts and amounts of the three outputs by period and currency."""
    group_cols = ("period_code", "currency")
    entries_df = union_by_name(
        [
            snapshot.read(returns.RETURN_ROWS).select(*group_cols, "credit_id"),
            ledger.read_exported_lines(snapshot).selectExpr(
                *group_cols, "amount AS posted"
            ),
            snapshot.read(invoicing.INVOICES).selectExpr(
                *group_cols, "document_class", "amount AS invoiced"
            ),
        ]
    )
    return entries_df.groupBy(*group_cols).agg(
        count("credit_id").alias("return_records"),
        count("posted").alias("postings"),
        sum_or_zero("posted").alias("posted_amount"),
        count_if(col("document_class") == INVOICE).alias("invoices"),
        count_if(col("document_class") == CREDIT_NOTE).alias("credit_notes"),
        sum_or_zero("invoiced").alias("invoiced_amount"),
    )


def reconcile_credits(snapshot: Snapshot, inputs: Tables) -> DataFrame:
    """Return each credit with its commission return, ledger and invoice status after a completed close.

    All tables have at most one row per credit and share the join key ``credit_id``, so the credits are shuffled once.
    """
    return_rows_df = snapshot.read(returns.RETURN_ROWS).where("NOT is_contra")
    exported_df = snapshot.read(ledger.POSTINGS, [SENT]).selectExpr(
        "credit_id", "'EXPORTED' AS posting"
    )
    payments_df = snapshot.read(invoicing.RECEIPT_LINES).select(
        "credit_id", "payment_id"
    )
    for table, column in (
        (invoicing.RECEIPTS, "state"),
        (invoicing.INVOICES, "invoice_ref"),
    ):
        payments_df = lookup_stored(
            payments_df,
            snapshot.read(table).select("payment_id", column),
            ["payment_id"],
        )

    credits_df = inputs.commission_credits
    for table in (
        return_rows_df.selectExpr(
            "credit_id", "if(too_wide IS NULL, 'WRITTEN', 'TOO_WIDE') AS record"
        ),
        exported_df.union(
            snapshot.read(ledger.SET_ASIDE).selectExpr("credit_id", "'SET_ASIDE'")
        ),
        get_eligible_credits(credits_df, inputs.premium_txns).selectExpr(
            "credit_id", "'EARLIER_RUN' AS unposted"
        ),
        payments_df,
    ):
        credits_df = lookup_stored(credits_df, table, ["credit_id"])
    invoice_status_rules = [
        (isnull("payment_id"), "NO_LINE"),
        (col("state") == INFORMATIVE, INFORMATIVE),
        (isnotnull("invoice_ref"), "INVOICED"),
    ]
    return credits_df.withColumn(
        "invoice_status", first_match(invoice_status_rules, "SELF_BILLED")
    ).selectExpr(
        "credit_id",
        "period_code",
        "currency",
        "coalesce(signed_amount, amount) AS commission",
        "coalesce(record, 'EXCLUDED') AS return_status",
        "coalesce(posting, unposted, 'EXCLUDED') AS ledger_status",
        "invoice_status",
        "payment_id",
        "invoice_ref",
    )
