"""Invoices issued on brokers' behalf, numbered without gaps in one series per broker, entity and year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    when,
    zeroifnull,
)

from brokerbook.codes import PENDING
from brokerbook.functions.logic import decode, is_true
from brokerbook.functions.text import zero_pad
from brokerbook.operators.brokers import deduplicate_brokers_by_name
from brokerbook.operators.keyed import first_per_key, lookup
from brokerbook.operators.numbering import number_rows
from brokerbook.operators.payments import INVOICE_DETAIL_COLUMNS
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.schemas import names

SERIES_KEY = ("position_name", "entity", "fiscal_year")

# Entity digit in the invoice references of a new series; unlisted entities default to 0.
ENTITY_DIGITS = {"CE14": 9}

# Accounting code pairs: (amount owed to the broker, amount owed by the broker).
INVOICE, CREDIT_NOTE = DOCUMENT_CLASSES = ("KR", "KG")
VENDOR_POSTING_KEYS = ("31", "21")
EXPENSE_POSTING_KEYS = ("40", "50")

INVOICE_COLUMNS = names("""
    payment_id invoice_ref invoice_number invoice_date position_name entity vendor_code amount currency
    document_class posting_key pay_terms
""")
DETAIL_COLUMNS = names("""
    payment_id line_no invoice_ref position_name entity vendor_code cost_centre line_kind credit_id order_id
    policy_no receipt_no bond_code amount currency posting_key
""")


def get_initial_counters(brokers: DataFrame) -> DataFrame:
    """Return the last invoice number and entity digit of each series from the broker directory."""
    counter_arrays = deduplicate_brokers_by_name(brokers, "invoice_counters")
    exploded = counter_arrays.selectExpr(
        "position_name", "posexplode(invoice_counters) AS (place, counter)"
    )
    complete_counters = exploded.selectExpr(
        "position_name", "place", "counter.*"
    ).dropna()
    last_number = col("last_number").cast("bigint").alias("last_number")
    return first_per_key(
        complete_counters, SERIES_KEY, ["place"], ["entity_digit", last_number]
    )


def needs_invoice() -> Column:
    """Return whether a receipt needs an invoice: it is payable and the broker does not issue their own."""
    return (col("state") == PENDING) & ~is_true("self_billing")


def number_invoices(
    receipts: DataFrame, counters: DataFrame, run_date: date
) -> DataFrame:
    """Build an invoice or credit note for each receipt that needs one, continuing its series in period order."""
    due_receipts = number_rows(
        _get_due_receipts(receipts, run_date),
        SERIES_KEY,
        ["period_code", "payment_id"],
        "place",
    )
    joined = lookup(
        due_receipts,
        counters.select(*SERIES_KEY, "entity_digit", "last_number"),
        SERIES_KEY,
        match_nulls=True,
    )
    invoice_number = zeroifnull("last_number") + col("place")
    invoice_cols = {
        "invoice_number": invoice_number,
        "invoice_ref": concat(
            lit(f"{run_date:%y}"),
            _entity_digit(),
            zero_pad(invoice_number.cast("string"), 5),
        ),
        "invoice_date": lit(run_date),
        "document_class": _posting_key_by_sign(DOCUMENT_CLASSES),
        "posting_key": _posting_key_by_sign(VENDOR_POSTING_KEYS),
    }
    return joined.withColumns(invoice_cols).selectExpr(
        *INVOICE_COLUMNS, "period_code", "concept", *INVOICE_DETAIL_COLUMNS
    )


def advance_counters(
    receipts: DataFrame, counters: DataFrame, run_date: date
) -> DataFrame:
    """Return the counters after invoicing the receipts, with the number of invoices ``issued`` in this run."""
    due_receipts = _get_due_receipts(receipts, run_date).select(
        *SERIES_KEY, "payment_id"
    )
    by_series = union_by_name([counters, due_receipts]).groupBy(*SERIES_KEY)
    updated_counters = by_series.agg(
        F.max("entity_digit").alias("entity_digit"),
        (zeroifnull(F.max("last_number")) + count("payment_id")).alias("last_number"),
        count("payment_id").alias("issued"),
    )
    return updated_counters.withColumn("entity_digit", _entity_digit())


def build_accounting_lines(invoices: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Build the numbered expense lines of each invoice, which sum to the invoice amount.

    There is one COMMISSION line per traced credit. Any remainder, such as a carried-over balance,
    goes on a final BALANCE line. The cost centre combines the entity and the broker's territory.
    """
    commissions = receipt_lines.where("credit_id IS NOT NULL").withColumn(
        "line_kind", lit("COMMISSION")
    )
    traced_totals = commissions.groupBy("payment_id").agg(
        F.sum("amount").alias("traced")
    )
    balances = (
        lookup(invoices, traced_totals, ["payment_id"])
        .where("traced IS NULL OR coalesce(amount, 0) != traced")
        .selectExpr(
            "payment_id",
            "coalesce(amount, 0) - coalesce(traced, 0) AS amount",
            "'BALANCE' AS line_kind",
        )
    )
    cost_centre = concat_ws(
        "-", "entity", zero_pad(coalesce("territory_code", lit("0")), 3)
    )
    headers = invoices.select(
        *names("payment_id invoice_ref position_name entity vendor_code currency"),
        cost_centre.alias("cost_centre"),
    )
    lines = lookup(
        union_by_name([commissions, balances]), headers, ["payment_id"], "inner"
    )
    numbered = number_rows(
        lines, ["payment_id"], [asc_nulls_last("credit_id")], "line_no"
    )
    return numbered.withColumn(
        "posting_key", _posting_key_by_sign(EXPENSE_POSTING_KEYS)
    ).selectExpr(*DETAIL_COLUMNS)


def _get_due_receipts(receipts: DataFrame, run_date: date) -> DataFrame:
    return receipts.where(needs_invoice()).withColumn("fiscal_year", lit(run_date.year))


def _entity_digit() -> Column:
    return coalesce("entity_digit", decode("entity", ENTITY_DIGITS, default=0))


def _posting_key_by_sign(codes: tuple[str, str]) -> Column:
    return when(col("amount") >= 0, codes[0]).otherwise(codes[1])
