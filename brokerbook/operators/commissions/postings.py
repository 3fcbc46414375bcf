"""Convert commissions to ledger postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, when

from brokerbook.functions.casts import day_text
from brokerbook.functions.keys import extract_modality
from brokerbook.functions.text import empty_to_null, zero_pad
from brokerbook.operators.brokers import with_broker_by_id
from brokerbook.operators.classifiers import with_country, with_ledger_entity
from brokerbook.operators.commissions.facts import filter_premium_commissions
from brokerbook.operators.key_filter import lookup_some
from brokerbook.operators.keyed import lookup
from brokerbook.operators.transactions import join_transaction_columns
from brokerbook.sources.schemas import names
from brokerbook.sources.scratch import materialize

# The movement types posted to the ledger, and the receipt statuses it treats as collected.
POSTED_MOVEMENT_TYPES = ("12", "13", "15", "21", "55", "60", "61", "62", "70")
COLLECTED_STATUSES = ("12", "22")

TXN_LINE_KEY = ("order_id", "line_no", "subline")
POSTING_COLUMNS = names("""
    credit_id period_code run_no entity country posting_date movement_type status_flag premium_flag risk_code
    person_type broker_type modality policy_no receipt_no currency amount host_id tax_id
""")

# The fields of the ledger file, in order, and the marker that identifies this system as the source of a line.
FILE_FIELDS = names("""
    entity country posting_date document_date reference movement_type status_flag premium_flag risk_code
    person_type broker_type modality policy_no receipt_no invoice_no currency amount host_id tax_id
""")
FILE_MARKER = "BROKER COMMISSIONS"


def get_eligible_credits(
    credits: DataFrame, txns: DataFrame, *txn_columns: str
) -> DataFrame:
    """Return the commissions eligible for posting to the ledger, joined with ``txn_columns``."""
    postable_txns = txns.where(col("movement_type").isin(*POSTED_MOVEMENT_TYPES)).where(
        "skip_ledger IS NOT TRUE"
    )
    commissions = filter_premium_commissions(credits).where("amount != 0")
    credit_cols = names(
        "credit_id txn_id position_id period_code run_no amount currency"
    )
    return join_transaction_columns(
        commissions.select(*credit_cols), postable_txns, *txn_columns
    )


def build_postings(
    credits: DataFrame,
    txns: DataFrame,
    brokers: DataFrame,
    classifiers: DataFrame,
    *,
    bypass: bool = False,
) -> DataFrame:
    """Build one posting per commission, skipping transaction lines posted by an earlier run of the period.

    With ``bypass``, lines that appear in several runs are materialized eagerly and all other credits skip the join.
    """
    detail_cols = names("""
        compensation_date movement_type status_code risk_code policy_no real_receipt_no company_code country_code
    """)
    eligible = materialize(
        get_eligible_credits(credits, txns, *TXN_LINE_KEY, *detail_cols)
    )

    line_key = ["period_code", *TXN_LINE_KEY]
    run_ranges = eligible.groupBy(*line_key).agg(
        F.min("run_no").alias("first_run"), F.max("run_no").alias("last_run")
    )
    join_fn = lookup_some if bypass else lookup
    rows = join_fn(eligible, run_ranges.where("first_run < last_run"), line_key).where(
        "(run_no > first_run) IS NOT TRUE"
    )

    rows = with_broker_by_id(
        rows, brokers, "person_type", "broker_type", "host_id", "tax_id"
    )
    rows = with_ledger_entity(with_country(rows, classifiers), classifiers)
    ledger_cols = {
        "country": col("country_iso"),
        "posting_date": day_text("compensation_date"),
        "status_flag": when(
            col("status_code").isin(*COLLECTED_STATUSES), "X"
        ).otherwise("Y"),
        "premium_flag": when(col("amount") > 0, "P").otherwise("E"),
        "modality": extract_modality("order_id"),
        "policy_no": zero_pad("policy_no", 8),
        "receipt_no": zero_pad(coalesce("real_receipt_no", lit("0")), 6),
        "amount": col("amount").cast("decimal(15,2)"),
    }
    return rows.withColumns(ledger_cols).selectExpr(*POSTING_COLUMNS)


def null_column_names() -> Column:
    """Return the names of a posting's null columns, or null if there are none. The ledger requires every column."""
    return empty_to_null(
        concat_ws(", ", *(when(isnull(name), name) for name in POSTING_COLUMNS))
    )


def with_file_fields(postings: DataFrame) -> DataFrame:
    """Add the fields specific to the ledger file. ``invoice_no`` is empty because posting precedes invoicing."""
    return postings.withColumns(
        {
            "document_date": col("posting_date"),
            "reference": lit(FILE_MARKER),
            "invoice_no": lit(""),
        }
    )
