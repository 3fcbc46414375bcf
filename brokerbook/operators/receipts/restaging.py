"""Restage transactions when a reload changes the events of their source file.

An unsent transaction is rebuilt or dropped. A transaction already sent to the calculator keeps its key and its
brokers: it is restated if its values differ, and reversed if its event no longer exists. Until the correction is
published, ``booking`` holds the correction type and ``sent`` holds the values last sent to the calculator. Later
reloads are compared with those values, so they can update or cancel the pending correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    overlay,
    when,
)

from brokerbook.codes import PENDING, TXN_SENT
from brokerbook.functions.logic import first_match, is_true
from brokerbook.operators.corrections import (
    EVENT_COLUMNS,
    RESTATEMENT,
    REVERSAL,
    reversal_value,
)
from brokerbook.operators.pairing import pair_rows
from brokerbook.operators.receipts.attribution import NO_PORTFOLIO, TRANSACTION_COLUMNS
from brokerbook.operators.receipts.history import MOVEMENT_KEY
from brokerbook.sources.schemas import names

# Reload actions: the first three apply to unsent transactions, the last two to sent ones.
ADDED = "ADDED"
REPLACED = "REPLACED"
WITHDRAWN = "WITHDRAWN"
RESTATED = "RESTATED"
REVERSED = "REVERSED"

# An event's source line key, its natural key across deliveries, and its mutable columns.
SOURCE_LINE_KEY = ("row_id", "released_by")
EVENT_NATURAL_KEY = ("order_id", "line_no", "event_type", "event_code", *MOVEMENT_KEY)
COMPARISON_COLUMNS = ("amount", "event_digest")
VALUE_COLUMNS = COMPARISON_COLUMNS + names("""
    currency fx_rate compensation_date issue_date policy_year_date product_id business_unit real_receipt_no
    status_code receipt_type company_code country_code
""")


def add_staging_columns(txns: DataFrame) -> DataFrame:
    """Add null ``booking`` and ``sent`` columns to transactions that are not corrections."""
    null_columns = {
        "booking": lit(None).cast("string"),
        "sent": when(lit(False), F.struct(*VALUE_COLUMNS)),
    }
    return txns.withColumns(null_columns)


def is_reversal() -> Column:
    """Check whether a staged row is a pending or published reversal, which is retained only to prevent key reuse."""
    return col("booking").eqNullSafe(REVERSAL)


def join_staged_with_events(
    staged: DataFrame, events: DataFrame, stable_line_ids: bool
) -> DataFrame:
    """Pair each staged transaction (``old``) with its enriched event (``new``), if that event still exists.

    With ``stable_line_ids``, events must match on their source lines. Otherwise a redelivered file may carry a
    movement on a different line, so the remaining rows are matched by movement: unchanged rows first, then the rest.
    """
    active_txns = staged.where(~is_reversal() | (col("stage_status") == PENDING))
    fallback_keys = (
        []
        if stable_line_ids
        else [EVENT_NATURAL_KEY + COMPARISON_COLUMNS, EVENT_NATURAL_KEY]
    )
    pairs = pair_rows(
        active_txns,
        events,
        EVENT_NATURAL_KEY + SOURCE_LINE_KEY,
        *fallback_keys,
        first_is_unique=True,
    )
    sent_values = when(
        col("old.stage_status") == TXN_SENT, _fields("old", VALUE_COLUMNS)
    )
    return pairs.withColumn("sent", coalesce(sent_values, "old.sent"))


def get_unsent_events(pairs: DataFrame) -> DataFrame:
    """Return the events whose transactions can be rebuilt, preserving the ``ordinal`` of any previous transaction."""
    return pairs.where("sent IS NULL AND new IS NOT NULL").select(
        "new.*", "old.ordinal"
    )


def restage_sent_transactions(pairs: DataFrame) -> DataFrame:
    """Return the staging rows of sent transactions, resetting those that need a correction to pending."""
    booking = first_match(
        [(isnull("new"), REVERSAL), (_content_differs("sent", "new"), RESTATEMENT)]
    )
    sent_pairs = pairs.where("sent IS NOT NULL").withColumn("booking", booking)
    templates = dict.fromkeys(
        VALUE_COLUMNS, f"if(booking = '{RESTATEMENT}', new.{{0}}, sent.{{0}})"
    )
    templates |= dict.fromkeys(
        ("batch", *SOURCE_LINE_KEY), "nvl2(new, new.{0}, old.{0})"
    )
    templates["stage_status"] = f"nvl2(booking, '{PENDING}', '{TXN_SENT}')"
    columns = (
        expr(templates.get(name, "old.{0}").format(name)).alias(name)
        for name in TRANSACTION_COLUMNS
    )
    return sent_pairs.select(
        *columns, "booking", expr("nvl2(booking, sent, NULL) AS sent")
    )


def list_changes(pairs: DataFrame, rebuilt_txns: DataFrame) -> DataFrame:
    """Return one row per changed transaction with its ``action``, given the transactions that were rebuilt.

    An event without a portfolio has no transaction, so it is treated as absent.
    """
    no_portfolio_ids = rebuilt_txns.where(col("stage_status") == NO_PORTFOLIO).select(
        col("row_id").alias("uncovered")
    )
    joined = pairs.join(
        no_portfolio_ids,
        coalesce("new.row_id", "old.row_id") == col("uncovered"),
        "left",
    )
    has_old = is_true(col("old.stage_status") != NO_PORTFOLIO) & ~col(
        "old.booking"
    ).eqNullSafe(REVERSAL)
    has_new = expr("new IS NOT NULL AND uncovered IS NULL")
    is_sent = isnotnull("sent")
    rules = [
        (~has_old & has_new, ADDED),
        (has_old & ~has_new, when(is_sent, REVERSED).otherwise(WITHDRAWN)),
        (
            has_old & _content_differs("old", "new"),
            when(is_sent, RESTATED).otherwise(REPLACED),
        ),
    ]
    id_columns = (*SOURCE_LINE_KEY, "batch", "order_id", "event_code")
    changes = joined.select(
        *(
            when(has_new, col(f"new.{name}")).otherwise(col(f"old.{name}")).alias(name)
            for name in id_columns
        ),
        first_match(rules).alias("action"),
        when(has_old, col("old.amount")).alias("old_amount"),
        when(has_new, col("new.amount")).alias("new_amount"),
    )
    event_code = when(
        col("action") == REVERSED, reversal_value("event_code")
    ).otherwise(col("event_code"))
    columns = (
        *SOURCE_LINE_KEY,
        "batch",
        "order_id",
        "action",
        event_code.alias("event_code"),
        "old_amount",
        "new_amount",
    )
    return changes.where("action IS NOT NULL").select(*columns)


def to_booking_rows(pending: DataFrame) -> DataFrame:
    """Convert pending transactions or assignments to the calculator's input format.

    A reversal coexists with its original, so it is booked as the opposite event under a separate subline whose
    movement type starts with 9. A corrected transaction also includes its ``replaced_amount``.
    """
    reversal_columns = {
        name: reversal_value(name).cast(data_type)
        for name, data_type in pending.dtypes
        if name in EVENT_COLUMNS
    }
    reversal_columns["subline"] = overlay("subline", lit("9"), length("risk_code") + 1)
    booking_columns = {
        name: when(is_reversal(), value).otherwise(col(name))
        for name, value in reversal_columns.items()
    }
    if "sent" in pending.columns:
        booking_columns["replaced_amount"] = col("sent.amount")
    return pending.withColumns(booking_columns).drop(
        "stage_status", "sent", "event_digest"
    )


def _fields(struct: str, fields: tuple[str, ...]) -> Column:
    return F.struct(*(f"{struct}.{name}" for name in fields))


def _content_differs(left: str, right: str) -> Column:
    return _fields(left, COMPARISON_COLUMNS) != _fields(right, COMPARISON_COLUMNS)
