"""Create bookings from requests to correct a transaction's broker or rate.

Transactions in the open month are restated in place. Closed months are immutable, so a credited transaction
is reversed and rebooked, and an uncredited one is only rebooked.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    nullifzero,
    overlay,
    substring,
    when,
)

from brokerbook.codes import (
    COLLECTED,
    COLLECTION_CANCELLED,
    ISSUE_CANCELLED,
    ISSUED,
    PENDING,
    TXN_SENT,
)
from brokerbook.functions.keys import find_assignment
from brokerbook.functions.logic import decode, sum_or_zero
from brokerbook.functions.measures import EVENT_CODES_BY_MEASURE, signed_amount
from brokerbook.operators.keyed import flag_matching, lookup, semi_join, without
from brokerbook.operators.rows import union_by_name
from brokerbook.operators.transactions import fill_risk_codes, join_transaction_columns
from brokerbook.sources.schemas import names

# Suffixes of a request's kind: credited, not credited, loaded without broker, loaded without portfolio.
CREDITED_SUFFIX = "-CRED"
UNCREDITED = "-TXN"
NO_BROKER_SUFFIX = "-SINMED"
NO_PORTFOLIO_SUFFIX = "-NOCAR"

REVERSAL = "REVERSAL"
REBOOKING = "REBOOKING"
RESTATEMENT = "RESTATEMENT"
ASSIGNMENT = "ASSIGNMENT"
REPLAY = "REPLAY"
UNMATCHED = "UNMATCHED"
BOOKING_ACTIONS = (REVERSAL, REBOOKING, RESTATEMENT, ASSIGNMENT)

# The event code, movement type and status that reverse each event.
EVENT_COLUMNS = ("event_code", "movement_type", "status_code")
REVERSAL_EVENTS = {
    ISSUED: (ISSUE_CANCELLED, "12", "23"),
    COLLECTED: (COLLECTION_CANCELLED, "60", "21"),
    COLLECTION_CANCELLED: (COLLECTED, "13", "22"),
    ISSUE_CANCELLED: (ISSUED, "15", "21"),
}

BOOKING_COLUMNS = names("""
    order_id line_no subline event_code movement_type status_code amount compensation_date position_name
    broker_share special_rate receipt_type receipt_type_desc case_code
""")
RISK_COLUMNS = ("guarantee_code", "risk_account")


def reversal_value(col_name: str) -> Column:
    """Return the reversing event's value for one of ``EVENT_COLUMNS``, as a string. Unmapped events keep their value."""
    mapping = {
        event: reversal[EVENT_COLUMNS.index(col_name)]
        for event, reversal in REVERSAL_EVENTS.items()
    }
    return decode("event_code", mapping, default=col(col_name).cast("string"))


def get_pending_requests(
    requests: DataFrame, kind_suffix: str | None = None
) -> DataFrame:
    """Return the pending requests, optionally only those whose ``kind`` ends with ``kind_suffix``."""
    pending = requests.where(col("status") == PENDING)
    return pending.where(col("kind").endswith(kind_suffix)) if kind_suffix else pending


def book_corrections(
    requests: DataFrame,
    txns: DataFrame,
    brokers: DataFrame | None,
    run_date: date,
    actions: Collection[str] = BOOKING_ACTIONS,
) -> DataFrame:
    """Build one booking per pending request and applicable ``action``, using a single join to the transactions.

    Reversals keep the original broker, so ``brokers`` may be None only when booking reversals alone.
    """
    txn_cols = names("""
        order_id line_no subline amount compensation_date receipt_type receipt_type_desc currency_code risk_code
        assignments
    """)
    rows = join_transaction_columns(
        get_pending_requests(requests), txns, *txn_cols, *EVENT_COLUMNS, *RISK_COLUMNS
    )
    if brokers is None:
        rows = rows.withColumn("new_broker_exists", lit(False))
    else:
        rows = flag_matching(
            rows, brokers, {"position_name": "new_position_name"}, "new_broker_exists"
        )
    rows = fill_risk_codes(rows).withColumn(
        "assignment", find_assignment("position_name")
    )

    action_exprs = [
        when(condition, action)
        for action, condition in _action_conditions(run_date).items()
        if action in actions
    ]
    rows = rows.withColumn("action", explode(array(*action_exprs))).where(
        "action IS NOT NULL"
    )
    bookings = rows.withColumns(_booking_values())
    return bookings.selectExpr(
        "request_id", "action", *BOOKING_COLUMNS, *RISK_COLUMNS, "currency_code", "kind"
    )


def _action_conditions(run_date: date) -> dict[str, Column]:
    kind = col("kind")
    has_assignment = isnotnull("assignment")
    is_correction = has_assignment & (
        kind.endswith(CREDITED_SUFFIX) | kind.endswith(UNCREDITED)
    )
    is_closed_month = col("compensation_date") < run_date.replace(day=1)
    return {
        REVERSAL: has_assignment & kind.endswith(CREDITED_SUFFIX) & is_closed_month,
        REBOOKING: is_correction & is_closed_month,
        RESTATEMENT: is_correction & ~is_closed_month,
        ASSIGNMENT: kind.endswith(NO_BROKER_SUFFIX) & col("new_broker_exists"),
    }


def _booking_values() -> dict[str, Column]:
    action = col("action")
    is_reversal = action == REVERSAL
    # A reversal and its rebooking coexist with the original transaction, so each needs a distinct subline.
    needs_new_subline = col("kind").endswith(CREDITED_SUFFIX) & action.isin(
        REVERSAL, REBOOKING
    )
    subline = overlay(
        substring("subline", 1, 13), when(is_reversal, "9").otherwise("8"), 8
    )
    description = concat(
        "receipt_type_desc",
        lit(" - "),
        "new_receipt_desc",
        when(is_reversal, " NEGATIVO").otherwise(""),
    )
    overrides = {
        "subline": when(needs_new_subline, subline),
        "receipt_type": when(needs_new_subline, col("new_receipt_type")),
        "receipt_type_desc": when(needs_new_subline, description),
        "compensation_date": when(action != RESTATEMENT, col("new_date")),
        "position_name": when(
            ~is_reversal & col("new_broker_exists"), col("new_position_name")
        ),
    }
    overrides |= {
        name: when(is_reversal, reversal_value(name)) for name in EVENT_COLUMNS
    }

    existing_share = when(action != ASSIGNMENT, nullifzero("assignment.broker_share"))
    return {
        name: override.otherwise(col(name)) for name, override in overrides.items()
    } | {
        "broker_share": coalesce(existing_share, lit(1).cast("decimal(7,4)")),
        "special_rate": when(is_reversal, col("old_rate")).otherwise(col("new_rate")),
    }


def get_lines_for_replay(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all raw lines of the operations referenced by pending replay requests.

    Lines of other operations do not affect whether the requested lines count as new.
    """
    requested_lines = semi_join(
        lines,
        get_pending_requests(requests, NO_PORTFOLIO_SUFFIX),
        {"feed_row_id": "row_id"},
    )
    return semi_join(lines, requested_lines, ["operation_code"])


def movements_to_replay(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per receipt movement referenced by pending replay requests, with its ``request_count``."""
    grouped_requests = get_pending_requests(requests, NO_PORTFOLIO_SUFFIX).groupBy(
        "feed_row_id"
    )
    return lookup(
        history,
        grouped_requests.agg(count("*").alias("request_count")),
        {"feed_row_id": "row_id"},
        "inner",
    )


def match_replay_requests(requests: DataFrame, movements: DataFrame) -> DataFrame:
    """Inner-join pending replay requests to the movements they reference, dropping unmatched requests."""
    replay_requests = get_pending_requests(requests, NO_PORTFOLIO_SUFFIX).selectExpr(
        "request_id", "feed_row_id AS row_id"
    )
    return lookup(replay_requests, movements, ["row_id"], "inner")


def get_unbooked_outcomes(
    requests: DataFrame, bookings: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return the ``action`` of every pending request that produced no booking: REPLAY or UNMATCHED."""
    replays = match_replay_requests(requests, movements).select(
        "request_id", lit(REPLAY).alias("action")
    )
    handled = union_by_name([bookings.select("request_id"), replays])
    unmatched = without(get_pending_requests(requests), handled, ["request_id"])
    return replays.union(unmatched.select("request_id", lit(UNMATCHED)))


def release_orphan_transactions(txns: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the transactions whose missing broker is supplied by a pending request, marked as sent."""
    matched_txns = semi_join(
        txns, get_pending_requests(requests, NO_BROKER_SUFFIX), ["txn_id"]
    )
    return matched_txns.withColumn("stage_status", lit(TXN_SENT))


def compute_net_effect(bookings: DataFrame) -> DataFrame:
    """Compute the net premium change from reversals and their rebookings, per broker and currency."""
    action = col("action")
    paired_bookings = bookings.where(
        col("kind").endswith(CREDITED_SUFFIX) & action.isin(REVERSAL, REBOOKING)
    )
    premium = expr("CAST(amount * broker_share AS decimal(20,2))")
    return paired_bookings.groupBy("position_name", "currency_code").agg(
        count_if(action == REVERSAL).alias("reversals"),
        count_if(action == REBOOKING).alias("rebookings"),
        *(
            sum_or_zero(signed_amount(measure, premium)).alias(f"{measure}_change")
            for measure in EVENT_CODES_BY_MEASURE
        ),
    )
