"""Derive premium events from receipt movements.

A collection can be reported before its receipt is issued. Commission must not be paid on it yet, so it
is parked until an issue for the same operation and risk arrives, and is then booked with that issue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    isnotnull,
    lit,
    nvl2,
    sort_array,
    struct,
    when,
)

from brokerbook.codes import (
    COLLECTED,
    COLLECTION_CANCELLED,
    ISSUE_CANCELLED,
    ISSUED,
    PART_COLLECTED,
    TXN_SENT,
)
from brokerbook.functions.keys import order_id
from brokerbook.functions.logic import first_match
from brokerbook.operators.keyed import first_per_key, lookup
from brokerbook.sources.schemas import names

# The (movement type, status) pairs that map to each event.
EVENT_RULES = {
    ISSUED: [(15, 21), (15, 22), (21, 21), (51, 21), (70, 21)],
    COLLECTED: [(13, 22)],
    PART_COLLECTED: [(16, 24)],
    ISSUE_CANCELLED: [(12, 23), (53, 23), (55, 23), (62, 11)],
    COLLECTION_CANCELLED: [(60, 21)],
}
EARLY_COLLECTION = (13, 12)
RELEASING_ISSUE = (15, 22)

# States of movements that produce no event: waiting for their issue, or updating only their order.
PARKED = "PTE_EMIS"
ORDER_ONLY_STATE = "ENV_ORDER"

RELEASE_KEY = ("operation_code", "risk_code")
COLUMNS_FROM_ISSUE = ("batch", "order_id", "data_date", "policy_year_date", "period_no")

# The history columns carried over to events.
EVENT_FIELDS = names("""
    row_id batch operation_code bond_code receipt_no real_receipt_no movement_no movement_type status_code
    risk_code levy_code guarantee_code data_date movement_date issue_date policy_year_date period_no
    risk_amount currency_code fx_rate company_code country_code receipt_type
""")


def matches_type_and_status(*pairs: tuple[int, int]) -> Column:
    """Return whether the row's movement type and status match one of the pairs."""
    return expr(
        " OR ".join(
            f"movement_type = {movement_type} AND status_code = {status}"
            for movement_type, status in pairs
        )
    )


def compute_direct_outcomes(history: DataFrame) -> DataFrame:
    """Compute the outcome of every movement except early collections. Requires no shuffle."""
    event_code = first_match(
        (matches_type_and_status(*pairs), code) for code, pairs in EVENT_RULES.items()
    )
    movements = _add_order_id(
        history.where(~matches_type_and_status(EARLY_COLLECTION))
    ).withColumn("event_code", event_code)
    state = nvl2("event_code", lit(TXN_SENT), lit(ORDER_ONLY_STATE))
    return movements.withColumns(
        {"state": state, "released_by": lit(None).cast("bigint")}
    )


def release_collections(history: DataFrame) -> DataFrame:
    """Mark each early collection as released by the first issue in the same or a later file, or else as parked."""
    early_collections = _add_order_id(
        history.where(matches_type_and_status(EARLY_COLLECTION))
    )
    eligible_issues = F.filter("issues", lambda issue: issue["batch"] >= col("batch"))
    with_issue = lookup(
        early_collections, _get_first_issues(history), RELEASE_KEY
    ).withColumn("issue", get(eligible_issues, 0))
    outcome_columns = {
        name: nvl2("issue", f"issue.{name}", name) for name in COLUMNS_FROM_ISSUE
    } | {
        "event_code": when(isnotnull("issue"), COLLECTED),
        "state": nvl2("issue", lit(TXN_SENT), lit(PARKED)),
        "released_by": col("issue.row_id"),
    }
    return with_issue.withColumns(outcome_columns).drop("issues", "issue")


def compute_movement_outcomes(history: DataFrame) -> DataFrame:
    """Return every movement with its ``order_id``, ``event_code``, ``state`` and ``released_by``.

    ``batch`` is the file in which the movement is booked and ``arrived_in`` is its source file. ``history``
    is read three times, so pass a stored or checkpointed DataFrame.
    """
    return compute_direct_outcomes(history).unionByName(release_collections(history))


def _add_order_id(history: DataFrame) -> DataFrame:
    movements = history.selectExpr(*EVENT_FIELDS, "batch AS arrived_in")
    return movements.withColumn("order_id", order_id("operation_code", "receipt_no"))


def _get_first_issues(history: DataFrame) -> DataFrame:
    """Collect each file's first releasing issue into a sorted array per operation and risk.

    The array has at most one entry per file, so it stays small even for a hot key.
    """
    issues = _add_order_id(history.where(matches_type_and_status(RELEASING_ISSUE)))
    sort_columns = ["bond_code", "receipt_no", "movement_no", "row_id"]
    issue_struct = struct(*COLUMNS_FROM_ISSUE, "row_id").alias("issue")
    first_issues = first_per_key(
        issues, [*RELEASE_KEY, "batch"], sort_columns, [issue_struct]
    )
    return first_issues.groupBy(*RELEASE_KEY).agg(
        sort_array(collect_list("issue")).alias("issues")
    )
