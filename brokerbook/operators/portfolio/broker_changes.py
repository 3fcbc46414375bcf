"""Reconcile the brokers on booked transactions with the portfolio to find those that need a correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    nullifzero,
    struct,
    when,
)

from brokerbook.codes import FIRST_YEAR, RENEWAL_YEAR, TXN_SENT
from brokerbook.functions.keys import find_assignment
from brokerbook.functions.logic import first_match
from brokerbook.operators.corrections import (
    CREDITED_SUFFIX,
    UNCREDITED,
    NO_BROKER_SUFFIX,
)
from brokerbook.operators.keyed import flag_matching
from brokerbook.operators.receipts.attribution import NO_BROKER, attribute_events
from brokerbook.operators.transactions import STAGE_KEY, deduplicate_transactions
from brokerbook.sources.schemas import names
from brokerbook.sources.scratch import materialize

# Finding types: the broker is expected but not booked, booked but not expected, or booked with a different share.
ADD = "ADD"
REMOVE = "REMOVE"
RESHARE = "RESHARE"

REPORT_TXN_COLUMNS = ("order_id", "amount", "compensation_date")


def find_broker_changes(
    txns: DataFrame, credits: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Return one row per booked premium transaction and broker that does not match the portfolio.

    ``finding`` is the mismatch type, reported with ``booked_pct`` and ``due_pct``. ``request_kind`` is the suffix of
    the correction request that would fix it. Transactions with no broker in the portfolio and unknown expected
    shares are excluded, because there is no value to correct them to.
    """
    attributed = attribute_events(materialize(_get_booked_events(txns)), portfolio)
    expected = attributed.where("position_name IS NOT NULL").select(
        "txn_id",
        "position_name",
        col("share_pct").alias("due_pct"),
        struct(*REPORT_TXN_COLUMNS, "has_brokers").alias("due"),
        when(col("set_no") == 1, col("assignments")).alias("assignments"),
    )
    expected = materialize(expected)
    booked_position = explode(
        array_distinct(array_compact("assignments.position_name"))
    )
    share = coalesce(
        nullifzero(find_assignment("position_name")["broker_share"]), lit(1)
    )
    booked = expected.withColumn("position_name", booked_position).select(
        "txn_id",
        "position_name",
        (100 * share).cast("decimal(20,3)").alias("booked_pct"),
        col("due").alias("booked"),
    )

    finding = first_match(
        [
            (isnull("due"), REMOVE),
            (isnull("booked"), ADD),
            (col("due_pct") != col("booked_pct"), RESHARE),
        ]
    )
    compared = (
        expected.drop("assignments")
        .join(booked, ["txn_id", "position_name"], "full")
        .withColumn("finding", finding)
    )
    findings = compared.where("finding IS NOT NULL").withColumn(
        "txn", coalesce("due", "booked")
    )
    request_kind = first_match(
        [
            (~col("txn.has_brokers"), NO_BROKER_SUFFIX),
            (col("credited"), CREDITED_SUFFIX),
        ],
        UNCREDITED,
    )
    return flag_matching(findings, credits, ["txn_id"], "credited").select(
        *names("txn_id position_name finding booked_pct due_pct"),
        request_kind.alias("request_kind"),
        *(f"txn.{name}" for name in REPORT_TXN_COLUMNS),
    )


def _get_booked_events(txns: DataFrame) -> DataFrame:
    """Deduplicate premium transactions and return, as events, those sent or on hold for a missing broker."""
    required_columns = names(
        "txn_id amount compensation_date stage_status bond_code policy_year_date movement_date assignments"
    )
    premiums = txns.where(col("event_type").isin(FIRST_YEAR, RENEWAL_YEAR)).select(
        *STAGE_KEY, *required_columns
    )
    booked = deduplicate_transactions(premiums).where(
        col("stage_status").isin(TXN_SENT, NO_BROKER)
    )
    has_brokers = "exists(assignments, entry -> entry.position_name IS NOT NULL) IS TRUE AS has_brokers"
    return booked.selectExpr(
        *required_columns,
        "order_id",
        "order_id AS operation_code",
        "amount AS risk_amount",
        has_brokers,
    )
