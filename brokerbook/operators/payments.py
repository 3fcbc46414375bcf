"""Build receipts for broker payments and trace each payment to the credits that it covers.

In the calculator's trace, every node has at most one target:
MEASUREMENT -> further MEASUREMENTs -> INCENTIVE -> DEPOSIT -> APPLIED -> PAYMENT.
All joins follow that direction and are many-to-one, so none of them fans out.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    nvl2,
    when,
)

from brokerbook.codes import DOMESTIC_UNITS, PENDING, PORTUGAL
from brokerbook.functions.casts import null_unless_matches
from brokerbook.functions.logic import first_match
from brokerbook.operators.brokers import broker_name, with_broker_by_id
from brokerbook.operators.chains import resolve_chains
from brokerbook.operators.classifiers import lookup_classifier
from brokerbook.operators.keyed import (
    first_per_key,
    flag_matching,
    lookup,
    lookup_stored,
    without,
)
from brokerbook.operators.rows import union_by_name
from brokerbook.operators.transactions import add_order_states, join_transaction_columns
from brokerbook.sources.schemas import names
from brokerbook.sources.scratch import materialize

# Deposits with this name do not qualify a payment for a receipt.
MANUAL_ADJUSTMENT = "D_SP_Ajustes_Manuales"

# Payments with this earning code transfer no money; their receipts are informational only.
NO_PAYMENT = "SIN_PAGO"
INFORMATIVE = "INFO"

# Deposits with this prefix are paid by the entity with this code, regardless of the broker's country.
SERVICES_PREFIX = "F"
SERVICES_ENTITY_CODE = "28"

PORTUGUESE_PAY_METHOD = "V"
PLACEHOLDER_ORDER = "000000"
RECONCILIATION_TOLERANCE = Decimal("0.01")

RECEIPT_COLUMNS = names("""
    payment_id period_code position_name amount currency vendor_code entity pay_terms concept state
""")

# Additional receipt columns needed for invoicing.
INVOICE_DETAIL_COLUMNS = names(
    "broker_name tax_id business_unit pay_method territory_code"
)

# Maps each reference number column of a receipt line to its source transaction column.
LINE_NUMBER_COLUMN_MAP = {
    "policy_no": "policy_no",
    "receipt_no": "real_receipt_no",
    "bond_code": "bond_code",
}


def build_payable_receipts(
    trace: DataFrame, brokers: DataFrame, classifiers: DataFrame
) -> DataFrame:
    """Build a receipt for each unreceipted payment that has a deposit other than a manual adjustment.

    The result has :data:`RECEIPT_COLUMNS`, the broker's ``self_billing`` flag and :data:`INVOICE_DETAIL_COLUMNS`.
    """
    regular_deposits = _get_applied_deposits(trace).where(
        col("deposit_name") != MANUAL_ADJUSTMENT
    )
    prefixes = first_per_key(
        regular_deposits, ["payment_id"], ["deposit_id"], ["prefix"]
    )
    payments = (
        _filter_nodes_by_kind(trace, "PAYMENT")
        .where("receipted IS NOT TRUE")
        .drop("prefix")
    )
    df = lookup(
        payments.withColumnRenamed("node_id", "payment_id"),
        prefixes,
        ["payment_id"],
        "inner",
    )

    broker_cols = names(
        "position_name host_id country_code business_unit payment_form self_billing territory_code"
    )
    df = with_broker_by_id(df, brokers, *broker_cols, "tax_id", broker_name())
    entity_code = when(
        col("prefix") == SERVICES_PREFIX, SERVICES_ENTITY_CODE
    ).otherwise(col("country_code"))
    df = lookup_classifier(
        df, classifiers, "ENTITY", {"code": entity_code}, entity="label"
    )
    pay_method_code = expr("payment_form || if(self_billing, '1', '0')")
    df = lookup_classifier(
        df, classifiers, "PAY_METHOD", {"code": pay_method_code}, method="label"
    )
    df = lookup_classifier(
        df, classifiers, "EARNING", {"code": "earning_code"}, earning="label"
    )

    is_informative = col("earning_code") == NO_PAYMENT
    pay_method = when(
        col("business_unit") == DOMESTIC_UNITS[PORTUGAL], PORTUGUESE_PAY_METHOD
    ).otherwise(col("method"))
    receipt_cols = {
        "vendor_code": nvl2("prefix", concat("prefix", "host_id"), lit("")),
        "pay_method": pay_method,
        "pay_terms": concat(lit("000"), pay_method),
        "concept": when(is_informative, NO_PAYMENT).otherwise(col("earning")),
        "state": when(is_informative, INFORMATIVE).otherwise(PENDING),
    }
    return df.withColumns(receipt_cols).selectExpr(
        *RECEIPT_COLUMNS, "self_billing", *INVOICE_DETAIL_COLUMNS
    )


def build_traced_lines(
    receipts: DataFrame, trace: DataFrame, credits: DataFrame, txns: DataFrame
) -> DataFrame:
    """Build one line per credit paid by a receipt, joined to its order. Lines with a null or zero amount are dropped."""
    paid_credits = lookup_stored(
        credits, _get_payment_measurements(trace), ["measurement_id"], "inner"
    )
    paid_credits = lookup_stored(
        paid_credits,
        receipts.selectExpr("payment_id", "state", "amount AS paid"),
        ["payment_id"],
        "inner",
    )
    amount = when(col("state") == INFORMATIVE, col("paid")).otherwise(
        coalesce("signed_amount", "amount")
    )
    lines = paid_credits.select(
        "payment_id", "credit_id", amount.alias("amount"), "txn_id"
    ).where("amount != 0")

    reference_cols = [
        coalesce(null_unless_matches(source, "[0-9+.-]*"), lit("0")).alias(name)
        for name, source in LINE_NUMBER_COLUMN_MAP.items()
    ]
    order_txns = txns.where("order_id IS NOT NULL AND event_type IS NOT NULL")
    return join_transaction_columns(
        lines, order_txns, "order_id", *reference_cols
    ).drop("txn_id")


def add_placeholder_lines(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Append a placeholder line for the full amount of each receipt that has no traced lines."""
    lines = materialize(lines)
    untraced_receipts = without(receipts, lines, ["payment_id"]).select(
        "payment_id", "amount"
    )
    placeholder_cols = {"order_id": lit(PLACEHOLDER_ORDER)} | dict.fromkeys(
        LINE_NUMBER_COLUMN_MAP, lit("0")
    )
    return union_by_name([lines, untraced_receipts.withColumns(placeholder_cols)])


def settle_orders(lines: DataFrame, txns: DataFrame, settled_date: date) -> DataFrame:
    """Return the orders paid by the lines, marked as settled and with their existing states preserved."""
    by_order = lines.where("credit_id IS NOT NULL").groupBy("order_id")
    settled_orders = by_order.agg(
        lit(True).alias("settled"),
        lit(settled_date).alias("settled_date"),
        count_distinct("payment_id").alias("receipt_count"),
    )
    return add_order_states(settled_orders, txns)


def reconcile_receipts(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each payable receipt with the sum of its traced lines and label it UNTRACED, BALANCED or DIFFERENT."""
    by_payment = lines.where("credit_id IS NOT NULL").groupBy("payment_id")
    totals = by_payment.agg(
        count("*").alias("line_count"), F.sum("amount").alias("traced_amount")
    )
    payable_receipts = receipts.where(col("state") == PENDING).select(
        "payment_id", "position_name", "currency", "amount"
    )
    joined = lookup(payable_receipts, totals, ["payment_id"]).fillna(
        0, ["line_count", "traced_amount"]
    )
    difference = col("amount") - col("traced_amount")
    status_rules = [
        (col("line_count") == 0, "UNTRACED"),
        (F.abs(difference) <= lit(RECONCILIATION_TOLERANCE), "BALANCED"),
    ]
    return joined.withColumns(
        {"difference": difference, "verdict": first_match(status_rules, "DIFFERENT")}
    )


def resolve_final_payments(credits: DataFrame, trace: DataFrame) -> DataFrame:
    """Return each credit's final payment and hop count, at any depth; both are null if no payment is reached."""
    edges = trace.where("kind != 'PAYMENT' AND target_id IS NOT NULL")
    chains = resolve_chains(edges.selectExpr("node_id AS node", "target_id AS target"))
    df = lookup(
        credits.select("credit_id", "measurement_id"),
        chains,
        {"node": "measurement_id"},
    )
    df = df.withColumn("last_node", coalesce("chain_end", "measurement_id"))
    return flag_matching(
        df, _filter_nodes_by_kind(trace, "PAYMENT"), {"node_id": "last_node"}, "paid"
    ).selectExpr(
        "credit_id",
        "if(paid, last_node, NULL) AS payment_id",
        "if(paid, coalesce(hops, 0), NULL) AS hop_count",
    )


def _filter_nodes_by_kind(trace: DataFrame, kind: str) -> DataFrame:
    return trace.where(col("kind") == kind)


def _get_applied_deposits(trace: DataFrame) -> DataFrame:
    """Return the deposits that were applied in their own currency, with their target ``payment_id``."""
    deposits = _filter_nodes_by_kind(trace, "DEPOSIT").selectExpr(
        "node_id AS deposit_id",
        "target_id AS applied_id",
        "currency",
        "deposit_name",
        "prefix",
    )
    applied = _filter_nodes_by_kind(trace, "APPLIED").selectExpr(
        "node_id AS applied_id", "currency", "target_id AS payment_id"
    )
    return lookup_stored(deposits, applied, ["applied_id", "currency"], "inner")


def _get_payment_measurements(trace: DataFrame) -> DataFrame:
    """Map measurements to the payment that lists their credits.

    Uses an incentive's direct measurements or, where one has child measurements, those children instead.
    """
    measurements = _filter_nodes_by_kind(trace, "MEASUREMENT").selectExpr(
        "node_id AS measurement_id", "target_id"
    )
    parents = measurements.selectExpr("measurement_id", "struct(target_id) AS parent")
    df = lookup(measurements, parents, {"measurement_id": "target_id"})
    df = flag_matching(df, measurements, {"target_id": "measurement_id"}, "is_fed")
    incentive_id = expr(
        "CASE WHEN parent IS NOT NULL THEN parent.target_id WHEN NOT is_fed THEN target_id END"
    )

    incentives = _filter_nodes_by_kind(trace, "INCENTIVE").selectExpr(
        "node_id AS incentive_id", "target_id AS deposit_id"
    )
    incentive_payments = lookup_stored(
        incentives, _get_applied_deposits(trace), ["deposit_id"], "inner"
    )
    df = df.select("measurement_id", incentive_id.alias("incentive_id"))
    return lookup_stored(df, incentive_payments, ["incentive_id"], "inner").select(
        "measurement_id", "payment_id"
    )
