"""Compute the current state of each receipt and build staging orders from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct

from brokerbook.functions.keys import extract_modality, order_id, extract_policy_number
from brokerbook.operators.classifiers import with_currency
from brokerbook.operators.keyed import semi_join
from brokerbook.operators.products import add_product_columns
from brokerbook.operators.transactions import add_order_states
from brokerbook.sources.schemas import names

RECEIPT_KEY = ("operation_code", "bond_code", "receipt_no")
STATE_FIELDS = names("""
    movement_type status_code status_date issue_date collection_date total_amount collected_amount
    currency_code insured_name country_code guarantee_code
""")
ORDER_COLUMNS = names("""
    batch operation_code bond_code receipt_no order_id policy_no product_id business_unit status_code
    total_amount collected_amount currency issued_state collected_state
""")


def get_latest_states(history: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the highest-numbered movement of each receipt, optionally also grouped by the ``per`` columns.

    A movement arrives as one line per risk and levy. Its lines are aggregated to the minimum real receipt number
    and the maximum of every other field, so the result can be re-aggregated incrementally with newer lines.
    """

    def max_in_latest_movement(value: Column) -> Column:
        return F.max(struct("movement_no", value.alias("value")))["value"]

    # Nulls sort lowest in a struct and bitwise NOT reverses numeric order, so one shuffle computes every aggregate.
    latest = history.groupBy(*per, *RECEIPT_KEY).agg(
        F.max("movement_no").alias("movement_no"),
        bitwise_not(max_in_latest_movement(bitwise_not("real_receipt_no"))).alias(
            "real_receipt_no"
        ),
        *(max_in_latest_movement(col(name)).alias(name) for name in STATE_FIELDS),
    )
    return latest.withColumn("order_id", order_id("operation_code", "receipt_no"))


def merge_states(stored_states: DataFrame, history: DataFrame) -> DataFrame:
    """Merge new history rows into the stored states of the receipts they reference."""
    previous_states = stored_states.drop("order_id")
    return get_latest_states(
        previous_states.unionByName(history.selectExpr(*previous_states.columns))
    )


def add_receipt_product(df: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Add product columns to raw or typed receipt lines, using the guarantee field as the sub-modality."""
    return add_product_columns(
        df,
        classifiers,
        modality=extract_modality("operation_code"),
        policy=extract_policy_number("operation_code"),
        country="country_code",
        submodality="guarantee_code",
    )


def build_staging_orders(
    history: DataFrame, txns: DataFrame, classifiers: DataFrame
) -> DataFrame:
    """Build one order per file and receipt, with product and currency, preserving the stored order's states."""
    orders = get_latest_states(history, per=["batch"]).withColumn(
        "policy_no", extract_policy_number("operation_code")
    )
    orders = with_currency(add_receipt_product(orders, classifiers), classifiers)
    return add_order_states(orders, txns).selectExpr(*ORDER_COLUMNS)


def filter_transactions_by_history(txns: DataFrame, history: DataFrame) -> DataFrame:
    """Keep the transactions whose orders appear in ``history``. For a single file, this is a small subset."""
    orders = history.select(order_id("operation_code", "receipt_no").alias("order_id"))
    return semi_join(txns, orders, ["order_id"])
