"""Audits and summaries of credited commissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    when,
    xxhash64,
)

from brokerbook.codes import FIRST_YEAR, TXN_SENT
from brokerbook.functions.casts import format_year_month
from brokerbook.functions.keys import find_assignment, extract_operation_code
from brokerbook.functions.logic import first_match, sum_or_zero
from brokerbook.operators.brokers import with_broker_by_id
from brokerbook.operators.classifiers import lookup_classifier
from brokerbook.operators.commissions.facts import (
    COMMISSION_TYPES,
    get_reportable_credits,
)
from brokerbook.operators.rows import union_by_name
from brokerbook.operators.service_commissions import SERVICE_CURRENCY, collections_of
from brokerbook.operators.transactions import (
    explode_assignments,
    join_transaction_columns,
)

# 2**14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14


def audit_rates(
    credits: DataFrame, txns: DataFrame, brokers: DataFrame, classifiers: DataFrame
) -> DataFrame:
    """Compare each commission's rate with its special rate, falling back to the broker's plan, then the product."""
    commission_txns = txns.where(col("event_type").isin(*COMMISSION_TYPES))
    rows = get_reportable_credits(
        credits,
        commission_txns,
        "event_type",
        "product_id",
        "compensation_date",
        "assignments",
    )
    rows = with_broker_by_id(rows, brokers, "position_name", "plans")
    rows = rows.withColumns(
        {
            "plan": _effective_plan(),
            "special_rate": find_assignment("position_name")["special_rate"],
        }
    )
    products = classifiers.withColumn(
        "rates", expr("if(NOT has_plan, struct(issue_rate, renewal_rate), NULL)")
    )
    rows = lookup_classifier(
        rows, products, "PRODUCT", {"code": "product_id"}, product="rates"
    )

    def get_rate(struct_col: str) -> Column:
        is_first_year = col("event_type") == FIRST_YEAR
        return when(is_first_year, col(f"{struct_col}.issue_rate")).otherwise(
            col(f"{struct_col}.renewal_rate")
        )

    rates_by_source = {
        "SPECIAL": col("special_rate"),
        "PLAN": get_rate("plan"),
        "PRODUCT": get_rate("product"),
    }
    comparison = rows.select(
        "credit_id",
        col("rate").alias("applied_rate"),
        coalesce(*rates_by_source.values()).alias("expected_rate"),
        first_match(
            [(rate.isNotNull(), name) for name, rate in rates_by_source.items()], "NONE"
        ).alias("rate_source"),
    )
    applied = col("applied_rate")
    expected = col("expected_rate")
    verdict_rules = [
        (applied == expected, "OK"),
        (applied > expected, "OVER"),
        (applied < expected, "UNDER"),
    ]
    return comparison.withColumn("verdict", first_match(verdict_rules, "UNKNOWN"))


def _effective_plan() -> Column:
    """Return the broker's latest-starting plan for the product on the compensation date; ties keep the first."""

    def is_applicable(plan: Column) -> Column:
        day = col("compensation_date")
        return (
            (plan["product_id"] == col("product_id"))
            & (plan["start_date"] < day)
            & (day < plan["end_date"])
        )

    def compare_start_date_desc(left: Column, right: Column) -> Column:
        return datediff(right["start_date"], left["start_date"])

    return get(array_sort(F.filter("plans", is_applicable), compare_start_date_desc), 0)


def reconcile_assignments(
    credits: DataFrame, txns: DataFrame, brokers: DataFrame
) -> DataFrame:
    """Reconcile sent assignments with credits per transaction and broker, and add a ``verdict``.

    Both sides are unioned and aggregated together, so skewed transaction keys are partially aggregated
    before the single shuffle.
    """
    group_cols = ["txn_id", "position_name"]
    sent_assignments = explode_assignments(
        txns.where(col("stage_status") == TXN_SENT)
    ).select(*group_cols, "set_no")
    broker_credits = with_broker_by_id(credits, brokers, "position_name")
    combined = union_by_name(
        [
            sent_assignments,
            broker_credits.selectExpr(
                *group_cols, "credit_id", "coalesce(signed_amount, amount) AS amount"
            ),
        ]
    )
    totals = combined.groupBy(*group_cols).agg(
        count("set_no").alias("assignment_count"),
        count("credit_id").alias("credit_count"),
        sum_or_zero("amount").alias("credited_amount"),
    )
    verdict_rules = [
        (isnull("txn_id") | isnull("position_name"), "UNIDENTIFIED"),
        (col("credit_count") == 0, "UNCREDITED"),
        (col("assignment_count") == 0, "UNASSIGNED"),
    ]
    return totals.withColumn("verdict", first_match(verdict_rules, "MATCHED"))


def estimate_commission_reach(
    credits: DataFrame, txns: DataFrame, brokers: DataFrame
) -> DataFrame:
    """Estimate distinct policies and orders with commission, per territory and period and over ``ALL`` periods.

    The ``ALL`` rollup merges the per-period HyperLogLog sketches, so the credits are scanned only once.
    """
    rows = join_transaction_columns(
        credits, txns.where("order_id IS NOT NULL"), "order_id"
    )
    rows = with_broker_by_id(rows, brokers, "territory").fillna(
        {"territory": "UNKNOWN"}
    )
    # Hash the values first because sketches ignore empty strings.
    sketch_inputs = {
        "approx_policies": xxhash64(extract_operation_code("order_id")),
        "approx_orders": xxhash64("order_id"),
    }
    period_sketches = rows.groupBy("territory", "period_code").agg(
        count("*").alias("credit_count"),
        *(
            hll_sketch_agg(value, HLL_PRECISION).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    rollup_rows = period_sketches.withColumn(
        "period_code", explode(array_distinct(array("period_code", lit("ALL"))))
    )
    return rollup_rows.groupBy("territory", "period_code").agg(
        F.sum("credit_count").alias("credit_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )


def build_monthly_statements(
    credits: DataFrame,
    trace: DataFrame,
    service_history: DataFrame,
    instalment_txns: DataFrame,
    brokers: DataFrame,
) -> DataFrame:
    """Sum each broker's earnings and payments per currency and month, with the running ``balance`` owed."""
    key_exprs = ["position_id", "currency", "period_code AS month_code"]
    credits_and_payments = union_by_name(
        [
            credits.selectExpr(
                *key_exprs, "coalesce(signed_amount, amount) AS commissions"
            ),
            trace.where("kind = 'PAYMENT'").selectExpr(*key_exprs, "amount AS paid"),
        ]
    )
    # Pre-aggregate so that only one row per broker, currency and month is joined to the broker directory.
    credits_and_payments = credits_and_payments.groupBy(
        "position_id", "currency", "month_code"
    ).agg(F.sum("commissions").alias("commissions"), F.sum("paid").alias("paid"))
    services = collections_of(service_history).select(
        "position_name",
        lit(SERVICE_CURRENCY).alias("currency"),
        col("closing_month").alias("month_code"),
        col("collected_commission").alias("service_commissions"),
    )
    instalments = instalment_txns.select(
        "position_name",
        "currency",
        format_year_month("compensation_date").alias("month_code"),
        col("instalment_amount").alias("instalments"),
    )
    group_cols = ["position_name", "currency", "month_code"]
    entries = union_by_name(
        [
            with_broker_by_id(credits_and_payments, brokers, "position_name"),
            services,
            instalments,
        ]
    )
    amount_cols = ("commissions", "service_commissions", "instalments", "paid")
    sums = [sum_or_zero(name).cast("decimal(28,3)").alias(name) for name in amount_cols]
    monthly_totals = entries.dropna(subset=group_cols).groupBy(*group_cols).agg(*sums)
    running_window = Window.partitionBy("position_name", "currency").orderBy(
        "month_code"
    )
    net_owed = expr("commissions + service_commissions + instalments - paid")
    return monthly_totals.withColumn("balance", F.sum(net_owed).over(running_window))
