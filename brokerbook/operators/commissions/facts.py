"""Signed premium and commission facts per credit, and premium allocation among co-brokers of a movement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from brokerbook.codes import DIRECT_BROKER_CODE, FIRST_YEAR, RENEWAL_YEAR
from brokerbook.functions.casts import format_year_month
from brokerbook.functions.keys import find_assignment, policy_year_key
from brokerbook.functions.logic import ColumnOrName, decode, sum_or_zero
from brokerbook.functions.measures import EVENT_CODES_BY_MEASURE, signed_amount
from brokerbook.operators.brokers import with_broker_by_id
from brokerbook.operators.key_filter import lookup_some
from brokerbook.operators.keyed import lookup
from brokerbook.operators.transactions import join_transaction_columns
from brokerbook.sources.schemas import names
from brokerbook.sources.scratch import materialize

# The credit names that identify commissions on premium.
COMMISSION_NAMES = (
    "CD_SP_Comision_Emision",
    "CD_SP_Comision_Renovacion",
    "CD_PT_Comision_Emision",
    "CD_PT_Comision_Renovacion",
    "CD_SP_Comision_Emision_USD",
    "CD_SP_Comision_Renovacion_USD",
)
COMMISSION_TYPES = {FIRST_YEAR: 1, RENEWAL_YEAR: 2}
DIRECT_TERRITORY = "000"

MOVEMENT_KEY = names("""
    policy_key guarantee_code risk_account issue_month movement_date real_receipt_no movement_no movement_type
    commission_type
""")
PREMIUM_MOVEMENT_KEY = ("period_code", *MOVEMENT_KEY)
BROKER_COLUMNS = ("broker", "subkey", "channel", "territory_code")
PREMIUMS = (
    "issued_premium",
    "collected_premium",
    "issued_premium_fx",
    "collected_premium_fx",
)
COMMISSIONS = ("issued_commission", "collected_commission")
CONVERTED_COMMISSIONS = ("issued_commission_fx", "collected_commission_fx")
MEASURES = (*PREMIUMS, *COMMISSIONS, *CONVERTED_COMMISSIONS)


def filter_premium_commissions(credits: DataFrame) -> DataFrame:
    """Return the credits that are commissions on premium."""
    return credits.where(col("credit_name").isin(*COMMISSION_NAMES))


def get_reportable_credits(
    credits: DataFrame, txns: DataFrame, *txn_columns: ColumnOrName
) -> DataFrame:
    """Return the commissions whose transaction has a ``real_receipt_no``, joined with ``txn_columns``."""
    return join_transaction_columns(
        filter_premium_commissions(credits),
        txns.where("real_receipt_no IS NOT NULL"),
        *txn_columns,
    )


def build_signed_facts(
    credits: DataFrame, txns: DataFrame, brokers: DataFrame
) -> DataFrame:
    """Build one row per reportable commission, with its movement, its broker and the eight :data:`MEASURES`."""
    is_manual = col("movement_type").contains("Recibo")
    movements = txns.withColumns(
        {
            "policy_key": policy_year_key("order_id", "policy_year_date"),
            "issue_month": format_year_month("issue_date"),
            "movement_type": when(is_manual, col("movement_no")).otherwise(
                col("movement_type")
            ),
            "commission_type": decode("event_type", COMMISSION_TYPES, default=0),
            "txn_amount": col("amount"),
        }
    )
    movement_cols = [*MOVEMENT_KEY, "compensation_date", "currency_code"]
    # Join the broker directory first, while the credits still have few columns.
    rows = with_broker_by_id(credits, brokers, "position_name", *BROKER_COLUMNS)
    rows = get_reportable_credits(
        rows,
        movements,
        *movement_cols,
        "event_code",
        "txn_amount",
        "fx_rate",
        "assignments",
    )

    # Each factor keeps its narrow decimal type, so products are exact until the final cast rounds half-up.
    share = coalesce(
        find_assignment("position_name")["broker_share"], lit(1).cast("decimal(7,4)")
    )
    amount_exprs = {
        "premium": "CAST(premium AS decimal(20,2))",
        "premium_fx": "CAST(premium * fx_rate AS decimal(26,2))",
        "commission": "amount",
        "commission_fx": "CAST(amount * fx_rate AS decimal(26,3))",
    }
    measures = {
        f"{measure}_{name}": signed_amount(measure, F.expr(expr))
        for name, expr in amount_exprs.items()
        for measure in EVENT_CODES_BY_MEASURE
    }
    facts = rows.withColumn("premium", col("txn_amount") * share).withColumns(measures)
    return facts.selectExpr(
        "credit_id",
        "period_code",
        *movement_cols,
        *BROKER_COLUMNS,
        "rate",
        *MEASURES,
        "currency",
    )


def compute_cobroker_stats(facts: DataFrame) -> DataFrame:
    """Compute the broker count and the min and max channel, rate and broker key per premium movement."""
    movements = _with_broker_key(facts).groupBy(*PREMIUM_MOVEMENT_KEY)
    return movements.agg(
        count_distinct("broker_key").alias("broker_count"), *_min_max_aggregates()
    )


def allocate_premium_to_principal(
    facts: DataFrame, *, single_winner: bool = False, bypass: bool = False
) -> DataFrame:
    """Add ``keeps_premium`` and zero the premiums of every co-broker who is not the principal.

    The principal is chosen by highest rate, then highest channel, then lowest broker key. If brokers tie for
    first place while a third differs, all tied brokers keep the premium, unless ``single_winner`` breaks the
    tie by lowest key. Movements with a null in any key column other than ``issue_month`` cannot be identified
    and are left unchanged. ``facts`` is scanned twice, so materialize it first. With ``bypass``, the shared
    movements are materialized eagerly and the facts of all other movements skip the join.
    """
    keyed_facts = _with_broker_key(facts)
    identified_facts = keyed_facts.dropna(
        subset=[name for name in PREMIUM_MOVEMENT_KEY if name != "issue_month"]
    )
    shared_movements = (
        identified_facts.groupBy(*PREMIUM_MOVEMENT_KEY)
        .agg(*_min_max_aggregates())
        .where("min_broker_key != max_broker_key")
    )
    keeps_premium = F.expr("""
        CASE WHEN min_broker_key IS NULL THEN true
             WHEN rate < max_rate THEN false
             WHEN rate > min_rate THEN true
             WHEN channel = min_channel AND channel = max_channel THEN broker_key <=> min_broker_key
             ELSE (channel = max_channel) IS TRUE
        END
    """)
    join_fn = lookup_some if bypass else lookup
    flagged_facts = join_fn(
        keyed_facts, shared_movements, PREMIUM_MOVEMENT_KEY, match_nulls=True
    ).withColumn("keeps_premium", keeps_premium)
    if single_winner:
        flagged_facts = _break_ties(flagged_facts)
    allocated_premiums = {
        name: F.expr(f"if(keeps_premium, {name}, 0)")
        for name in PREMIUMS
        if name in facts.columns
    }
    return flagged_facts.selectExpr(*facts.columns, "keeps_premium").withColumns(
        allocated_premiums
    )


def add_contra_rows(allocated_facts: DataFrame) -> DataFrame:
    """Follow every row with an offsetting ``is_contra`` row that deducts its premium from the direct channel."""
    contra_exprs = {
        "broker": f"'{DIRECT_BROKER_CODE}'",
        "territory_code": f"'{DIRECT_TERRITORY}'",
    }
    contra_exprs |= {name: f"-{name}" for name in PREMIUMS} | dict.fromkeys(
        CONVERTED_COMMISSIONS, "0"
    )
    exploded = allocated_facts.withColumn("is_contra", explode(lit([False, True])))
    existing_cols = (name for name in contra_exprs if name in allocated_facts.columns)
    return exploded.withColumns(
        {
            name: F.expr(f"if(is_contra, {contra_exprs[name]}, {name})")
            for name in existing_cols
        }
    )


def return_rows(
    credits: DataFrame, txns: DataFrame, brokers: DataFrame, only: Sequence[str] = ()
) -> DataFrame:
    """Build the rows of the commission return: the allocated facts, each with its contra row.

    The facts are materialized first so that credits are joined to their transactions only once. If ``only``
    is given, the facts are first pruned to those columns and the ones the allocation needs.
    """
    facts = build_signed_facts(credits, txns, brokers)
    if only:
        facts = facts.selectExpr(
            *dict.fromkeys(
                [*only, *PREMIUM_MOVEMENT_KEY, "broker", "subkey", "channel", "rate"]
            )
        )
    return add_contra_rows(allocate_premium_to_principal(materialize(facts)))


def paid_commission_columns() -> dict[str, Column]:
    """Return the commission columns of a return row, zeroed for the direct channel, which earns no commission."""
    return {
        name: F.expr(f"if(broker = '{DIRECT_BROKER_CODE}', 0, {name})")
        for name in COMMISSIONS
    }


def compute_monthly_totals(
    credits: DataFrame, txns: DataFrame, brokers: DataFrame
) -> DataFrame:
    """Sum the premium and commission of the return rows per period, broker and currency."""
    group_cols = ("period_code", "broker", "currency_code")
    measures = ("issued_premium", "collected_premium", *COMMISSIONS)
    rows = return_rows(
        credits, txns, brokers, only=(*group_cols, *measures)
    ).withColumns(paid_commission_columns())
    sums = [sum_or_zero(name).alias(name) for name in measures]
    return rows.groupBy(*group_cols).agg(count("*").alias("row_count"), *sums)


def _with_broker_key(facts: DataFrame) -> DataFrame:
    return facts.withColumn("broker_key", concat("broker", lit("-"), "subkey"))


def _min_max_aggregates() -> list[Column]:
    columns = ("channel", "rate", "broker_key")
    return [
        F.expr(f"{agg}({name}) AS {agg}_{name}")
        for name in columns
        for agg in ("min", "max")
    ]


def _break_ties(flagged_facts: DataFrame) -> DataFrame:
    candidates = flagged_facts.where("keeps_premium AND min_broker_key IS NOT NULL")
    winners = candidates.groupBy(*PREMIUM_MOVEMENT_KEY).agg(
        F.min("broker_key").alias("winner")
    )
    keeps_premium = F.expr(
        "keeps_premium AND (winner IS NULL OR broker_key <=> winner)"
    )
    return lookup(
        flagged_facts, winners, PREMIUM_MOVEMENT_KEY, match_nulls=True
    ).withColumn("keeps_premium", keeps_premium)
