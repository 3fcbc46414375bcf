"""Attribute premium events to the brokers who held the policy, and stage them as transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    nullifzero,
    row_number,
    struct,
    when,
    zeroifnull,
)

from brokerbook.codes import FIRST_YEAR, PENDING, RENEWAL_YEAR
from brokerbook.functions.casts import format_year_month
from brokerbook.functions.keys import extract_policy_number
from brokerbook.functions.logic import first_match
from brokerbook.functions.text import zero_pad
from brokerbook.operators.brokers import with_broker_by_name
from brokerbook.operators.classifiers import with_currency
from brokerbook.operators.keyed import last_per_key, lookup
from brokerbook.operators.numbering import number_rows_in_small_groups
from brokerbook.operators.portfolio.rules import ACTIVE, RATE_COLUMNS
from brokerbook.operators.receipts.state import add_receipt_product
from brokerbook.operators.rows import union_by_name
from brokerbook.operators.transactions import fill_risk_codes
from brokerbook.sources.schemas import names
from brokerbook.sources.scratch import materialize

# Attribution outcomes: the event has a broker, its portfolio rows have no broker, or it has no portfolio rows.
ASSIGNED = "ASSIGNED"
NO_BROKER = "SIN MEDIADOR"
NO_PORTFOLIO = "NO_CARTERA"

COVER_KEY = ("policy_no", "bond")
COVER_DAY_KEY = (*COVER_KEY, "day")

# Event-level transaction columns, independent of the broker assignments.
DESCRIPTION_COLUMNS = names("""
    row_id released_by batch order_id line_no event_type event_code amount currency fx_rate compensation_date
    issue_date policy_year_date product_id business_unit bond_code real_receipt_no guarantee_code risk_account
    risk_code levy_code movement_no movement_type status_code receipt_type company_code country_code
    operation_code receipt_no event_digest
""")
# Event columns hashed for change detection. Changes to these, or to the amount, must propagate to the transaction.
DIGEST_COLUMNS = names("""
    currency_code fx_rate data_date issue_date policy_year_date guarantee_code real_receipt_no status_code
    receipt_type company_code country_code
""")
TRANSACTION_COLUMNS = (
    *DESCRIPTION_COLUMNS,
    "policy_no",
    "subline",
    "ordinal",
    "stage_status",
)
ASSIGNMENT_COLUMNS = names("""
    set_no position_name position_id channel territory broker_share special_rate broker_premium share_pct
""")

# Transactions that share this key are distinguished by the ordinal in their subline.
SUBLINE_GROUP_KEY = ("order_id", "line_no", "risk_code", "movement_type")


def attribute_events(
    events: DataFrame, portfolio: DataFrame, brokers: DataFrame | None = None
) -> DataFrame:
    """Return one row per event and broker who held its policy or bond on the event date.

    Adds ``position_name``, its rank ``set_no``, ``share_pct``, the special rates, ``broker_premium`` and
    ``outcome``. An event without a broker keeps one row. ``events`` is read twice, so materialize it first.
    If ``brokers`` is given, also adds each broker's ``position_id``, ``channel`` and ``territory``. These are joined to
    the per-day broker lookup, which has fewer rows and columns than the events.
    """
    keyed_events = events.withColumns(
        {
            "policy_no": extract_policy_number("operation_code"),
            "bond": expr("coalesce(string(bond_code), '0')"),
            "day": coalesce("policy_year_date", "movement_date"),
        }
    )
    brokers_by_day = _find_brokers_by_cover_day(
        keyed_events.select(*COVER_DAY_KEY).distinct(), portfolio
    )
    if brokers is not None:
        brokers_by_day = with_broker_by_name(
            brokers_by_day, brokers, "position_id", "channel", "territory"
        )
    attributed = lookup(keyed_events, brokers_by_day, COVER_DAY_KEY)
    outcome = first_match(
        [(isnotnull("position_name"), ASSIGNED), (col("covered"), NO_BROKER)],
        NO_PORTFOLIO,
    )
    attribution_columns = {
        "outcome": outcome,
        "broker_premium": broker_premium("risk_amount"),
    }
    return attributed.withColumns(attribution_columns).drop("bond", "day", "covered")


def broker_premium(amount_col: str) -> Column:
    """Return the broker's ``share_pct`` percent of an amount, rounded to whole cents."""
    return expr(f"CAST(round({amount_col} * share_pct) * 0.01 AS decimal(34,2))")


def _find_brokers_by_cover_day(
    cover_days: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Return the brokers in force per cover and day, keeping a null-broker row only if there is no named broker.

    Both sides of the range join are deduplicated, which avoids a quadratic blow-up on high-volume policies.
    """
    terms = (
        portfolio.where(col("active") == ACTIVE)
        .withColumn("bond", expr("coalesce(host_bond_no, '0')"))
        .groupBy(*COVER_KEY, "position_name", "start_date", "end_date")
        .agg(F.max(struct("share_pct", *RATE_COLUMNS)).alias("deal"))
    )
    in_force = lookup(terms, cover_days, COVER_KEY, "inner").where(
        "day BETWEEN start_date AND end_date"
    )
    latest_terms = materialize(
        last_per_key(
            in_force,
            [*COVER_DAY_KEY, "position_name"],
            ["start_date", "deal"],
            ["deal.*"],
        )
    )
    broker_rank = row_number().over(
        Window.partitionBy(*COVER_DAY_KEY).orderBy("position_name")
    )
    named_brokers = latest_terms.where("position_name IS NOT NULL").withColumn(
        "set_no", broker_rank
    )
    covered_days = latest_terms.groupBy(*COVER_DAY_KEY).agg(
        F.max("position_name").alias("position_name")
    )
    return union_by_name(
        [named_brokers, covered_days.where("position_name IS NULL")]
    ).withColumn("covered", lit(True))


def enrich_events(events: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Return each event's :data:`DESCRIPTION_COLUMNS` and ``movement_date``. ``line_no`` is that date's year and month."""
    derived_columns = {
        "line_no": format_year_month("movement_date").cast("int"),
        "event_type": when(col("period_no") <= 1, FIRST_YEAR).otherwise(RENEWAL_YEAR),
        "amount": col("risk_amount"),
        "compensation_date": col("data_date"),
        "risk_code": zero_pad(col("risk_code").cast("string"), 7),
        "event_digest": expr(
            f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in DIGEST_COLUMNS)})"
        ),
        # The feed's guarantee field is a sub-modality; a transaction's guarantee is derived from the risk code.
        "guarantee_code": lit(None).cast("string"),
        "risk_account": lit(None).cast("string"),
    }
    enriched = with_currency(add_receipt_product(events, classifiers), classifiers)
    return fill_risk_codes(enriched.withColumns(derived_columns)).selectExpr(
        *DESCRIPTION_COLUMNS, "movement_date"
    )


def assign_event_ordinals(
    enriched_events: DataFrame, staged: DataFrame | None = None
) -> DataFrame:
    """Add ``ordinal`` in arrival order, continuing from each group's highest ordinal in the ``staged`` transactions."""
    numbered = number_rows_in_small_groups(
        enriched_events,
        SUBLINE_GROUP_KEY,
        ["batch", "movement_no", "row_id"],
        "ordinal",
    )
    if staged is None:
        return numbered
    max_ordinals = staged.groupBy(*SUBLINE_GROUP_KEY).agg(
        F.max("ordinal").alias("used")
    )
    with_offsets = lookup(numbered, max_ordinals, SUBLINE_GROUP_KEY, match_nulls=True)
    return with_offsets.withColumn("ordinal", col("ordinal") + zeroifnull("used")).drop(
        "used"
    )


def build_event_transactions(
    numbered_events: DataFrame, portfolio: DataFrame, brokers: DataFrame
) -> DataFrame:
    """Build one transaction per enriched and numbered event, with one row per broker assignment.

    The subline concatenates the risk code (7 digits), movement type (3) and ordinal (3), so order, line and subline
    uniquely identify an event. An assignment carries the broker's first-year or renewal special rate, if any.
    A transaction without a broker is held with its attribution outcome as its status, pending a correction request.
    """
    attributed = attribute_events(
        numbered_events.withColumn("risk_amount", col("amount")), portfolio, brokers
    )
    suffix_parts = [
        zero_pad(col(name).cast("string"), 3) for name in ("movement_type", "ordinal")
    ]
    is_first_year = col("event_type") == FIRST_YEAR
    special_rate = when(is_first_year, col("special_issue_rate")).otherwise(
        col("special_renewal_rate")
    )
    staging_columns = {
        "subline": concat("risk_code", *suffix_parts),
        "stage_status": when(col("outcome") == ASSIGNED, PENDING).otherwise(
            col("outcome")
        ),
        "broker_share": expr("try_cast(share_pct * 0.01 AS decimal(7,4))"),
        "special_rate": nullifzero(special_rate).cast("decimal(5,4)"),
    }
    return attributed.withColumns(staging_columns).selectExpr(
        *TRANSACTION_COLUMNS, *ASSIGNMENT_COLUMNS
    )
