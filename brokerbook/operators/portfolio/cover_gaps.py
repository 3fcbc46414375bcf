"""Find insured days on which a receipt would be put on hold or split into shares that do not total 100%."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from brokerbook.functions.logic import first_match
from brokerbook.operators import spans
from brokerbook.operators.portfolio.audit import FULL_SHARE_PCT
from brokerbook.operators.portfolio.rules import ACTIVE
from brokerbook.operators.receipts.attribution import COVER_KEY, NO_BROKER, NO_PORTFOLIO
from brokerbook.operators.rows import union_by_name

_COVER_BROKER_KEY = (*COVER_KEY, "position_name")
_BROKER_MEASURES = ("terms", "broker_count", "share_total")


def find_cover_gaps(portfolio: DataFrame) -> DataFrame:
    """Return one row per cover and maximal span of insured days with the same finding, broker count and share total.

    A cover is a policy or bond, and only active rows are considered. A row is insured from its effect date to its
    expiry date, and its broker is assigned from the start date to the end date. Spans with null or reversed dates are
    empty. As in event attribution, a broker with overlapping terms gets the share of the latest-starting term.
    ``finding`` is the hold status that an event on those days would get, or otherwise OVER or UNDER.
    """
    active_rows = portfolio.where((col("active") == ACTIVE) & isnotnull("policy_no"))
    active_rows = active_rows.withColumn("bond", coalesce("host_bond_no", lit("0")))
    running_totals = spans.compute_running_totals(
        union_by_name(
            [_compute_insured_deltas(active_rows), _compute_broker_deltas(active_rows)]
        ),
        COVER_KEY,
        ("insured", *_BROKER_MEASURES),
    )

    share_total = col("share_total").cast("decimal(30,3)")
    finding_rules = [
        (col("terms") == 0, NO_PORTFOLIO),
        (col("broker_count") == 0, NO_BROKER),
        (share_total > FULL_SHARE_PCT, "OVER"),
        (share_total < FULL_SHARE_PCT, "UNDER"),
    ]
    classified = running_totals.withColumns(
        {"finding": first_match(finding_rules), "share_total": share_total}
    )
    gap_state = expr(
        "if(insured > 0 AND finding IS NOT NULL, struct(finding, broker_count, share_total), NULL)"
    )
    return spans.collapse_to_spans(classified, COVER_KEY, gap_state).select(
        *COVER_KEY,
        spans.from_day_number("first").alias("first_day"),
        spans.from_day_number("last").alias("last_day"),
        expr("last - first + 1 AS day_count"),
        "state.*",
    )


def _add_span_bounds(df: DataFrame, start_column: str, end_column: str) -> DataFrame:
    return df.withColumns(
        {
            "first": spans.to_day_number(start_column),
            "last": spans.to_day_number(end_column),
        }
    ).where("first <= last")


def _compute_insured_deltas(df: DataFrame) -> DataFrame:
    insured_spans = _add_span_bounds(df, "effect_date", "expiry_date")
    return insured_spans.selectExpr(
        *COVER_KEY, "stack(2, first, 1, last + 1, -1) AS (day, insured)"
    )


def _compute_broker_deltas(df: DataFrame) -> DataFrame:
    terms = _add_span_bounds(df, "start_date", "end_date").withColumn(
        "rank", struct("first", "share_pct")
    )
    is_in_force = isnotnull("rank")
    has_broker = is_in_force & isnotnull("position_name")
    measure_exprs = (
        is_in_force.cast("int"),
        has_broker.cast("int"),
        zeroifnull(when(has_broker, col("rank.share_pct"))),
    )
    measures = spans.compute_max_active_rank(terms, _COVER_BROKER_KEY).withColumns(
        dict(zip(_BROKER_MEASURES, measure_exprs))
    )
    return spans.compute_deltas(measures, _COVER_BROKER_KEY, _BROKER_MEASURES).select(
        *COVER_KEY, "day", *_BROKER_MEASURES
    )
