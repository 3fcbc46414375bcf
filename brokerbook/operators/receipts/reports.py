"""Receipt control reports: file reconciliation, pending collections, ageing and collection delays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    percentile_approx,
    zeroifnull,
)

from brokerbook.codes import COLLECTED, TXN_SENT
from brokerbook.functions.keys import extract_modality
from brokerbook.functions.logic import first_match
from brokerbook.operators.keyed import lookup
from brokerbook.operators.receipts.events import (
    EARLY_COLLECTION,
    EVENT_FIELDS,
    EVENT_RULES,
    ORDER_ONLY_STATE,
    PARKED,
    RELEASE_KEY,
    RELEASING_ISSUE,
    matches_type_and_status,
    compute_movement_outcomes,
)
from brokerbook.operators.receipts.history import deduplicate_and_flag_lines
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.scratch import materialize

# Receipt statuses with an outstanding balance: issued and partly collected.
OPEN_STATUSES = (21, 24)

# Each age band's inclusive upper bound, in days.
AGE_BANDS = {"0-30": 30, "31-60": 60, "61-90": 90, "91-180": 180}
OLDEST_BAND = "181+"

DELAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def reconcile_files(lines: DataFrame) -> DataFrame:
    """Count each file's raw lines by processing outcome. The seven counts add up to ``line_count``."""
    deduplicated = materialize(
        deduplicate_and_flag_lines(lines).selectExpr(
            *EVENT_FIELDS, "copies", "already_seen"
        )
    )
    outcomes = compute_movement_outcomes(deduplicated.where("NOT already_seen"))
    combined = union_by_name(
        [
            lines.selectExpr("batch", "true AS arrived"),
            deduplicated.select("batch", "copies", "already_seen"),
            outcomes.selectExpr("arrived_in AS batch", "state", "released_by"),
        ]
    )
    valid_count = F.sum(zeroifnull("copies"))
    state = col("state")
    return combined.groupBy("batch").agg(
        count("arrived").alias("line_count"),
        (count("arrived") - valid_count).alias("rejected"),
        (valid_count - count("copies")).alias("repeated"),
        count_if("already_seen").alias("already_seen"),
        (count_if(state == TXN_SENT) - count("released_by")).alias("direct_events"),
        count("released_by").alias("released"),
        count_if(state == PARKED).alias("parked"),
        count_if(state == ORDER_ONLY_STATE).alias("order_only"),
    )


def summarize_pending_collections(history: DataFrame, today: date) -> DataFrame:
    """Aggregate the collections not yet released by an issue, per operation, risk and currency."""
    is_early = matches_type_and_status(EARLY_COLLECTION).alias("early")
    file_totals = materialize(
        history.where(matches_type_and_status(EARLY_COLLECTION, RELEASING_ISSUE))
        .groupBy(*RELEASE_KEY, "currency_code", "batch", is_early)
        .agg(
            count("*").alias("lines"),
            F.sum("risk_amount").alias("amount"),
            F.min("movement_date").alias("since"),
        )
    )
    last_issues = (
        file_totals.where("NOT early")
        .groupBy(*RELEASE_KEY)
        .agg(F.max("batch").alias("last_issue"))
    )
    parked = lookup(file_totals.where("early"), last_issues, RELEASE_KEY).where(
        "(last_issue >= batch) IS NOT TRUE"
    )
    return parked.groupBy(*RELEASE_KEY, "currency_code").agg(
        F.sum("lines").alias("parked_rows"),
        F.sum("amount").cast("decimal(28,3)").alias("parked_amount"),
        F.min("batch").alias("first_batch"),
        datediff(lit(today), F.min("since")).alias("days_waiting"),
        (count("last_issue") > 0).alias("had_earlier_issue"),
    )


def age_open_receipts(receipt_states: DataFrame, today: date) -> DataFrame:
    """Aggregate outstanding premium per modality, currency and age band (days since issue)."""
    age_days = datediff(lit(today), "issue_date")
    band_conditions = [
        (age_days.isNull(), "unknown"),
        *((age_days <= max_days, band) for band, max_days in AGE_BANDS.items()),
    ]
    outstanding = zeroifnull("total_amount") - zeroifnull("collected_amount")
    return (
        receipt_states.where(col("status_code").isin(*OPEN_STATUSES))
        .withColumns(
            {
                "modality": extract_modality("operation_code"),
                "age_band": first_match(band_conditions, OLDEST_BAND),
            }
        )
        .groupBy("modality", "currency_code", "age_band")
        .agg(
            count("*").alias("receipt_count"),
            count_distinct("operation_code").alias("policy_count"),
            F.sum(outstanding).cast("decimal(29,3)").alias("outstanding"),
        )
    )


def compute_collection_delays(history: DataFrame) -> DataFrame:
    """Compute approximate quantiles of days from issue to collection per modality and payment form, using mergeable sketches."""
    delays = history.where(matches_type_and_status(*EVENT_RULES[COLLECTED])).select(
        extract_modality("operation_code").alias("modality"),
        "payment_form",
        datediff("collection_date", "issue_date").alias("delay"),
    )
    quantiles = percentile_approx("delay", list(DELAY_QUANTILES.values()))
    return (
        delays.where("delay IS NOT NULL")
        .groupBy("modality", "payment_form")
        .agg(
            count("*").alias("line_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )
