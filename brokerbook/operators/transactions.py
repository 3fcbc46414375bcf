"""Operators on stored premium transactions: deduplication, risk codes, order states and assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    max_by,
    struct,
    substring,
    when,
)

from brokerbook.functions.casts import null_unless_matches
from brokerbook.functions.keys import extract_modality
from brokerbook.functions.logic import ColumnOrName, any_of, decode, first_match
from brokerbook.operators.classifiers import lookup_classifier
from brokerbook.operators.keyed import last_per_key, lookup, lookup_stored
from brokerbook.sources.scratch import materialize

STAGE_KEY = ("batch", "order_id", "line_no", "subline", "event_type")

# A risk code concatenates cover (1 digit), guarantee, risk and scope (2 digits each).
RISK_ACCOUNT_BY_COVER = {"1": "1", "2": "2", "3": "2"}

# Guarantee codes keyed by the digits after the cover: one map for modalities below 341, one for 341 and above.
FIRST_SCOPED_MODALITY = "341"
GUARANTEE_CODE_MAP = {
    "0101": "1",
    "0102": "2",
    "0201": "4",
    "0202": "5",
    "04": "3",
    "24": "24",
}
SCOPED_GUARANTEE_CODE_MAP = {"010101": "6", "010102": "7", "010202": "2"}


def join_transaction_columns(
    df: DataFrame, txns: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Add the given transaction columns with an inner join on ``txn_id``, dropping unmatched rows."""
    return lookup_stored(df, txns.select("txn_id", *columns), ["txn_id"], "inner")


def deduplicate_transactions(txns: DataFrame) -> DataFrame:
    """Keep the latest staged row for each transaction and count the removed duplicates in ``dropped_copies``.

    A row with a null key column cannot be identified as a duplicate, so it forms its own group.
    """
    non_key_columns = [name for name in txns.columns if name not in STAGE_KEY]
    null_key_discriminator = when(any_of(map(isnull, STAGE_KEY)), col("txn_id"))
    deduplicated = txns.groupBy(*STAGE_KEY, null_key_discriminator).agg(
        max_by(struct(*non_key_columns), "txn_id").alias("kept"),
        (count("*") - 1).alias("dropped_copies"),
    )
    return deduplicated.selectExpr(*STAGE_KEY, "kept.*", "dropped_copies").selectExpr(
        *txns.columns, "dropped_copies"
    )


def fill_risk_codes(txns: DataFrame) -> DataFrame:
    """Derive a missing ``guarantee_code`` or ``risk_account`` from ``risk_code`` and the order's modality."""
    risk_code = null_unless_matches("risk_code", "[0-9]{7}")
    modality = null_unless_matches(extract_modality("order_id"), "[0-9]{3}")
    risk_suffix = substring("risk_code", 2, 6)

    def lookup_guarantee_code(codes_by_prefix):
        return first_match(
            (risk_suffix.startswith(prefix), code)
            for prefix, code in codes_by_prefix.items()
        )

    derived_guarantee_code = first_match(
        [
            (risk_code.isNull() | modality.isNull(), None),
            (
                modality < FIRST_SCOPED_MODALITY,
                lookup_guarantee_code(GUARANTEE_CODE_MAP),
            ),
        ],
        default=lookup_guarantee_code(SCOPED_GUARANTEE_CODE_MAP),
    )
    return txns.withColumns(
        {
            "guarantee_code": coalesce("guarantee_code", derived_guarantee_code),
            "risk_account": coalesce(
                "risk_account",
                decode(substring(risk_code, 1, 1), RISK_ACCOUNT_BY_COVER),
            ),
        }
    )


def add_order_states(orders: DataFrame, txns: DataFrame) -> DataFrame:
    """Add the stored ``issued_state`` and ``collected_state`` from each order's latest transaction."""
    states = last_per_key(
        txns, ["order_id"], ["txn_id"], ["issued_state", "collected_state"]
    )
    return lookup(orders, states, ["order_id"])


def explode_assignments(txns: DataFrame, *columns: str) -> DataFrame:
    """Return one row per broker assignment, with ``txn_id``, the given columns and its 1-based index as ``set_no``."""
    exploded = txns.selectExpr(
        "txn_id", *columns, "posexplode(assignments) AS (place, entry)"
    )
    return exploded.selectExpr("txn_id", *columns, "place + 1 AS set_no", "entry.*")


def filter_by_period(df: DataFrame, period: str | None) -> DataFrame:
    """Filter to one yyyyMM period, or return all rows if no period is given."""
    return df.where(col("period_code") == period) if period else df


def get_latest_runs(credits: DataFrame) -> DataFrame:
    """Return the highest calculation run number of each period as ``latest_run``."""
    return credits.groupBy("period_code").agg(F.max("run_no").alias("latest_run"))


def add_latest_run(df: DataFrame, credits: DataFrame) -> DataFrame:
    """Add the ``latest_run`` of each row's period. The small lookup table is materialized first to avoid a shuffle."""
    return lookup_stored(df, materialize(get_latest_runs(credits)), ["period_code"])


def summarize_runs(credits: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Return one row per calculation run, with its credit count and its period's name, calendar and dates."""
    runs = credits.groupBy("period_code", "run_no").agg(
        count("*").alias("credit_count")
    )
    return lookup_classifier(
        runs,
        classifiers,
        "PERIOD",
        {"code": "period_code"},
        period_id="classifier_id",
        period_name="label",
        calendar="calendar",
        start_date="start_date",
        end_date="end_date",
    )
