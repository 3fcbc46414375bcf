"""Merge movements into the portfolio.

Movements only affect each other within a cover: a credit policy, or a single bond of a surety policy.
Spark deduplicates each cover's stored rows by their terms and sorts its movements, :mod:`rules` computes
the changes to those terms, and a join applies the changes to the rows. This way the full stored rows
never pass through the single task that processes their cover.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, nvl2, struct, when

from brokerbook.codes import CREDIT, OPEN_END_DATE, PENDING, SURETY
from brokerbook.functions.logic import any_of
from brokerbook.operators.keyed import last_per_key, lookup, semi_join, without
from brokerbook.operators.ordered_fold import HOT_KEY_THRESHOLD, Fold, fold_groups
from brokerbook.operators.portfolio.busy_covers import fold_bond, fold_credit_policy
from brokerbook.operators.portfolio.rules import (
    ACTIVE,
    RATE_COLUMNS,
    TERM_COLUMNS,
    VOID,
    BondRules,
    CreditRules,
)
from brokerbook.operators.portfolio.special_rates import (
    BLOCK_SIZE,
    RATE_SOURCE_KEY,
    compute_new_bond_rates,
)
from brokerbook.operators.rows import union_by_name

POLICY_KEY = ("policy_no", "product_id")
BOND_KEY = (*POLICY_KEY, "bond_no", "host_bond_no")

# Columns that a movement writes but no rule reads.
DETAIL_COLUMNS = ("share_pct", "premium", "holder_tax_id", "holder_name")

# Sentinel that the surety feed uses for an open end date.
FEED_OPEN_END_DATE = date(2099, 12, 31)

_CHANGE_COLUMNS = (*TERM_COLUMNS, "details", "origin", *RATE_COLUMNS)
CREDIT_FOLD = Fold(CreditRules().fold, fold_credit_policy, _CHANGE_COLUMNS)
BOND_FOLD = Fold(
    BondRules().fold, fold_bond, (*_CHANGE_COLUMNS, "born", "since", "until")
)


def merge_credit(
    portfolio: DataFrame, movements: DataFrame, busy_above: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Apply pending credit movements in file and line order, and return the portfolio's credit rows."""
    stored = portfolio.where(col("business_line") == CREDIT)
    derived_columns = {
        "share_pct": (col("broker_share") * 100).cast("decimal(20,3)"),
        # Credit files do not include the holder name.
        "holder_name": lit(""),
        "active": when(col("start_date") == col("end_date"), VOID).otherwise(ACTIVE),
    }
    pending = movements.where(col("state") == PENDING).withColumns(derived_columns)
    changes = _fold_covers(stored, pending, POLICY_KEY, CREDIT_FOLD, busy_above)
    inserted = changes.where("origin IS NULL").withColumn("business_line", lit(CREDIT))
    return _apply_changes(stored, POLICY_KEY, changes, inserted)


def merge_surety(
    portfolio: DataFrame,
    movements: DataFrame,
    block_size: int = BLOCK_SIZE,
    busy_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Apply pending surety movements in file and line order, and return the portfolio's surety rows.

    The bonds of a policy are merged in parallel; rates inherited across bonds are filled in afterwards.
    """
    stored = portfolio.where(col("business_line") == SURETY)
    expiry = col("expiry_date")
    derived_columns = {
        "policy_year": lit(0),
        "share_pct": lit(100).cast("decimal(20,3)"),
        "start_date": col("effect_date"),
        "end_date": when(expiry == FEED_OPEN_END_DATE, OPEN_END_DATE).otherwise(expiry),
        "active": lit(ACTIVE),
    }
    pending = movements.where(col("state") == PENDING).withColumns(derived_columns)
    versions = _fold_covers(stored, pending, BOND_KEY, BOND_FOLD, busy_above)
    unchanged = without(stored, pending, BOND_KEY)
    inherited_rates = compute_new_bond_rates(
        union_by_name([versions, unchanged]), stored, block_size, busy_above
    )

    changes = versions.where("until IS NULL")
    inserted = lookup(
        changes.where("origin IS NULL").drop(*RATE_COLUMNS),
        inherited_rates,
        [*RATE_SOURCE_KEY, "born"],
    )
    return _apply_changes(
        stored, BOND_KEY, changes, inserted.withColumn("business_line", lit(SURETY))
    )


def _fold_covers(
    stored: DataFrame,
    movements: DataFrame,
    key: Sequence[str],
    fold: Fold,
    busy_above: int,
) -> DataFrame:
    """Run ``fold`` over every cover that has movements.

    The result contains the key, the new terms and ``details``, the replaced stored terms as ``origin``
    (null for an insert), the special rates and, for bonds, the sequence keys of each version.
    """
    # Among rows with the same terms, only the one with the highest rates can be a rate source.
    stored_terms = last_per_key(
        semi_join(stored, movements, key),
        [*key, *TERM_COLUMNS],
        RATE_COLUMNS,
        RATE_COLUMNS,
    )
    # A movement with a null key column gets its own group: it must not match any row or any other such movement.
    null_key_id = when(any_of(map(isnull, key)), col("row_id")).alias("alone")
    details = struct(*DETAIL_COLUMNS).alias("details")
    movement_records = movements.select(
        *key, null_key_id, "batch", "row_id", "movement_type", *TERM_COLUMNS, details
    )
    if "born" in fold.result:
        sequence_key = struct("batch", "row_id")
        movement_records = movement_records.withColumns(
            {
                "born": sequence_key,
                "since": sequence_key,
                "until": when(lit(False), sequence_key),
            }
        )
    records = union_by_name(
        [stored_terms.withColumn("origin", struct(*TERM_COLUMNS)), movement_records]
    )
    return fold_groups(
        records, [*key, "alone"], ["batch", "row_id"], fold, busy_above
    ).drop("alone")


def _apply_changes(
    stored: DataFrame, key: Sequence[str], changes: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Update the stored rows with any new terms and details, and append the inserted rows."""
    new_values = changes.select(
        *key, "origin", struct(*TERM_COLUMNS).alias("terms"), "details"
    )
    joined = lookup(
        stored.withColumn("origin", struct(*TERM_COLUMNS)), new_values, [*key, "origin"]
    )
    source_by_column = dict.fromkeys(TERM_COLUMNS, "terms") | dict.fromkeys(
        DETAIL_COLUMNS, "details"
    )
    updated = joined.withColumns(
        {
            name: nvl2(source, f"{source}.{name}", name)
            for name, source in source_by_column.items()
        }
    )
    return union_by_name([updated, inserted.select("*", "details.*")]).selectExpr(
        *stored.columns
    )
