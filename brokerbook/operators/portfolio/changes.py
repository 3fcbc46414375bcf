"""Diff two versions of the portfolio, whose rows have no primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    equal_null,
    expr,
    isnull,
    lit,
    when,
)

from brokerbook.functions.logic import first_match
from brokerbook.operators.pairing import SIDES, pair_rows
from brokerbook.sources.schemas import names
from brokerbook.sources.scratch import materialize

INSERTED = "INSERTED"
UPDATED = "UPDATED"
REMOVED = "REMOVED"

# Identifies a broker's share of a policy or bond. Movements can overwrite every other column, including the year.
HOLDING_KEY = names(
    "business_line policy_no product_id bond_no host_bond_no position_name"
)


def portfolio_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each changed row with its holding key, ``change`` type and other columns prefixed ``old_`` and ``new_``.

    Identical rows are removed first as a multiset difference, so only differing rows are sorted and paired. A
    remaining row is UPDATED if the other version has a remaining row with the same holding key, and
    ``changed_fields`` then lists the columns that differ. Rows of the same policy year are paired first, and multiple
    candidates are ordered by their column values. All comparisons are null-safe.
    """
    new = new.select(*old.columns)
    value_columns = [name for name in old.columns if name not in HOLDING_KEY]
    pairs = pair_rows(
        *_symmetric_difference(old, new), (*HOLDING_KEY, "policy_year"), HOLDING_KEY
    )
    change_type = first_match(
        [(isnull("old"), INSERTED), (isnull("new"), REMOVED)], UPDATED
    )
    changed_fields = concat_ws(
        ",",
        *(
            when(~equal_null(f"old.{name}", f"new.{name}"), name)
            for name in value_columns
        ),
    )
    return pairs.select(
        *(coalesce(f"new.{name}", f"old.{name}").alias(name) for name in HOLDING_KEY),
        change_type.alias("change"),
        when(change_type == UPDATED, changed_fields).alias("changed_fields"),
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in value_columns
            for side in SIDES
        ),
    )


def _symmetric_difference(
    old: DataFrame, new: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the equivalent of ``old.exceptAll(new)`` and ``new.exceptAll(old)`` using a single shuffle."""
    signed_rows = old.withColumn("_surplus", lit(1)).union(
        new.withColumn("_surplus", lit(-1))
    )
    net_counts = materialize(
        signed_rows.groupBy(*old.columns)
        .agg(F.sum("_surplus").alias("_surplus"))
        .where("_surplus != 0")
    )
    exploded = net_counts.withColumn(
        "_copy", expr("explode(sequence(1, abs(_surplus)))")
    )
    return exploded.where("_surplus > 0").select(*old.columns), exploded.where(
        "_surplus < 0"
    ).select(*old.columns)
