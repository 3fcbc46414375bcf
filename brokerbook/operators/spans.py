"""Process spans (date intervals) as step functions, without a range join.

Days are non-negative integers, and a span is inclusive of its ``first`` and ``last`` day. Every window runs over
rows pre-aggregated to one per day, so partition size is bounded by the calendar, not by the number of spans per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lag,
    lead,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from brokerbook.functions.logic import ColumnOrName, to_column
from brokerbook.operators.keyed import lookup
from brokerbook.operators.rows import union_by_name

# Day number of 1970-01-01, large enough to keep all earlier dates non-negative.
_DAY_NUMBER_OFFSET = 1 << 31


def to_day_number(date: ColumnOrName) -> Column:
    """Convert a date to the non-negative day number used in spans."""
    return unix_date(date).cast("bigint") + _DAY_NUMBER_OFFSET


def from_day_number(day: ColumnOrName) -> Column:
    """Convert a day number back to a date; the inverse of :func:`to_day_number`."""
    return date_from_unix_date((to_column(day) - _DAY_NUMBER_OFFSET).cast("int"))


def compute_max_active_rank(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest active ``rank`` as of each ``day`` on which a key's spans change, or null if none is active.

    Each span is split in two at its ``level``, the highest bit in which its endpoints differ. With days grouped into
    aligned blocks of 2 ** level, one part is a suffix of an even block and the other is a prefix of the next odd
    block. A running maximum, forwards in even blocks and backwards in odd ones, then gives the highest rank covering
    a day, so each day probes one block per level. Null keys are grouped together.
    """
    spans = spans.where("first <= last").withColumn(
        "level", expr("length(bin(first ^ last)) - 1")
    )
    endpoints = spans.selectExpr(
        *keys, "level", "rank", "explode(array(first, last)) AS day"
    )
    change_days = spans.selectExpr(
        *keys, "explode(array(first, last + 1)) AS day"
    ).distinct()
    levels = spans.select(*keys, "level").distinct()
    probes = lookup(change_days, levels, keys, "inner", match_nulls=True).withColumn(
        "asked", lit(True)
    )

    entries = union_by_name([endpoints, probes]).groupBy(*keys, "level", "day")
    entries = entries.agg(F.max("rank").alias("rank"), F.max("asked").alias("asked"))
    block = expr("shiftright(day, level)")
    sort_key = when(block % 2 == 0, col("day")).otherwise(-col("day"))
    running_max = F.max("rank").over(
        Window.partitionBy(*keys, "level", block).orderBy(sort_key)
    )
    return (
        entries.withColumn("rank", running_max)
        .where("asked")
        .groupBy(*keys, "day")
        .agg(F.max("rank").alias("rank"))
    )


def compute_deltas(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Convert measures effective from each ``day`` into deltas from the previous row. Expects one row per key and day."""
    window = Window.partitionBy(*keys).orderBy("day")
    return df.withColumns(
        {name: col(name) - zeroifnull(lag(name).over(window)) for name in measures}
    )


def compute_running_totals(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum any number of deltas per key and ``day`` into running totals, treating nulls as zero."""
    daily_deltas = deltas.groupBy(*keys, "day").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    window = Window.partitionBy(*keys).orderBy("day")
    return daily_deltas.withColumns(
        {name: zeroifnull(F.sum(name).over(window)) for name in measures}
    )


def collapse_to_spans(df: DataFrame, keys: Sequence[str], state: Column) -> DataFrame:
    """Merge consecutive rows with the same ``state``, effective from each ``day``, into spans. Drop null-state spans."""
    window = Window.partitionBy(*keys).orderBy("day")
    states = df.select(*keys, "day", state.alias("state"))
    transitions = states.withColumn("before", lag("state").over(window)).where(
        "state IS DISTINCT FROM before"
    )
    last_day = (lead("day").over(window) - 1).alias("last")
    return transitions.select(
        *keys, col("day").alias("first"), last_day, "state"
    ).where("state IS NOT NULL")
