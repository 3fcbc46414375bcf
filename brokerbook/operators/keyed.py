"""Skew-resistant lookups and per-key deduplication.

A window over a hot key sends all its rows to one task. These operators therefore aggregate first,
which combines rows before the shuffle, and join the result back with :func:`lookup`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    equal_null,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
)

from brokerbook.functions.logic import ColumnOrName

JoinKeys = Sequence[str] | Mapping[str, ColumnOrName]

# With a few numeric columns per row, this keeps a broadcast within tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough; otherwise joins shuffle the DataFrame.

    This triggers a count, and expects a materialized DataFrame with narrow rows.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row, or a small bounded number of rows, per key.

    ``on`` lists the shared join keys, or maps each key column of ``table`` to a column of ``rows``.
    The table's key columns are dropped from the result. Spark broadcasts the table if it is small enough.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle,
    and a table that was just aggregated on the key needs no further shuffle. A null-safe comparison hashes
    differently and so forces one; when nulls must not match, they are filtered out of the table instead.
    """
    join_keys = on if isinstance(on, Mapping) else {name: name for name in on}
    if not match_nulls:
        table = table.where(" AND ".join(f"{name} IS NOT NULL" for name in join_keys))
    key_aliases = {name: f"_table_{name}" for name in join_keys}
    condition = [
        equal_null(left_key, key_aliases[name]) for name, left_key in join_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_stored(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`lookup`, for a table that is read directly from storage.

    A plain equi-join lets Spark reuse existing partitioning or bucketing on either side.
    """
    key_aliases = {name: f"_table_{name}" for name in on}
    condition = [col(name) == col(alias) for name, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(
    rows: DataFrame, other: DataFrame, on: JoinKeys, *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return lookup(
        rows, other.select(*on).distinct(), on, "left_semi", match_nulls=match_nulls
    )


def without(
    rows: DataFrame, other: DataFrame | None, on: JoinKeys, *, match_nulls: bool = False
) -> DataFrame:
    """Anti-join ``rows`` against ``other``, which may be None if that table has not been written yet."""
    if other is None:
        return rows
    return lookup(
        rows, other.select(*on).distinct(), on, "left_anti", match_nulls=match_nulls
    )


def flag_matching(
    rows: DataFrame, other: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, which is true if the row's key exists in ``other``."""
    distinct_keys = other.select(*on).distinct().withColumn(flag_col, lit(True))
    return lookup(rows, distinct_keys, on).withColumn(flag_col, isnotnull(flag_col))


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the keys and ``columns`` of the first row per key by ``order``; nulls sort first."""
    first_row = min_by(struct(*columns), struct(*order))
    return (
        rows.groupBy(*keys)
        .agg(first_row.alias("_picked"))
        .selectExpr(*keys, "_picked.*")
    )


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the keys and ``columns`` of the last row per key by ``order``; nulls sort first."""
    last_row = max_by(struct(*columns), struct(*order))
    return (
        rows.groupBy(*keys)
        .agg(last_row.alias("_picked"))
        .selectExpr(*keys, "_picked.*")
    )


def distinct_lines(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate each file's lines on ``fields``, keeping the lowest ``row_id`` and the number of ``copies``."""
    return lines.groupBy("batch", *fields).agg(
        F.min("row_id").alias("row_id"), count("*").alias("copies")
    )


def upsert(
    existing: DataFrame | None, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing all rows of each matching key; null keys match each other."""
    if existing is None:
        return updates
    return without(existing, updates, keys, match_nulls=True).unionByName(updates)
