"""Key lookups and updates on large hash-bucketed tables, pruned to the buckets that contain the keys.

The bucket count is derived from the table's ``rows_per_bucket``. A table is rebucketed once it doubles in size.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, coalesce, struct, xxhash64

from brokerbook.sources.bucketing import (
    BUCKET,
    ROW_KEY,
    get_bucket_id,
    read_buckets,
    add_row_key,
)
from brokerbook.sources.warehouse import Snapshot, Table, Transaction

MIN_BUCKETS = 4


def overwrite_buckets(
    txn: Transaction, table: Table, df: DataFrame, estimated_rows: int
) -> None:
    """Overwrite the whole table with ``df``, deriving the bucket count from ``estimated_rows``."""
    num_buckets = max(MIN_BUCKETS, ceil(estimated_rows / table.rows_per_bucket))
    txn.overwrite(
        table,
        _rebalance_by_bucket(df, table, num_buckets),
        [str(bucket_id) for bucket_id in range(num_buckets)],
    )


def stored_rows(snapshot: Snapshot, table: Table, keys: DataFrame) -> DataFrame | None:
    """Return the rows matching ``keys`` without shuffling the table, or None if the table does not exist yet."""
    if not snapshot.has(table):
        return None
    lookup_keys_df = add_row_key(
        keys.select(*table.bucket_by).distinct(), table.bucket_by
    ).select(ROW_KEY)
    return (
        _read_selected_buckets(
            snapshot, table, [*_estimate_keys_per_bucket(snapshot, table, keys)]
        )
        .join(lookup_keys_df, ROW_KEY, "left_semi")
        .drop(ROW_KEY)
    )


def upsert_rows(
    txn: Transaction, table: Table, updates_df: DataFrame, keys: DataFrame | None = None
) -> None:
    """Upsert ``updates_df`` into the table. Both must have at most one row per key.

    Only the updates are shuffled. Each task merges them into one existing bucket and writes it as one file. If the
    updates are expensive to compute, pass a cheaper DataFrame of just their ``keys`` to select the buckets.
    """
    keys = updates_df if keys is None else keys
    if not txn.has(table):
        overwrite_buckets(
            txn, table, updates_df, keys.agg(_approx_key_count(table)).first()[0]
        )
    elif affected_buckets := _rebucket_if_needed(txn, table, keys):
        existing_df = _read_selected_buckets(txn, table, affected_buckets)
        row_struct = struct(*existing_df.drop(ROW_KEY).columns)
        new_df = add_row_key(updates_df, table.bucket_by).select(
            ROW_KEY, row_struct.alias("new")
        )
        merged_df = existing_df.select(ROW_KEY, row_struct.alias("old")).join(
            new_df, ROW_KEY, "full"
        )
        txn.replace(
            table,
            merged_df.select(coalesce("new", "old").alias("row")).select("row.*"),
            affected_buckets,
        )


def update_buckets(
    txn: Transaction,
    table: Table,
    keys: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the buckets containing ``keys`` by applying ``update_fn`` to their rows. Keys may be heavily skewed."""
    if affected_buckets := _rebucket_if_needed(txn, table, keys):
        txn.replace(
            table,
            _rebalance_by_bucket(
                update_fn(txn.read(table, affected_buckets)),
                table,
                len(txn.slices(table)),
            ),
            affected_buckets,
        )


def _estimate_keys_per_bucket(
    snapshot: Snapshot, table: Table, keys: DataFrame
) -> dict[str, int]:
    """Return the approximate distinct key count for each bucket that ``keys`` hash to."""
    return dict(
        keys.groupBy(get_bucket_id(table.bucket_by, len(snapshot.slices(table))))
        .agg(_approx_key_count(table))
        .collect()
    )


def _approx_key_count(table: Table) -> Column:
    return approx_count_distinct(xxhash64(*table.bucket_by), 0.1)


def _rebucket_if_needed(txn: Transaction, table: Table, keys: DataFrame) -> list[str]:
    """Rebucket the table if it has outgrown its bucket count, then return the bucket IDs for ``keys``.

    The full table is scanned only if the affected buckets would exceed their capacity.
    """
    key_counts = _estimate_keys_per_bucket(txn, table, keys)
    bucket_capacity = 2 * table.rows_per_bucket
    incoming_count = sum(key_counts.values())
    if txn.read(table, key_counts).count() + incoming_count > bucket_capacity * len(
        key_counts
    ):
        estimated_rows = txn.read(table).count() + incoming_count
        if estimated_rows > bucket_capacity * len(txn.slices(table)):
            overwrite_buckets(txn, table, txn.read(table), estimated_rows)
            key_counts = _estimate_keys_per_bucket(txn, table, keys)
    return list(key_counts)


def _read_selected_buckets(
    snapshot: Snapshot, table: Table, bucket_ids: list[str]
) -> DataFrame:
    empty_df = add_row_key(snapshot.read(table, []), table.bucket_by)
    bucket_dirs = snapshot.outputs(table)
    if not bucket_ids:
        return empty_df
    return read_buckets(
        snapshot.spark,
        empty_df.schema,
        len(bucket_dirs),
        snapshot.root,
        [bucket_dirs[bucket_id] for bucket_id in bucket_ids],
    )


def _rebalance_by_bucket(df: DataFrame, table: Table, num_buckets: int) -> DataFrame:
    """Repartition by bucket to minimize the number of output files. Adaptive query execution splits skewed buckets."""
    return (
        df.withColumn(BUCKET, get_bucket_id(table.bucket_by, num_buckets))
        .hint("rebalance", BUCKET)
        .drop(BUCKET)
    )
