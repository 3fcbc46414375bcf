"""Gap-free row numbering for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from brokerbook.functions.logic import ColumnOrName
from brokerbook.operators.keyed import lookup
from brokerbook.sources.scratch import checkpoint

# Offset rows are narrow, so this keeps a broadcast within tens of megabytes.
MAX_BROADCAST_OFFSETS = 200_000

# Maximum rows per key that one task can sort or hold in memory without becoming a straggler.
MAX_GROUP_ROWS = 100_000
# Keys are counted in this many hash buckets, which caps the number of partial counts that each task shuffles.
KEY_HASH_BUCKETS = 1 << 14


def may_have_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key may exceed ``MAX_GROUP_ROWS`` rows. Keys share buckets, so false positives are possible."""
    bucket_counts = df.groupBy(pmod(xxhash64(*keys), KEY_HASH_BUCKETS)).count()
    return not bucket_counts.where(col("count") > MAX_GROUP_ROWS).isEmpty()


def number_rows_in_small_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Like :func:`number_rows`, for high-cardinality keys that usually have few rows each.

    Unless there is a hot key, a plain window takes one shuffle, whereas range partitioning needs an offset per key.
    """
    if may_have_hot_key(df, keys):
        return number_rows(df, keys, order, output_col)
    return df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint"),
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str,
    *,
    keep_sorted: bool = False,
) -> DataFrame:
    """Add the bigint column ``output_col``, numbering rows from 1 per key by ``order``; null keys group together.

    Equivalent to ``row_number``, but not limited to one task per key: the rows are range-partitioned and sorted,
    numbered within each partition, and offset by the key's row count in earlier partitions. The partitions are
    checkpointed, so losing an executor cannot change a number. ``order`` should be unique per row, as tied rows
    go to the same partition. With ``keep_sorted``, the result is sorted by key and row number.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    numbered = number_presorted_rows(
        sorted_df.withColumn("_range", spark_partition_id()),
        keys,
        ["_range"],
        output_col,
        keep_sorted,
    )
    return numbered.drop("_range")


def number_presorted_rows(
    df: DataFrame,
    keys: Sequence[str],
    chunk_cols: Sequence[str],
    output_col: str,
    keep_sorted: bool = False,
) -> DataFrame:
    """Number rows that are already sorted, such as the lines of text file splits.

    Rows with the same ``keys`` and ``chunk_cols`` must be contiguous within one partition. Each key's chunks
    are numbered in ``chunk_cols`` order.
    """
    indexed = checkpoint(df.withColumn(output_col, monotonically_increasing_id()))
    chunk_stats = indexed.groupBy(*keys, *chunk_cols).agg(
        count("*").alias("size"), F.max(output_col).alias("last_place")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*keys or [lit(0)]).orderBy(*chunk_cols)
    )
    offsets = checkpoint(
        chunk_stats.select(
            *keys, *chunk_cols, (cumulative_count - col("last_place")).alias("_offset")
        )
    )

    can_broadcast = offsets.count() <= MAX_BROADCAST_OFFSETS
    joined = lookup(
        indexed,
        broadcast(offsets) if can_broadcast else offsets,
        [*keys, *chunk_cols],
        match_nulls=True,
    )
    numbered = joined.withColumn(output_col, col(output_col) + col("_offset")).drop(
        "_offset"
    )
    return (
        numbered.orderBy(*keys, output_col)
        if keep_sorted and not can_broadcast
        else numbered
    )
