"""Record sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard scores a record by hashing the record's key with the shard id, and the lowest score wins. Scores are
independent across shards, so adding a shard or raising its weight only moves records into it, and removing a shard or
lowering its weight only moves records out of it. No other records move. Everything here runs in the JVM.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from brokerbook.functions.logic import ColumnOrName, to_column, let
from brokerbook.operators.numbering import number_rows

# Sort order within a shard. The last column lets duplicates of a row be spread across multiple tasks.
_SORT_COLUMNS = ("place", "content", "origin")


@dataclass(frozen=True)
class ShardLayout:
    """Weights by shard id. A shard's expected share of the keys is proportional to its weight."""

    weights: Mapping[int, float]

    def __post_init__(self):
        if not self.weights or not all(
            0 < weight < math.inf for weight in self.weights.values()
        ):
            raise ValueError(
                "a layout needs at least one shard, and every weight must be positive and finite"
            )

    @classmethod
    def even(cls, num_shards: int) -> ShardLayout:
        """Create a layout of equally weighted shards, numbered from 0."""
        return cls(dict.fromkeys(range(num_shards), 1.0))

    def grown(self, weight: float = 1.0) -> ShardLayout:
        """Return a copy of this layout with one more shard, which gets the next id."""
        return ShardLayout({**self.weights, max(self.weights) + 1: weight})

    def without(self, shard: int) -> ShardLayout:
        """Return a copy of this layout without ``shard``. The remaining shards keep their ids."""
        return ShardLayout(
            {
                shard_id: weight
                for shard_id, weight in self.weights.items()
                if shard_id != shard
            }
        )

    def shard_of(self, key: ColumnOrName) -> Column:
        """Return the shard id for ``key``. Keys are hashed as strings, so widening their type moves no records.

        Null is treated like any other key. Scores are exponentially distributed with the shard's weight as the rate,
        and ties go to the lower shard id.
        """
        shards_json = json.dumps(
            [
                {"shard": shard, "weight": float(weight)}
                for shard, weight in self.weights.items()
            ]
        )
        shards = from_json(
            lit(shards_json), "array<struct<shard: int, weight: double>>"
        )

        def score_shard(hashed_key: Column, entry: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(hashed_key, entry["shard"]), 12) + 0.5
            ) / 2.0**52
            return struct(
                (-log(uniform) / entry["weight"]).alias("wait"),
                entry["shard"].alias("shard"),
            )

        scores = let(
            _hash_key(key),
            lambda hashed_key: transform(
                shards, lambda entry: score_shard(hashed_key, entry)
            ),
        )
        return array_min(scores)["shard"]


def assign_shards(
    records: DataFrame, layout: ShardLayout, key: ColumnOrName = "doc_id"
) -> DataFrame:
    """Add a ``shard`` column that depends only on the key and the layout. Does not shuffle."""
    return records.withColumn("shard", layout.shard_of(key))


def assign_slots(
    records: DataFrame, layout: ShardLayout, key: ColumnOrName = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard in a deterministic pseudorandom order.

    Records are ordered by key hash, so those that still share a shard under another layout keep their relative order.
    Records with the same key, including null, are adjacent and ordered by content hash; duplicate rows each get a
    slot. Numbering is distributed across tasks, even within a single shard or hot key. Empty input gives an empty
    result. The input is scanned twice.
    """
    numbered = number_rows(
        _pack_with_sort_keys(records, layout, key), ["shard"], _SORT_COLUMNS, "slot"
    )
    return numbered.select(
        *_unpack_record_columns(records, "shard", "slot"),
        "shard",
        (col("slot") - 1).alias("slot"),
    )


def write_shards(
    records: DataFrame, layout: ShardLayout, path: str, key: ColumnOrName = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = (
        _pack_with_sort_keys(records, layout, key)
        .repartitionByRange("shard", *_SORT_COLUMNS)
        .sortWithinPartitions("shard", *_SORT_COLUMNS)
    )
    ordered.select(
        *_unpack_record_columns(records, "shard"), "shard"
    ).write.partitionBy("shard").parquet(path)


def find_moved_records(
    records: DataFrame,
    old_layout: ShardLayout,
    new_layout: ShardLayout,
    key: ColumnOrName = "doc_id",
) -> DataFrame:
    """Return the records that change shard between layouts, with ``from_shard`` and ``to_shard``. Does not shuffle."""
    shard_columns = {
        "from_shard": old_layout.shard_of(key),
        "to_shard": new_layout.shard_of(key),
    }
    return records.withColumns(shard_columns).where("from_shard != to_shard")


def _hash_key(key: ColumnOrName) -> Column:
    return xxhash64(to_column(key).cast("string"))


def _pack_with_sort_keys(
    records: DataFrame, layout: ShardLayout, key: ColumnOrName
) -> DataFrame:
    """Add the shard and sort keys, nesting each record in a struct to avoid column name collisions."""
    packed = records.select(
        struct("*").alias("record"),
        layout.shard_of(key).alias("shard"),
        _hash_key(key).alias("place"),
    )
    # Cast the record to a string first, because not every column type can be hashed.
    return packed.withColumns(
        {
            "content": xxhash64(col("record").cast("string")),
            "origin": spark_partition_id(),
        }
    )


def _unpack_record_columns(records: DataFrame, *excluded: str) -> list[Column]:
    return [
        col("record")[name].alias(name)
        for name in records.columns
        if name.lower() not in excluded
    ]
