"""Bloom filters on join keys, which let most rows of a large table bypass the join's shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from brokerbook.operators.keyed import lookup
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.scratch import materialize

# Maximum number of 64-bit words in a Bloom filter. Only non-zero words are stored and broadcast.
BLOOM_FILTER_WORDS = 1 << 18


class KeyBloomFilter:
    """A Bloom filter of the keys, including nulls, that occur in ``at_least`` rows or more.

    Only key hashes are shuffled. The filter's size is bounded, so more keys only raise the false positive rate.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], at_least: int = 1):
        self._digest = xxhash64(*keys).alias("_digest")
        key_hashes = rows.select(self._digest)
        if at_least > 1:
            key_hashes = (
                key_hashes.groupBy("_digest").count().where(col("count") >= at_least)
            )
        word_index, mask = bloom_word_and_mask(col("_digest"))
        self._words = materialize(
            key_hashes.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. Key column types must match the filter's."""
        word_index, mask = bloom_word_and_mask(col("_digest"))
        joined = rows.select("*", self._digest).join(
            broadcast(self._words), word_index == col("_word"), "left"
        )
        might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            joined.where(condition).drop("_digest", "_word", "_bits")
            for condition in (might_match, ~might_match)
        )


def lookup_some(
    rows: DataFrame, table: DataFrame, on: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Left :func:`lookup` for a table that matches only some of the rows. Join key types must be the same on both sides.

    ``rows`` is scanned twice, so it should be materialized. Rows ruled out by a Bloom filter of the table's keys
    are not shuffled.
    """
    table = materialize(table)
    candidates, unmatched = KeyBloomFilter(table, on).split(rows)
    return union_by_name(
        [lookup(candidates, table, on, match_nulls=match_nulls), unmatched]
    )


def bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a key hash, and the mask of its three bits in that word."""
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return pmod(shiftright(key_hash, 18), BLOOM_FILTER_WORDS), bit1.bitwiseOR(
        bit2
    ).bitwiseOR(bit3)
