"""Pair each document with the next one, without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    inline,
    isnull,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

RANGES_PER_PARTITION = 8
SAMPLES_PER_RANGE = 8
MAX_RANGES = 20_000


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text`` by ascending id, wrapping around; the texts are shuffled once.

    Null ids sort last, and ties are broken by text hash. The rows are range-partitioned on sampled boundaries.
    Each range's first row is also replicated to the end of the previous range, flagged as ``guest``.
    """
    rows = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    sort_key = struct(
        isnull("doc_id").alias("unnamed"),
        coalesce("doc_id", lit(0)).cast("long").alias("id"),
        xxhash64("text").alias("hash"),
    )
    boundaries = _sample_range_boundaries(
        rows.select(sort_key.alias("place")).select("place.*")
    )
    if not boundaries:
        return rows.withColumn("next_text", col("text"))
    boundaries_json = ", ".join(
        f'{{"unnamed": {str(is_null).lower()}, "id": {doc_id}, "hash": {text_hash}}}'
        for is_null, doc_id, text_hash in boundaries
    )
    range_starts = from_json(
        lit(f"[{boundaries_json}]"),
        "array<struct<unnamed: boolean, id: long, hash: long>>",
    )

    with_range = rows.withColumn("place", sort_key).withColumn(
        "home", _find_range_index(range_starts, len(boundaries), col("place"))
    )
    own_range = struct(col("home").alias("range"), lit(False).alias("guest"))
    previous_range = struct(
        pmod(col("home") - 1, lit(len(boundaries))).alias("range"),
        lit(True).alias("guest"),
    )
    target_ranges = when(
        range_starts[col("home")] == col("place"), array(own_range, previous_range)
    ).otherwise(array(own_range))
    replicated = with_range.select("doc_id", "text", "place", inline(target_ranges))
    next_text = lead("text").over(Window.partitionBy("range").orderBy("guest", "place"))
    return (
        replicated.withColumn("next_text", next_text)
        .where("NOT guest")
        .select("doc_id", "text", "next_text")
    )


def _sample_range_boundaries(sort_keys: DataFrame) -> list[tuple]:
    """Return the minimum sort key and a bounded, evenly spaced sample of the others."""
    num_partitions = int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = (
        min(RANGES_PER_PARTITION * num_partitions, MAX_RANGES) * SAMPLES_PER_RANGE
    )
    sample = sorted(
        map(
            tuple,
            sort_keys.orderBy(xxhash64("id", "hash")).limit(sample_size).collect(),
        )
    )
    return sorted(
        {
            *map(tuple, sort_keys.orderBy(*sort_keys.columns).limit(1).collect()),
            *sample[::SAMPLES_PER_RANGE],
        }
    )


def _find_range_index(
    range_starts: Column, num_ranges: int, sort_key: Column
) -> Column:
    """Binary search the sorted ``range_starts`` for the index of the range that contains ``sort_key``."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(range_starts, index + step) <= sort_key, index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(num_ranges.bit_length()))]),
        lit(0),
        advance,
    )
