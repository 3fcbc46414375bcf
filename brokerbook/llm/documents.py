"""Corpus table schemas and helpers for joining results back to documents."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, lit, struct, xxhash64

from brokerbook.llm.batches import apply_text_defaults
from brokerbook.operators.key_filter import BLOOM_FILTER_WORDS, bloom_word_and_mask
from brokerbook.operators.keyed import lookup
from brokerbook.sources.scratch import Materializer

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

# Above this many keys, the Bloom filter's false positive rate exceeds 1/7.
FILTER_KEYS = 16 * BLOOM_FILTER_WORDS
ROWS_PER_FILE = 500_000


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from its Parquet file or directory."""
    return (
        apply_text_defaults(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{base_path}/{name}.parquet")
    )


def document_key_columns() -> dict[str, Column]:
    """Return the composite key that identifies a document even when ids are null or duplicated.

    Rows with the same id and text count as one document.
    """
    return {"doc_id": col("doc_id"), "text_key": xxhash64("text")}


def attach(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> tuple[DataFrame, str]:
    """Null-safe join to a lookup table with one row per key, avoiding column name collisions with ``df``.

    ``on`` maps the lookup table's key columns to expressions over ``df``. Returns ``df`` with a new struct column
    holding the matching lookup row, and the name of that column.
    """
    struct_name = f"attached_{uuid.uuid4().hex}"
    condition = [expr.eqNullSafe(col(struct_name)[key]) for key, expr in on.items()]
    return (
        df.join(lookup_df.select(struct("*").alias(struct_name)), condition, how),
        struct_name,
    )


def attach_sparse(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Like :func:`attach`, for a materialized lookup table that matches only a subset of the rows.

    If its keys fit in a Bloom filter, ``df`` is scanned twice and rows rejected by the filter skip the shuffle.
    """
    if lookup_df.count() > FILTER_KEYS:
        return attach(df, lookup_df, on)
    bloom_df, might_contain = _build_bloom_filter(df, lookup_df, on)
    joined_df, struct_name = attach(
        df.join(bloom_df, might_contain, "left_semi"), lookup_df, on
    )
    return (
        joined_df.union(
            df.join(bloom_df, might_contain, "left_anti").withColumn(
                struct_name, lit(None)
            )
        ),
        struct_name,
    )


def bloom_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null-safe inner join of large rows to a materialized lookup table with one row per key.

    ``df`` is prefiltered with a Bloom filter of the lookup keys, so few unmatched rows are shuffled. The filter's
    size is bounded: a very large key set only increases the false positive rate.
    """
    lookup_df = lookup_df.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    bloom_df, might_contain = _build_bloom_filter(
        df, lookup_df, {key: col(key) for key in keys}
    )
    return lookup(
        df.join(bloom_df, might_contain, "left_semi"),
        lookup_df,
        keys,
        "inner",
        match_nulls=True,
    )


def compact_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Rebalance up to ``max_rows`` narrow rows to avoid writing many small files.

    The partition count is based on ``max_rows`` or the default parallelism, whichever needs more. Rebalancing
    happens last, so upstream stages keep their parallelism.
    """
    return df.hint(
        "rebalance",
        max(max_rows // ROWS_PER_FILE, df.sparkSession.sparkContext.defaultParallelism),
    )


def with_compaction(materializer: Materializer, max_rows: int) -> Materializer:
    """Wrap ``materializer`` to first apply :func:`compact_partitions`, for tables of up to ``max_rows`` rows."""
    return lambda df: materializer(compact_partitions(df, max_rows))


def _build_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column]
) -> tuple[DataFrame, list[Column]]:
    """Return a broadcast Bloom filter of the lookup keys and the join condition that probes it from ``df``."""
    key_schema = df.select(*on.values()).schema
    word, mask = bloom_word_and_mask(
        xxhash64(
            *(col(key).try_cast(field.dataType) for key, field in zip(on, key_schema))
        )
    )
    col_names = [f"filter_{uuid.uuid4().hex}" for _ in range(2)]
    bloom_df = lookup_df.groupBy(word).agg(bit_or(mask)).toDF(*col_names)
    word, mask = bloom_word_and_mask(xxhash64(*on.values()))
    return broadcast(bloom_df), [
        word == col(col_names[0]),
        col(col_names[1]).bitwiseAND(mask) == mask,
    ]
