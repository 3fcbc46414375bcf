"""Corpus-wide removal of lines that are near-duplicates of an earlier line.

Each line is treated as a set of words, ordered rarest first by corpus frequency. Exact duplicates are collapsed,
then an exact set-similarity join (``prefix_join``) finds the distinct lines that have an earlier match. The search
shuffles only line sketches; the words are re-read for the few candidates. Finally, the line numbers to remove are
joined back to the affected documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from brokerbook.llm.arrays import owners, sorted_distinct
from brokerbook.llm.batches import (
    Columns,
    iter_batch_chunks,
    map_partitions,
    expand_struct,
)
from brokerbook.llm.counters import count_hashes, counter_index
from brokerbook.llm.documents import (
    attach_sparse,
    compact_partitions,
    with_compaction,
    bloom_join,
    document_key_columns,
)
from brokerbook.llm.linking import as_fraction
from brokerbook.llm.prefix_join import (
    SETS_PER_SHARD,
    SKETCH_SCHEMA,
    sketch_sets,
    find_sets_with_earlier_match,
)
from brokerbook.llm.words import Words
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.scratch import Materializer, materialize, work_area

LINE_KEY = ["doc_id", "text_key", "line_no"]

# Each 64-bit sort key packs the line's index in its batch, the word's frequency level and the low bits of its hash.
_LINE_BITS, _RARITY_BITS = 12, 8
_HASH_BITS = 64 - _LINE_BITS - _RARITY_BITS


def remove_duplicate_lines(
    documents: DataFrame, threshold: float = 0.8, sets_per_shard: int = SETS_PER_SHARD
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and add their zero-based line numbers as ``removed_lines``.

    Texts are split on line feeds. A line is removed if its set of unnormalized words has a Jaccard similarity of
    at least ``threshold`` with any earlier line, even one that is itself removed. Lines are ordered by ``doc_id``
    and line number. Null ids sort first, different texts with the same id are ordered by hash, and rows with the
    same id and text count as one document and get the same result. Lines without words are kept, long lines are
    never truncated, and null text stays null. Every row is returned, even if all its lines are removed.
    """
    joined_df, struct_name = attach_sparse(
        documents,
        find_duplicate_lines(documents, threshold, sets_per_shard),
        document_key_columns(),
    )
    duplicate_line_nos = col(struct_name)["lines"]

    def join_remaining_lines(lines):
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), duplicate_line_nos
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # A one-element array binds the lines to a lambda variable, so the text is split only once.
    text = when(duplicate_line_nos.isNull(), col("text")).otherwise(
        transform(array(split("text", "\n")), join_remaining_lines)[0]
    )
    removed_lines = coalesce(duplicate_line_nos, array().cast("array<int>"))
    return expand_struct(
        joined_df, struct(text.alias("text"), removed_lines.alias("removed_lines"))
    ).drop(struct_name)


def find_duplicate_lines(
    documents: DataFrame, threshold: float = 0.8, sets_per_shard: int = SETS_PER_SHARD
) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the sorted line numbers to remove (``lines``) for each affected document."""
    min_similarity = as_fraction(threshold)
    texts = documents.select("text", "doc_id").withColumns(document_key_columns())
    with work_area(documents.sparkSession) as materializer:
        lines_df = materializer(
            _sketch_lines(texts, compute_word_frequency_levels(texts), min_similarity)
        )
        by_digest_df = lines_df.groupBy("digest").agg(
            F.min(struct(*LINE_KEY, "size", "prefix", "bitmap")).alias("first"),
            count("*").alias("copies"),
        )
        # Materialize the ids so that they preserve line order even if an executor fails.
        sorted_df = by_digest_df.select("digest", "copies", "first.*").orderBy(
            *LINE_KEY
        )
        distinct_df = materializer(
            sorted_df.withColumn("id", monotonically_increasing_id())
        )
        n_lines = lines_df.count()
        compacting_materializer = with_compaction(materializer, n_lines)
        read_lines = partial(_read_lines, distinct_df, texts, compacting_materializer)
        matched_df = find_sets_with_earlier_match(
            distinct_df, read_lines, min_similarity, materializer, sets_per_shard
        )
        # Remove every occurrence of a line with an earlier match. For other lines, keep only the first occurrence.
        exact_duplicates_df = distinct_df.where("copies > 1").join(
            matched_df, "id", "left_anti"
        )
        duplicate_digests_df = union_by_name(
            [
                bloom_join(
                    distinct_df.select("id", "digest"), matched_df, ["id"]
                ).select("digest"),
                exact_duplicates_df.select("digest", struct(*LINE_KEY).alias("spared")),
            ]
        )
        occurrences_df = bloom_join(
            lines_df.select("digest", *LINE_KEY),
            compacting_materializer(duplicate_digests_df),
            ["digest"],
        )
        to_remove_df = occurrences_df.where(
            ~col("spared").eqNullSafe(struct(*LINE_KEY))
        )
        by_document_df = to_remove_df.groupBy(*document_key_columns()).agg(
            sort_array(collect_set("line_no")).alias("lines")
        )
        return materialize(compact_partitions(by_document_df, n_lines))


def compute_word_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Return the log-scaled corpus frequency of each word counter, quantized to one byte.

    Counter collisions can make the word order suboptimal, which slows the join but never causes a missed match.
    """
    counts = count_hashes(texts.select("text"), lambda column: Words(column).hashes)
    return (7 * np.log1p(counts, dtype=np.float32)).astype(np.uint8)


def _read_lines(
    different: DataFrame, texts: DataFrame, keep: Materializer, ids: DataFrame
) -> DataFrame:
    """Re-read the distinct lines with the given ids from their source documents."""
    locations_by_document = bloom_join(
        different.select("id", *LINE_KEY), ids, ["id"]
    ).groupBy(*document_key_columns())
    requested_df = keep(
        locations_by_document.agg(collect_list(struct("id", "line_no")).alias("wanted"))
    )
    split_df = bloom_join(texts, requested_df, list(document_key_columns())).select(
        "wanted", split("text", "\n").alias("lines")
    )
    lines_df = split_df.select("lines", inline("wanted"))
    return keep(
        lines_df.selectExpr("id", "binary(lines[line_no]) AS tokens").distinct()
    )


def _sketch_lines(
    texts: DataFrame, frequency_levels: np.ndarray, threshold: Fraction
) -> DataFrame:
    """Return the line key, 128-bit digest and similarity join sketch of every line that contains a word."""

    def sketch_chunk(
        column: pa.Array, doc_ids: pa.Array, text_keys: pa.Array
    ) -> Iterator[list]:
        words = Words(column)
        lines, raw = words.lines, memoryview(words.raw)
        tokens = frequency_levels[counter_index(words.hashes)].astype(
            np.uint64
        ) << _HASH_BITS | words.hashes % (1 << _HASH_BITS)
        nonempty_lines = np.flatnonzero(np.diff(lines.word_bounds))
        for start in range(0, len(nonempty_lines), 1 << _LINE_BITS):
            batch = nonempty_lines[start : start + (1 << _LINE_BITS)]
            offsets = np.append(
                lines.word_bounds[batch], lines.word_bounds[batch[-1] + 1]
            )
            line_prefixes = np.arange(len(batch), dtype=np.uint64) << 64 - _LINE_BITS
            sorted_keys = sorted_distinct(
                line_prefixes[owners(offsets)] | tokens[offsets[0] : offsets[-1]]
            )
            sketches = sketch_sets(
                sorted_keys,
                np.append(
                    np.searchsorted(sorted_keys, line_prefixes), len(sorted_keys)
                ),
                threshold,
            )
            spans, text_ids = (
                zip(lines.starts[batch].tolist(), lines.ends[batch].tolist()),
                lines.owners[batch],
            )
            digests = [
                xxh3_128_digest(raw[line_start:line_end])
                for line_start, line_end in spans
            ]
            yield [
                doc_ids.take(text_ids),
                text_keys.take(text_ids),
                batch - lines.bounds[text_ids],
                digests,
                *sketches,
            ]

    def sketch_partition(batches: Iterator[Columns]) -> Iterator[list]:
        for chunk in iter_batch_chunks(batches):
            yield from sketch_chunk(*chunk)

    return map_partitions(
        texts,
        sketch_partition,
        f"doc_id long, text_key long, line_no int, digest binary, {SKETCH_SCHEMA}",
    )
