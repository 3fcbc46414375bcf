"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

Stopwords are frequent in prose and rare in boilerplate such as menus and ads. Each stopword is an anchor that forms
a signature with the chain of content words after it. A text's fingerprint is its set of signatures, and texts are
compared by the Jaccard similarity of those sets. Sets of very different sizes cannot be similar, so matching
partitions them by size and skips those comparisons.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from brokerbook.functions.logic import ColumnOrName, first_match
from brokerbook.llm.arrays import (
    GOLDEN_GAMMA,
    is_in,
    sizes_to_offsets,
    mix64,
    run_start_mask,
    sorted_distinct,
    to_list_array,
    totals,
)
from brokerbook.llm.batches import apply_arrow_udf, expand_struct
from brokerbook.llm.components import connected_components
from brokerbook.llm.linking import (
    as_fraction,
    jaccard_at_least,
    link_groups,
    distinct_candidate_groups,
)
from brokerbook.llm.words import COMMON_WORDS, Words, make_translation_table, hash_words
from brokerbook.operators.keyed import lookup
from brokerbook.sources.scratch import materialize, work_area

# Match outcomes: a pair is rejected by length partition, by exact length or by Jaccard similarity, or it matches.
APART = "apart"
PRUNED = "pruned"
DISSIMILAR = "unlike"
MATCH = "match"

_TRANSLATION_TABLE = make_translation_table(string.punctuation)


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature extraction settings: an anchor plus ``chain`` subsequent content words, spaced ``distance`` apart.

    The first word of a text is also an anchor. Lists and texts in other languages have few anchors, so if fewer than
    one in ``scarce_below`` words is an anchor, every word is used as one. This fallback is decided for the whole
    text, so menus within a page add no signatures.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    chain: int = 2
    distance: int = 1
    scarce_below: int = 25

    def of(self, text: ColumnOrName) -> Column:
        """Return a struct of the text's distinct 32-bit ``signatures`` and their hex encoding, ``fingerprint``.

        ASCII case and punctuation are ignored. A null text, or one without words, has an empty fingerprint.
        """
        return apply_arrow_udf(
            self._fingerprints, "signatures array<int>, fingerprint string", text
        )

    def _fingerprints(self, texts: pa.Array) -> list:
        words = Words(texts, _TRANSLATION_TABLE)
        is_anchor = is_in(words.hashes, hash_words(self.anchors))
        has_few_anchors = totals(is_anchor, words.bounds) * self.scarce_below < np.diff(
            words.bounds
        )
        anchor_idx = np.flatnonzero(
            is_anchor | run_start_mask(words.owners) | has_few_anchors[words.owners]
        )

        content_hashes = np.append(words.hashes[~is_anchor], np.uint64(0))
        content_offsets = sizes_to_offsets(~is_anchor)
        text_idx = words.owners[anchor_idx]
        hashes = words.hashes[anchor_idx]
        chain_start = content_offsets[anchor_idx + 1]
        text_end = content_offsets[words.bounds[text_idx + 1]]
        for step in range(1, self.chain + 1):
            word_idx = chain_start + step * self.distance - 1
            hashes = (
                hashes * GOLDEN_GAMMA
                + content_hashes[np.where(word_idx < text_end, word_idx, -1)]
            )

        packed_keys = sorted_distinct(
            text_idx << 32 | (mix64(hashes) >> 32).view(np.int64)
        )
        signatures = packed_keys.astype(np.int32)
        bounds = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)
        hex_digits = signatures.astype(">i4").tobytes().hex()
        return [
            to_list_array(signatures, bounds),
            [hex_digits[start:end] for start, end in pairwise((8 * bounds).tolist())],
        ]


def fingerprint_documents(
    documents: DataFrame, config: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Add ``signatures`` and ``fingerprint``, computed from the full ``text`` only. Requires no shuffle."""
    return expand_struct(documents, config.of("text"))


def likeness(left: Column, right: Column, floor: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Pairs whose size ratio is below ``floor`` cannot reach that similarity and get 0 without being compared.
    """
    min_size = least(F.size(left), F.size(right))
    max_size = greatest(F.size(left), F.size(right))
    jaccard = (min_size + max_size) / F.size(array_union(left, right)) - 1
    return (
        when(max_size == 0, 1.0)
        .when((min_size == 0) | (min_size / max_size < floor), 0.0)
        .otherwise(jaccard)
    )


def length_partition(length: Column, threshold: float) -> Column:
    """Return the partition for a set length. Sets that meet ``threshold`` fall in the same or adjacent partitions."""
    return F.floor(log(greatest(length, lit(1))) / math.log(1.01 / threshold))


def verdict(left: Column, right: Column, threshold: float) -> Column:
    """Return the match outcome for two signature sets, applying the partition and length filters before comparing."""
    sizes = F.size(left), F.size(right)
    partitions = [length_partition(size, threshold) for size in sizes]
    ratio = as_fraction(threshold)
    union_size = F.size(array_union(left, right)).cast("long")
    min_size = least(*sizes).cast("long")
    max_size = greatest(*sizes).cast("long")
    rejection_rules = [
        (F.abs(partitions[0] - partitions[1]) > 1, APART),
        (min_size * ratio.denominator < max_size * ratio.numerator, PRUNED),
        (
            (min_size + max_size - union_size) * ratio.denominator
            < union_size * ratio.numerator,
            DISSIMILAR,
        ),
    ]
    return first_match(rejection_rules, MATCH)


def compare_texts(
    df: DataFrame,
    other_texts: Mapping[str, ColumnOrName],
    threshold: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` for ``text`` and compare it with other texts in the row, in one pass.

    Each key of ``other_texts`` becomes a struct column with that text's ``fingerprint``, the match ``verdict`` and the
    exact Jaccard similarity, ``likeness``, which is available even for pruned pairs. Null texts are treated as empty,
    and two texts without words match.
    """
    fingerprinted_df = df.withColumns(
        {
            name: config.of(text)
            for name, text in {**other_texts, "signatures": "text"}.items()
        }
    )
    reference = col("signatures")

    def compare_to_reference(other: Column) -> Column:
        signature_sets = reference["signatures"], other["signatures"]
        result_cols = [
            verdict(*signature_sets, threshold).alias("verdict"),
            likeness(*signature_sets).alias("likeness"),
        ]
        return struct(other["fingerprint"].alias("fingerprint"), *result_cols)

    comparison_cols = {name: compare_to_reference(col(name)) for name in other_texts}
    return fingerprinted_df.withColumns(
        comparison_cols
        | {name: reference[name] for name in ("signatures", "fingerprint")}
    )


def match_fingerprints(
    documents: DataFrame,
    threshold: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_signatures`` and ``class_id`` for each input row.

    ``class_id`` is the smallest id in the document's connected component of matches. Two documents match if their
    Jaccard similarity is at least ``threshold``, and no match is missed. Matching sets fall in the same or adjacent
    length partitions and share one of their rarest signatures, so only those candidates are compared. Texts without
    words match nothing, a null id never labels a cluster, duplicate rows get identical results, and other columns
    are ignored.
    """
    ratio = as_fraction(threshold)
    with work_area(documents.sparkSession) as checkpoint:
        fingerprinted_df = fingerprint_documents(
            documents.select("doc_id", "text"), config
        )
        keyed_df = checkpoint(
            fingerprinted_df.selectExpr(
                "doc_id",
                "signatures",
                "size(signatures) AS size",
                "md5(fingerprint) AS key",
            )
        )
        by_fingerprint = keyed_df.where("size > 0").groupBy("key", "size")
        sets_df = by_fingerprint.agg(
            F.min("doc_id").alias("first_id"), first("signatures").alias("payload")
        )
        sets_df = checkpoint(sets_df.withColumn("node", monotonically_increasing_id()))

        candidates_df = distinct_candidate_groups(
            checkpoint(_group_by_partitioned_prefix(sets_df, threshold)), checkpoint
        )
        edges_df = link_groups(
            candidates_df,
            sets_df.select("node", "payload"),
            jaccard_at_least(ratio),
            checkpoint,
        )
        clustered_df = sets_df.join(
            connected_components(edges_df, checkpoint), "node", "left"
        )
        clustered_df = checkpoint(
            clustered_df.select(
                "key", "first_id", coalesce("component", "node").alias("component")
            )
        )
        class_ids_df = clustered_df.groupBy("component").agg(
            F.min("first_id").alias("class_id")
        )
        result_df = lookup(
            keyed_df, lookup(clustered_df, class_ids_df, ["component"]), ["key"]
        )
        columns = [
            "doc_id",
            "CAST(size AS long) AS n_signatures",
            "coalesce(class_id, doc_id) AS class_id",
        ]
        return materialize(result_df.selectExpr(*columns))


def _group_by_partitioned_prefix(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Prefix filter: emit a ``group`` for each of a set's rarest signatures, in its length partition and the next."""
    ratio = as_fraction(threshold)
    exploded_df = sets_df.select("node", "size", explode("payload").alias("signature"))
    frequencies_df = lookup(
        exploded_df,
        exploded_df.groupBy("signature").agg(count("*").alias("sets")),
        ["signature"],
        "inner",
    )
    rarest_first = sort_array(collect_list(struct("sets", "signature")))
    ranked_df = frequencies_df.groupBy("node", "size").agg(rarest_first.alias("all"))
    max_mismatches = expr(
        f"size * {ratio.denominator - ratio.numerator}L div {ratio.denominator}"
    ).cast("int")
    prefixes_df = ranked_df.select(
        "node", "size", inline(F.slice("all", 1, max_mismatches + 1))
    ).where("sets > 1")
    partition = length_partition(col("size"), threshold)
    group_keys = array(
        *(xxhash64("signature", partition + offset) for offset in (0, 1))
    )
    return prefixes_df.select(
        explode(group_keys).alias("group"),
        "node",
        (4 * col("size").cast("long")).alias("bytes"),
    )
