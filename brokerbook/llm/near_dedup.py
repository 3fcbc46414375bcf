"""Near-duplicate document detection with MinHash LSH.

1. Each text is converted to a set of word shingles and the minima of many universal hashes over that set. Documents
   with identical sets are merged up front, so exact duplicates add no further cost.
2. The minima are split into bands. Sets that agree on a whole band share a bucket.
3. Within each bucket, signatures are compared, and likely matches are merged into candidate clusters.
4. Only the texts in clusters are read again. Within each cluster, links are verified on the full shingle sets.
5. The large-star/small-star algorithm computes connected components from the links.

No bucket is capped and no step materializes all pairs of a group; see ``linking``. Pages that share a template fill
large buckets without matching each other. Such a bucket is added to a cluster in its entirety, and the cluster is
then split by prefix filtering on its rarest shingles (``rare_prefixes``), which loses no links.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from brokerbook.llm.arrays import GOLDEN_GAMMA, mix64, sorted_distinct
from brokerbook.llm.batches import apply_arrow_udf, expand_struct
from brokerbook.llm.components import connected_components
from brokerbook.llm.documents import attach, bloom_join, document_key_columns
from brokerbook.llm.linking import (
    MAX_BLOCK_MEMBERS,
    as_fraction,
    jaccard_at_least,
    link_groups,
    distinct_candidate_groups,
)
from brokerbook.llm.rare_prefixes import refine_groups_by_prefix
from brokerbook.llm.words import Words, make_translation_table, hash_windows
from brokerbook.operators.keyed import broadcast_if_small, first_per_key, lookup
from brokerbook.sources.scratch import Materializer, materialize, work_area

# The probability that the signature comparison rejects a pair exactly at the threshold.
SIGNATURE_MISS_PROBABILITY = 1e-7

_LOWERCASE_TABLE = make_translation_table()
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash settings: texts are linked if their ``width``-word shingles reach a Jaccard similarity of ``threshold``.

    With the default 32 ``bands`` of 4 ``rows``, a pair with similarity 0.8 shares no band once in 20 million times.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 4
    block_members: int = MAX_BLOCK_MEMBERS

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case. A short text is one shingle."""
        words = Words(texts, _LOWERCASE_TABLE)
        window_hashes = hash_windows(words.hashes, self.width)
        return [
            (
                sorted_distinct(window_hashes[start : end - self.width + 1])
                if end - start >= self.width
                else hash_windows(words.hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def sketch(self, texts: pa.Array) -> list:
        """Compute each text's shingle count, shingle set digest, signature (one byte per minimum) and band keys."""
        shingle_sets = self.shingles(texts)
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )[:, None]
        multipliers = seeds.astype(np.uint32) | 1
        offsets = (seeds >> 32).astype(np.uint32)
        minima = np.full(
            (len(shingle_sets), len(seeds)), np.iinfo(np.uint32).max, np.uint32
        )
        for text_minima, shingles in zip(minima, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                hashes += offsets
                np.minimum(text_minima, hashes.min(axis=1), out=text_minima)
        band_keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            band_keys = mix64(band_keys * GOLDEN_GAMMA + minima[:, row :: self.rows])
        return [
            [len(shingles) for shingles in shingle_sets],
            [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            [signature.tobytes() for signature in (minima >> 1).astype(np.uint8)],
            list(band_keys.view(np.int64)),
        ]

    def min_agreement(self) -> int:
        """Return how many signature positions must match for a pair to be a candidate for verification."""
        num_hashes = self.bands * self.rows
        p = self.threshold
        pmf = (
            math.comb(num_hashes, k) * p**k * (1 - p) ** (num_hashes - k)
            for k in range(num_hashes + 1)
        )
        return next(
            k
            for k, cdf in enumerate(accumulate(pmf))
            if cdf > SIGNATURE_MISS_PROBABILITY
        )


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, ``kept`` and ``leads`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``kept`` is true if that is the
    row's own id. A null or blank text has no shingles and is never linked. Texts are never truncated, and a pair
    exactly at the threshold is linked. Null ids sort last. Rows are not linked by id, so a duplicate id can appear in
    several components; ``leads`` is true only for a component's representative text. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text").withColumns(document_key_columns())
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    sketch = apply_arrow_udf(
        minhash.sketch,
        "n_shingles long, set_key binary, signature binary, bands array<long>",
        "text",
    )
    with work_area(documents.sparkSession) as materializer:
        sketches = materializer(expand_struct(texts, sketch).drop("text"))
        value_cols = ["doc_id", "text_key", "n_shingles", "signature", "bands"]
        distinct_sets = first_per_key(
            sketches.where("n_shingles > 0"), ["set_key"], [sort_key], value_cols
        )
        distinct_sets = materializer(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )

        clusters = connected_components(
            _find_candidate_links(distinct_sets, minhash, materializer), materializer
        )
        components = connected_components(
            _verify_links(
                texts, distinct_sets.join(clusters, "node"), minhash, materializer
            ),
            materializer,
        )

        linked = materializer(
            distinct_sets.join(components, "node").select(
                "node", "component", sort_key.alias("rank")
            )
        )
        representatives = lookup(
            linked,
            linked.groupBy("component").agg(F.min("rank").alias("leader")),
            ["component"],
        )
        set_representatives = distinct_sets.join(
            representatives, "node", "left"
        ).select("set_key", coalesce("leader", sort_key).alias("leader"))
        representative = coalesce("leader", sort_key)
        return materialize(
            lookup(sketches, set_representatives, ["set_key"]).select(
                "doc_id",
                "text_key",
                "n_shingles",
                representative["doc_id"].alias("component_id"),
                representative["doc_id"].eqNullSafe(col("doc_id")).alias("kept"),
                (representative == sort_key).alias("leads"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns, exactly once even if duplicated."""
    groups = find_near_duplicate_groups(documents, minhash)
    key_counts = groups.groupBy(*document_key_columns(), "leads").agg(
        count("*").alias("copies")
    )
    duplicate_keys = materialize(key_counts.where("NOT leads OR copies > 1"))
    flagged, duplicate_col = attach(
        documents, broadcast_if_small(duplicate_keys), document_key_columns()
    )
    unique_rows = flagged.where(isnull(duplicate_col))
    if duplicate_keys.where("leads").isEmpty():
        return unique_rows.drop(duplicate_col)
    # Rename columns by position, since the input column names are arbitrary.
    positional_cols = [f"column_{i}" for i in range(len(flagged.columns))]
    repeated_rows = flagged.where(col(duplicate_col)["leads"]).toDF(*positional_cols)
    deduplicated = first_per_key(
        repeated_rows,
        positional_cols[-1:],
        [struct(*positional_cols).cast("string")],
        positional_cols[:-1],
    )
    return unique_rows.union(deduplicated.select(*positional_cols)).drop(duplicate_col)


def _find_candidate_links(
    distinct_sets: DataFrame, minhash: MinHash, materializer: Materializer
) -> DataFrame:
    min_matches = minhash.min_agreement()

    def signatures_match(left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        left_matrix, right_matrix = (
            np.frombuffer(b"".join(side), np.uint8).reshape(len(side), -1)
            for side in (left, right)
        )
        return (
            np.bitwise_count(
                np.packbits(left_matrix[:, None] == right_matrix, axis=2)
            ).sum(axis=2)
            >= min_matches
        )

    members = distinct_candidate_groups(
        distinct_sets.select(explode("bands").alias("group"), "node"), materializer
    )
    members = members.withColumn("bytes", lit(minhash.bands * minhash.rows))
    signatures = distinct_sets.select("node", col("signature").alias("payload"))
    return link_groups(
        members,
        signatures,
        signatures_match,
        materializer,
        minhash.block_members,
        _link_to_group_root,
    )


def _link_to_group_root(members: DataFrame) -> DataFrame:
    return lookup(
        members,
        members.groupBy("group").agg(F.min("node").alias("root")),
        ["group"],
        "inner",
    )


def _verify_links(
    texts: DataFrame, clustered: DataFrame, minhash: MinHash, materializer: Materializer
) -> DataFrame:
    def compute_shingle_sets(text_column: pa.Array) -> list:
        return [[shingles.view(np.int64) for shingles in minhash.shingles(text_column)]]

    candidates = materializer(
        clustered.select(*document_key_columns(), "node", "component", "n_shingles")
    )
    candidate_texts = (
        bloom_join(texts, broadcast_if_small(candidates), list(document_key_columns()))
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingles = materializer(
        expand_struct(
            candidate_texts,
            apply_arrow_udf(compute_shingle_sets, "payload array<long>", "text"),
        ).drop("text")
    )
    members = candidates.selectExpr(
        "component AS group", "node", "8 * n_shingles AS bytes"
    )
    threshold = as_fraction(minhash.threshold)
    is_similar = jaccard_at_least(threshold)

    def link_with_prefix_filter(sparse_members: DataFrame) -> DataFrame:
        refined_members = refine_groups_by_prefix(
            sparse_members, shingles, threshold, materializer
        )
        return link_groups(
            refined_members, shingles, is_similar, materializer, minhash.block_members
        )

    return link_groups(
        members,
        shingles,
        is_similar,
        materializer,
        minhash.block_members,
        link_with_prefix_filter,
    )
