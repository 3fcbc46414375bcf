"""Token alignment between two tokenizations of the same texts, for cross-vocabulary distillation.

Each tokenization is a token-by-byte incidence matrix. The product ``A @ B.T`` gives the overlap links, weighted by
shared bytes. Links whose tokens end at the same offset split the text into groups, and the product of the two
token-by-group incidence matrices gives the shared-group links.

Alignment takes one pass with no shuffle. Counting links across the corpus shuffles only partial counts of id pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, monotonically_increasing_id, zeroifnull

from brokerbook.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    owners,
    to_binary_array,
    to_list_array,
    totals,
)
from brokerbook.llm.batches import (
    Columns,
    apply_arrow_udf,
    map_partitions,
    expand_struct,
)
from brokerbook.llm.documents import attach
from brokerbook.llm.sparse import CsrMatrix
from brokerbook.llm.tokenizing import Tokenizer, Tokens
from brokerbook.operators.keyed import lookup
from brokerbook.sources.scratch import materialize

# Up to this many id pairs (about 17 MB) are broadcast in the UDF closure. Above that, scoring falls back to a join.
MAX_BROADCAST_PAIRS = 1_000_000

ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups string, links binary, link_pairs binary"
# One entry of ``links``: the zero-based positions of the two tokens in their text, and the link weight.
LINK_DTYPE = np.dtype([("a", "<u4"), ("b", "<u4"), ("weight", "<u4")])

_CHUNK_BYTES = 1 << 20


class LinkRule(Enum):
    """The rule that determines which token pairs are linked."""

    OVERLAP = "those that share bytes, weighted by how many"
    GROUP = "those of one group"
    END = "those whose byte ranges end together"


@dataclass(frozen=True)
class Aligner:
    """Aligns the output of two tokenizers according to a link rule."""

    a: Tokenizer
    b: Tokenizer
    rule: LinkRule = LinkRule.END

    @property
    def pair_type(self) -> np.dtype:
        """The dtype of ``link_pairs`` entries, which are encoded as ``a_id * b.size + b_id``."""
        return np.dtype("<u4" if self.a.size * self.b.size <= 1 << 32 else "<i8")

    def __call__(self, texts: pa.Array) -> list:
        """Compute the ``ALIGNMENT_SCHEMA`` columns. The texts are concatenated, so the matrices are block diagonal."""
        a = self.a.tokenize(texts)
        b = self.b.tokenize(texts)
        is_valid = a.faithful & b.faithful
        a, b = a.only(is_valid), b.only(is_valid)

        overlaps = _byte_incidence(a) @ _byte_incidence(b).transposed()
        a_idx, b_idx = overlaps.rows(), overlaps.columns
        is_group_end = a.edges[a_idx + 1] == b.edges[b_idx + 1]
        a_offsets, b_offsets = (
            np.concatenate(([0], token_idx[is_group_end] + 1))
            for token_idx in (a_idx, b_idx)
        )
        links = overlaps
        if self.rule is not LinkRule.OVERLAP:
            links = (
                self._group_incidence(a_offsets)
                @ self._group_incidence(b_offsets).transposed()
            )

        group_bounds = np.searchsorted(a_offsets, a.bounds)
        bounds = (
            a.bounds,
            b.bounds,
            group_bounds,
            overlaps.starts[a.bounds],
            links.starts[a.bounds],
        )
        id_lists = (self._id_lists(a, a_offsets), self._id_lists(b, b_offsets))
        groups = pc.binary_join(
            to_list_array(pc.binary_join_element_wise(*id_lists, "|"), group_bounds),
            ";",
        )
        return [*map(np.diff, bounds), groups, *self._packed(links, a, b)]

    def _group_incidence(self, group_offsets: np.ndarray) -> CsrMatrix:
        """Build the token-by-group matrix. Only a group's last tokens share an end offset, so ``END`` uses just those."""
        group_idx = owners(group_offsets)
        is_included = np.full(len(group_idx), self.rule is LinkRule.GROUP)
        is_included[group_offsets[1:] - 1] = True
        return CsrMatrix.incidence(
            sizes_to_offsets(is_included),
            group_idx[is_included],
            len(group_offsets) - 1,
        )

    def _id_lists(self, tokens: Tokens, group_offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(
            to_list_array(self._decimals.take(tokens.ids), group_offsets), ","
        )

    @cached_property
    def _decimals(self) -> pa.Array:
        return pa.array(np.arange(max(self.a.size, self.b.size))).cast(pa.string())

    def _packed(
        self, links: CsrMatrix, a: Tokens, b: Tokens
    ) -> tuple[pa.Array, pa.Array]:
        a_idx = links.rows()
        b_idx = links.columns
        bounds = links.starts[a.bounds]
        text_idx = owners(bounds)
        records = np.empty(len(a_idx), LINK_DTYPE)
        records["a"], records["b"], records["weight"] = (
            a_idx - a.bounds[text_idx],
            b_idx - b.bounds[text_idx],
            links.values,
        )
        pairs = a.ids[a_idx].astype(np.int64) * self.b.size + b.ids[b_idx]
        return to_binary_array(records, bounds), to_binary_array(
            pairs.astype(self.pair_type), bounds
        )


def align_tokens(documents: DataFrame, aligner: Aligner) -> DataFrame:
    """Add token alignment columns for the full ``text``, which both tokenizers encode with a leading space.

    ``groups`` lists the token ids between boundaries common to both tokenizations, as ``a1,a2|b1;a3|b2,b3``.
    ``links`` packs each link's token positions and weight, and ``link_pairs`` its token ids. ``n_a``, ``n_b``,
    ``n_groups``, ``n_overlaps`` and ``n_links`` hold the corresponding counts.

    Special token strings are treated as plain text. A text that is null, empty or does not round-trip through both
    tokenizers has no tokens: its counts are 0 and the other columns are empty. Duplicate rows get identical results.
    """
    return expand_struct(
        documents,
        apply_arrow_udf(aligner, ALIGNMENT_SCHEMA, "text", limit=_CHUNK_BYTES),
    )


def count_links(aligned_df: DataFrame, aligner: Aligner) -> DataFrame:
    """Return the link ``count`` for each ``a_id`` and ``b_id`` pair across all rows, including duplicates.

    ``best`` flags the pairs with the highest count for their ``b_id``, including ties.
    """
    pair_type = aligner.pair_type
    b_vocab_size = aligner.b.size

    def count_pairs(batches: Iterator[Columns]) -> Iterator[list]:
        for (packed,) in batches:
            pairs, counts = pc.value_counts(
                from_binary_array(packed, pair_type)[0]
            ).flatten()
            yield [*np.divmod(pairs.to_numpy().astype(np.int64), b_vocab_size), counts]

    partial_counts_df = map_partitions(
        aligned_df.select("link_pairs"), count_pairs, "a_id long, b_id long, count long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    )
    with_max_df = lookup(
        counts_df,
        counts_df.groupBy("b_id").agg(F.max("count").alias("highest")),
        ["b_id"],
    )
    return materialize(
        with_max_df.selectExpr("a_id", "b_id", "count", "count = highest AS best")
    )


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    aligner: Aligner,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add ``n_best``, the number of a row's links that are ``best``, and ``count_sum``, the total count of all its links.

    Pairs missing from ``counts_df`` count as 0. When two tokens end at the same offset, one is a suffix of the other,
    so the vocabularies bound the number of such pairs. Other rules can exceed ``max_broadcast_pairs``, in which case
    a join produces the same result.
    """
    pairs_df = counts_df.select(
        (col("a_id") * aligner.b.size + col("b_id")).alias("pair"), "best", "count"
    )
    if pairs_df.count() > max_broadcast_pairs:
        return _score_by_join(aligned_df, pairs_df, aligner.pair_type)
    known_pairs, *metrics = (column.to_numpy() for column in pairs_df.toArrow().columns)
    # Unknown pairs get index -1, which selects the appended 0.
    index, metrics, pair_type = (
        pd.Index(known_pairs),
        [np.append(values, 0) for values in metrics],
        aligner.pair_type,
    )

    def score_batch(packed: pa.Array) -> list:
        pairs, bounds = from_binary_array(packed, pair_type)
        pair_idx = index.get_indexer(pairs.astype(np.int64))
        return [totals(values[pair_idx], bounds) for values in metrics]

    return expand_struct(
        aligned_df,
        apply_arrow_udf(score_batch, "n_best long, count_sum long", "link_pairs"),
    )


def _score_by_join(
    aligned_df: DataFrame, pairs_df: DataFrame, pair_type: np.dtype
) -> DataFrame:
    def explode_pairs(batches: Iterator[Columns]) -> Iterator[list]:
        for packed, row_ids in batches:
            pairs, bounds = from_binary_array(packed, pair_type)
            yield [row_ids.take(owners(bounds)), pairs.astype(np.int64)]

    row_id_col = f"row_{uuid.uuid4().hex}"
    indexed_df = materialize(
        aligned_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    links_df = map_partitions(
        indexed_df.select("link_pairs", row_id_col),
        explode_pairs,
        "row long, pair long",
    )
    aggs = [count_if("best").alias("n_best"), F.sum("count").alias("count_sum")]
    joined_df, struct_col = attach(
        indexed_df,
        lookup(links_df, pairs_df, ["pair"]).groupBy("row").agg(*aggs),
        {"row": col(row_id_col)},
    )
    score_cols = {
        name: zeroifnull(col(struct_col)[name]) for name in ("n_best", "count_sum")
    }
    return joined_df.withColumns(score_cols).drop(struct_col, row_id_col)


def _byte_incidence(tokens: Tokens) -> CsrMatrix:
    return CsrMatrix.incidence(
        tokens.edges, np.arange(tokens.edges[-1], dtype=np.int32), int(tokens.edges[-1])
    )
