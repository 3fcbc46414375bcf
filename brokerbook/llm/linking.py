"""Find the connected components of each group's similarity graph without materializing all pairs.

Each group is split into blocks of bounded size. A task computes the similarity matrix of one block and returns one
link per member, to the root of its component. A few pivot members are replicated to every block, so a group of
millions of near-duplicates merges into one large component in linear time. The unmatched members, those outside the
largest component, are then compared with all blocks in tiles (block pairs), so no connection is lost. That is
quadratic for a sparse group, one with many unmatched members, so the caller can supply another strategy for those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from brokerbook.llm.arrays import sizes_to_offsets, owners, run_start_mask, to_numpy
from brokerbook.llm.batches import Columns, map_partitions, rebatch_by_key
from brokerbook.llm.documents import compact_partitions, with_compaction
from brokerbook.operators.keyed import broadcast_if_small, last_per_key, lookup
from brokerbook.operators.rows import union_by_name
from brokerbook.sources.scratch import Materializer

MAX_BLOCK_MEMBERS = 512
MAX_BLOCK_BYTES = 1 << 23
NUM_PIVOTS = 8
# A group is sparse if its unmatched members fill more than this many blocks.
MAX_UNMATCHED_BLOCKS = 2

_ELEMENT_BATCH_SIZE = 4096

# Takes two sequences of payloads and returns a boolean matrix of similar pairs, with one row per left payload.
SimilarityPredicate = Callable[[Sequence, Sequence], np.ndarray]


def as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that a pair exactly at it is not lost to rounding."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def distinct_candidate_groups(
    entries: DataFrame, materializer: Materializer
) -> DataFrame:
    """Filter (``group``, ``node``) entries to groups with multiple members, deduplicating groups by member set."""
    fingerprint = [
        F.count("*").alias("size"),
        bit_xor(xxhash64("node")).alias("sum"),
        F.min("node").alias("first"),
    ]
    groups = entries.groupBy("group").agg(*fingerprint).where("size > 1")
    distinct_groups = materializer(
        groups.groupBy("size", "sum", "first")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    return entries.join(broadcast_if_small(distinct_groups), "group", "left_semi")


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    similar: SimilarityPredicate,
    materializer: Materializer,
    block_members: int = MAX_BLOCK_MEMBERS,
    link_sparse_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links (``node``, ``root``) that connect exactly the nodes that are transitively similar within groups.

    ``members`` has ``group``, ``node`` and the size of the node's payload in ``bytes``. ``payloads`` has one
    ``payload`` per ``node``. ``link_sparse_groups``, if given, takes the materialized members of the sparse groups
    and returns their links.
    """
    members = materializer(members)
    blocked = lookup(members, _count_blocks(members, block_members), ["group"], "inner")
    is_pivot = (col("blocks") > 1) & (
        pmod(xxhash64("node", "group"), "size") < NUM_PIVOTS
    )
    blocked = materializer(
        compact_partitions(
            blocked.withColumns({"block": _assign_block("blocks"), "pilot": is_pivot}),
            members.count(),
        )
    )
    target_block = explode(
        when(col("pilot"), _block_indices("blocks")).otherwise(array("block"))
    ).alias("seat")
    replicated = blocked.select("group", "node", "pilot", target_block).withColumns(
        {"left": lit(True), "right": lit(True)}
    )
    block_links = materializer(
        _compare_tiles(
            replicated.withColumn("tile", xxhash64("group", "seat")),
            payloads,
            similar,
            _find_component_roots,
        )
    )
    split_members = blocked.where("blocks > 1").select("group", "node", "bytes")
    links = [block_links]
    if split_count := split_members.count():
        materialize_compacted = with_compaction(materializer, split_count)
        unmatched = materialize_compacted(_strays(split_members, block_links))
        if link_sparse_groups:
            block_counts = _count_blocks(unmatched, block_members)
            sparse_groups = materialize_compacted(
                block_counts.where(col("blocks") > MAX_UNMATCHED_BLOCKS).select("group")
            )
            if not sparse_groups.isEmpty():
                links.append(
                    link_sparse_groups(
                        materialize_compacted(
                            split_members.join(sparse_groups, "group", "left_semi")
                        )
                    )
                )
                unmatched = unmatched.join(sparse_groups, "group", "left_anti")
        if not unmatched.isEmpty():
            links.append(
                _compare_tiles(
                    _cross_join_blocks(unmatched, split_members, block_members),
                    payloads,
                    similar,
                    _find_component_roots,
                )
            )
    return union_by_name(df.select("node", "root") for df in links)


def find_nodes_with_lower_match(
    probes: DataFrame,
    members: DataFrame,
    payloads: DataFrame,
    similar: SimilarityPredicate,
) -> DataFrame:
    """Return the ``node`` of each probe that is similar to a node with a lower id in its group.

    ``probes`` and ``members`` must be materialized and have the same schema as the members of :func:`link_groups`.
    """
    links = _compare_tiles(
        _cross_join_blocks(probes, members, MAX_BLOCK_MEMBERS),
        payloads,
        similar,
        _min_neighbour_ids,
    )
    return links.where("root < node").select("node").distinct()


def jaccard_at_least(threshold: Fraction) -> SimilarityPredicate:
    """Build an exact Jaccard similarity predicate for payloads that are arrays of distinct values."""

    def is_similar(
        left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        intersections = _intersection_sizes(left, right)
        unions = (
            np.add.outer(
                [len(values) for values in left], [len(values) for values in right]
            )
            - intersections
        )
        return intersections * threshold.denominator >= unions * threshold.numerator

    return is_similar


def _count_blocks(members: DataFrame, block_members: int) -> DataFrame:
    size = F.count("*")
    num_blocks = least(
        size, ceil(greatest(size / block_members, F.sum("bytes") / MAX_BLOCK_BYTES))
    )
    return members.groupBy("group").agg(size.alias("size"), num_blocks.alias("blocks"))


def _assign_block(count: str) -> Column:
    return pmod(xxhash64("group", "node"), count)


def _block_indices(count: str) -> Column:
    return sequence(lit(0).cast("long"), col(count) - 1)


def _strays(split: DataFrame, links: DataFrame) -> DataFrame:
    """Return the members outside the largest connected component of their group."""
    component_sizes = links.groupBy("group", "root").agg(F.count("*").alias("size"))
    largest_components = last_per_key(
        component_sizes, ["group"], ["size", "root"], ["root"]
    )
    return split.join(
        lookup(links, largest_components, ["group", "root"], "left_semi"),
        ["group", "node"],
        "left_anti",
    )


def _cross_join_blocks(
    left: DataFrame, right: DataFrame, block_members: int
) -> DataFrame:
    """Build tiles that pair each block of a group's ``left`` members with each block of its ``right`` members."""
    left_block_counts = _count_blocks(left, block_members).select(
        "group", col("blocks").alias("cuts")
    )
    grid = left_block_counts.join(_count_blocks(right, block_members), "group")
    left_rows = lookup(left, grid, ["group"], "inner").withColumns(
        {"cut": _assign_block("cuts"), "left": lit(True)}
    )
    right_rows = lookup(right, grid, ["group"], "inner").withColumns(
        {"block": _assign_block("blocks"), "left": lit(False)}
    )
    left_rows = left_rows.withColumn("block", explode(_block_indices("blocks")))
    tiles = left_rows.unionByName(
        right_rows.withColumn("cut", explode(_block_indices("cuts")))
    )
    tile_key = xxhash64("group", "cut", "block")
    return tiles.withColumns(
        {"right": ~col("left"), "pilot": lit(False), "tile": tile_key}
    )


def _compare_tiles(
    tiles: DataFrame,
    payloads: DataFrame,
    similar: SimilarityPredicate,
    choose_roots: Callable,
) -> DataFrame:
    """Return ``group``, ``node`` and ``root`` for the members that are linked within a tile.

    ``choose_roots`` takes the index pairs of a tile's similar members, which are sorted pivots first, then by node.
    """

    def compare_partition(batches: Iterator[Columns]) -> Iterator[list]:
        for columns in rebatch_by_key(batches):
            tile, group, node, is_left, is_right, payload = map(to_numpy, columns)
            roots = np.arange(len(tile))
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(tile)), len(tile)]
            ):
                left = np.flatnonzero(is_left[start:end])
                right = np.flatnonzero(is_right[start:end])
                if len(left) and len(right):
                    left_matches, right_matches = np.nonzero(
                        similar(payload[start + left], payload[start + right])
                    )
                    roots[start:end] = start + choose_roots(
                        end - start, left[left_matches], right[right_matches]
                    )
            is_linked = np.bincount(roots)[roots] > 1
            yield [group[is_linked], node[is_linked], node[roots[is_linked]]]

    with_payloads = tiles.select(
        "tile", "group", "node", "left", "right", "pilot"
    ).join(payloads, "node")
    sorted_tiles = with_payloads.repartition("tile").sortWithinPartitions(
        "tile", desc("pilot"), "node"
    )
    inputs = sorted_tiles.select("tile", "group", "node", "left", "right", "payload")
    return map_partitions(inputs, compare_partition, "group long, node long, root long")


def _find_component_roots(
    count: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the lowest index in the connected component of each of ``count`` vertices."""
    roots = np.arange(count)
    while (unmerged := first != second).any():
        first, second = first[unmerged], second[unmerged]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        first, second = roots[first], roots[second]
    return roots


def _min_neighbour_ids(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return, for each vertex, the minimum of its own index and the targets of its outgoing edges."""
    min_ids = np.arange(count)
    np.minimum.at(min_ids, first, second)
    return min_ids


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices, restricted to elements on both sides."""
    sets = [*left, *right]
    set_ids = owners(sizes_to_offsets([len(values) for values in sets]))
    codes, uniques = pd.factorize(np.concatenate(sets))
    on_side = np.zeros((2, len(uniques)), bool)
    on_side[(set_ids >= len(left)).astype(int), codes] = True
    is_shared = on_side.all(axis=0)
    set_ids = set_ids[is_shared[codes]]
    column_ids = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    intersections = np.zeros((len(left), len(right)), np.int64)
    num_shared = is_shared.sum()
    for start in range(0, num_shared, _ELEMENT_BATCH_SIZE):
        in_batch = (column_ids >= start) & (column_ids < start + _ELEMENT_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), min(num_shared - start, _ELEMENT_BATCH_SIZE)), np.float32
        )
        incidence[set_ids[in_batch], column_ids[in_batch] - start] = 1
        intersections += (incidence[: len(left)] @ incidence[len(left) :].T).astype(
            np.int64
        )
    return intersections
