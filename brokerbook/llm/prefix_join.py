"""Exact set-similarity join that finds the sets matching a set with a lower id.

Under a global token order, any two sufficiently similar sets share a token in their short prefixes. Sets are
therefore partitioned into one cell per prefix token, where length, positional and bitmap filters prune most
candidates before verification (Xiao et al., 2008; Sandes et al., 2020).

A single earlier match resolves a set, which keeps the cost linear for large clusters of near-duplicates:

1. Each set probes its cells only until it finds a candidate, and its best candidate is verified. The cell of a hot
   token is split into shards, and the set probes only one of them.
2. The few unresolved sets, whose candidate failed verification or which have not probed every shard, are searched
   exhaustively. Each cell now emits only the sets that belong to a candidate pair. These are compared as matrices,
   so the pairs are never materialized.

Each set has about ten index entries. They are packed by bucket of cells, which is far cheaper to shuffle than rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, min_by

from brokerbook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    from_binary_array,
    mix64,
    owners,
    concat_ranges,
    run_start_mask,
    to_binary_array,
    to_numpy,
    totals,
)
from brokerbook.llm.batches import (
    Columns,
    apply_arrow_udf,
    map_partitions,
    rebatch_by_key,
    expand_struct,
)
from brokerbook.llm.counters import count_hashes, counter_index
from brokerbook.llm.documents import with_compaction, bloom_join
from brokerbook.llm.linking import (
    jaccard_at_least,
    distinct_candidate_groups,
    find_nodes_with_lower_match,
)
from brokerbook.sources.scratch import Materializer

SETS_PER_SHARD = 50_000
ENTRIES_PER_BUCKET = 50_000
# Maximum bitmap width in 64-bit lanes. Up to this cap, a bitmap has a power-of-two lane count and at least one bit
# per token.
MAX_LANES = 16
SKETCH_SCHEMA = "size int, prefix binary, bitmap binary"

_ENTRY_DTYPE = np.dtype(
    [("cell", "<u4"), ("id", "<i8"), ("size", "<i4"), ("position", "<i4")]
)
# Bit flags for an entry's role in its cell: probe side, build (indexed) side, or both.
_PROBES, _RESIDES, _BOTH = 1, 2, 3
_CANDIDATE_BATCH_SIZE = 16

# Maps a materialized DataFrame of ids to a materialized DataFrame of ``id`` and whitespace-separated ``tokens``.
FetchTokens = Callable[[DataFrame], DataFrame]


def sketch_sets(tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction) -> list:
    """Compute the ``SKETCH_SCHEMA`` columns for non-empty sets of token hashes, each sorted in the global token order.

    The bitmap stores the parity of each hash bucket, so the Hamming distance between two bitmaps is a lower bound on
    the size of the sets' symmetric difference.
    """
    sizes = np.diff(offsets)
    prefix_sizes = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    prefixes = (
        tokens[concat_ranges(offsets[:-1], prefix_sizes)] // (64 * MAX_LANES)
    ).astype(np.uint32)
    widths = _lanes(sizes)
    lane_offsets = sizes_to_offsets(widths)
    bit_indices = np.repeat(64 * lane_offsets[:-1], sizes) + (
        tokens.view(np.int64) & np.repeat(64 * widths - 1, sizes)
    )
    bits = np.zeros(64 * lane_offsets[-1], np.uint8)
    np.add.at(bits, bit_indices, np.uint8(1))
    bitmaps = to_binary_array(np.packbits(bits & 1).view(np.uint64), lane_offsets)
    return [sizes, to_binary_array(prefixes, sizes_to_offsets(prefix_sizes)), bitmaps]


def find_sets_with_earlier_match(
    sets: DataFrame,
    fetch_tokens: FetchTokens,
    threshold: Fraction,
    materializer: Materializer,
    sets_per_shard: int = SETS_PER_SHARD,
) -> DataFrame:
    """Return the ``id`` of every set with a Jaccard similarity of at least ``threshold`` to a set with a lower id.

    ``sets`` must be materialized and have a unique ``id`` and the ``SKETCH_SCHEMA`` columns.
    """
    token_counts = _count_prefix_tokens(sets)
    shard_counts = _compute_split_counts(token_counts, sets_per_shard)
    # Every set has at least one entry, so the entry count is an upper bound on the row count of the id tables.
    materialize_ids = with_compaction(materializer, int(token_counts.sum()))
    packed = _pack_entries_by_bucket(
        sets, _BOTH, shard_counts, np.ones_like(shard_counts), token_counts.sum()
    )
    candidates = _scan_buckets(
        packed,
        threshold,
        CellIndex.first_candidates,
        "id long, partner long, distance int",
    )
    best_candidates = materialize_ids(
        candidates.groupBy("id").agg(min_by("partner", "distance").alias("partner"))
    )
    matched = materialize_ids(
        _verified(best_candidates, fetch_tokens, threshold, materialize_ids)
    )

    unresolved = best_candidates.select("id")
    if shard_counts.max() > 1:
        unresolved = unresolved.union(
            _find_sets_with_sharded_token(sets, shard_counts)
        ).distinct()
    unresolved = materialize_ids(unresolved.join(matched, "id", "left_anti"))
    if unresolved.isEmpty():
        return matched
    probes = materializer(
        bloom_join(sets.select("id", "size", "prefix", "bitmap"), unresolved, ["id"])
    )
    probe_token_counts = _count_prefix_tokens(probes)
    probe_split_counts = _compute_split_counts(probe_token_counts, sets_per_shard)
    probed = np.flatnonzero(probe_token_counts)
    num_entries = (
        probe_token_counts[probed].astype(float) @ shard_counts[probed]
        + token_counts[probed].astype(float) @ probe_split_counts[probed]
    )
    packed = _pack_entries_by_bucket(
        probes, _PROBES, shard_counts, probe_split_counts, num_entries
    ).union(
        _pack_entries_by_bucket(
            sets, _RESIDES, shard_counts, probe_split_counts, num_entries
        )
    )
    paired_nodes = materializer(
        _scan_buckets(packed, threshold, CellIndex.suspects, "group long, node long")
    )
    materialize_ids = with_compaction(materializer, paired_nodes.count())
    candidate_groups = materialize_ids(
        distinct_candidate_groups(paired_nodes, materialize_ids)
    )

    payloads = fetch_tokens(
        materialize_ids(candidate_groups.selectExpr("node AS id").distinct())
    ).toDF("node", "payload")
    members = candidate_groups.join(
        payloads.selectExpr("node", "length(payload) AS bytes"), "node"
    )
    members = materialize_ids(
        members.join(
            unresolved.selectExpr("id AS node", "true AS probes"), "node", "left"
        )
    )
    meets_threshold = jaccard_at_least(threshold)

    def compare_payloads(*sides: Sequence[bytes]) -> np.ndarray:
        return meets_threshold(
            *(
                [np.array(list(set(tokens.split())), object) for tokens in side]
                for side in sides
            )
        )

    return matched.union(
        materialize_ids(
            find_nodes_with_lower_match(
                members.where("probes"), members, payloads, compare_payloads
            )
        )
    )


class CellIndex:
    """Index over the entries of complete cells, sorted by cell and set size, that generates filtered candidate pairs."""

    def __init__(
        self,
        entries: np.ndarray,
        lanes: np.ndarray,
        roles: np.ndarray,
        threshold: Fraction,
    ):
        order = np.argsort(entries["cell"].astype(np.int64) << 31 | entries["size"])
        self._cells, self._ids, sizes, positions = (
            entries[name][order].astype(np.int64) for name in _ENTRY_DTYPE.names
        )
        self._part, self._whole = numerator, denominator = (
            threshold.numerator,
            threshold.denominator,
        )
        widths = _lanes(entries["size"])
        self._sizes = sizes
        self._lanes = lanes
        self._starts = sizes_to_offsets(widths)[order]
        self._widths = widths[order]
        self._probes, self._residents = (
            np.flatnonzero(roles[order] & role) for role in (_PROBES, _RESIDES)
        )

        # The length filter gives the minimum size of a match. The positional filter gives the maximum, assuming that
        # this is the pair's first shared token.
        min_sizes = -(-sizes * numerator // denominator)
        self._largest = np.minimum(
            (sizes - positions) * (numerator + denominator) // numerator - sizes,
            np.iinfo(np.int32).max,
        )
        keys = (self._cells << 31 | sizes)[self._residents]
        self._low = np.searchsorted(keys, self._cells << 31 | min_sizes)
        self._high = np.searchsorted(keys, self._cells << 31 | self._largest, "right")

    def first_candidates(self) -> Iterator[list]:
        """Yield probe ids, candidate ids and bitmap distances. Each probe stops as soon as it has a candidate."""
        for probe_idx, build_idx, distance in self._pairs():
            best = np.lexsort((distance, probe_idx))
            best = best[run_start_mask(probe_idx[best])]
            self._high[probe_idx] = 0
            yield [
                self._ids[probe_idx[best]],
                self._ids[build_idx[best]],
                distance[best],
            ]

    def suspects(self) -> Iterator[list]:
        """Yield the cell and id of every set that belongs to a candidate pair in that cell."""
        is_paired = np.zeros(len(self._ids), bool)
        for probe_idx, build_idx, _ in self._pairs():
            is_paired[probe_idx] = is_paired[build_idx] = True
        yield list(np.unique([self._cells[is_paired], self._ids[is_paired]], axis=1))

    def _pairs(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield probe indices, build-side indices with a lower id, and their distances, in small batches per probe."""
        ids = self._ids
        sizes = self._sizes
        low = self._low
        high = self._high
        active = self._probes
        while len(active := active[low[active] < high[active]]):
            counts = np.minimum(high[active] - low[active], _CANDIDATE_BATCH_SIZE)
            probe_idx = np.repeat(active, counts)
            build_idx = self._residents[concat_ranges(low[active], counts)]
            low[active] += counts
            eligible = np.flatnonzero(
                (ids[build_idx] < ids[probe_idx])
                & (sizes[probe_idx] <= self._largest[build_idx])
            )
            probe_idx = probe_idx[eligible]
            build_idx = build_idx[eligible]
            distance = self._distances(probe_idx, build_idx)
            is_close = distance * (self._whole + self._part) <= (
                sizes[probe_idx] + sizes[build_idx]
            ) * (self._whole - self._part)
            if is_close.any():
                yield probe_idx[is_close], build_idx[is_close], distance[is_close]

    def _distances(self, probe_idx: np.ndarray, build_idx: np.ndarray) -> np.ndarray:
        """Return each pair's Hamming distance. XOR-folding the wider bitmap gives its equivalent with fewer buckets."""
        result = np.zeros(len(probe_idx), np.int64)
        min_widths = np.minimum(self._widths[probe_idx], self._widths[build_idx])
        for width in np.flatnonzero(np.bincount(min_widths)):
            pairs = np.flatnonzero(min_widths == width)
            diff_bits = 0
            for side in (probe_idx[pairs], build_idx[pairs]):
                lane_idx = self._starts[side] + np.arange(width)[:, None]
                widths = self._widths[side]
                diff_bits = diff_bits ^ self._lanes[lane_idx]
                for fold_offset in range(width, widths.max(), width):
                    wider_idx = np.flatnonzero(widths > fold_offset)
                    diff_bits[:, wider_idx] ^= self._lanes[
                        lane_idx[:, wider_idx] + fold_offset
                    ]
            result[pairs] = np.bitwise_count(diff_bits).sum(axis=0)
        return result


def _verified(
    pairs: DataFrame,
    fetch_tokens: FetchTokens,
    threshold: Fraction,
    materializer: Materializer,
) -> DataFrame:
    """Return the ``id`` of each pair whose exact Jaccard similarity, computed on the tokens, meets the threshold."""

    def meets_threshold(*columns: pa.Array) -> list:
        set_pairs = zip(
            *(
                [set(tokens.split()) for tokens in to_numpy(column)]
                for column in columns
            )
        )
        return [
            [
                len(left & right) >= threshold * len(left | right)
                for left, right in set_pairs
            ]
        ]

    tokens = fetch_tokens(
        materializer(
            pairs.select(explode(array("id", "partner")).alias("id")).distinct()
        )
    )
    pairs_with_tokens = pairs.join(tokens.toDF("partner", "earlier"), "partner").join(
        tokens, "id"
    )
    compared = expand_struct(
        pairs_with_tokens,
        apply_arrow_udf(meets_threshold, "matches boolean", "tokens", "earlier"),
    )
    return compared.where("matches").select("id")


def _lanes(sizes: np.ndarray) -> np.ndarray:
    return np.minimum(1 << np.frexp((sizes - 1) // 64)[1].astype(np.int64), MAX_LANES)


def _count_prefix_tokens(sets: DataFrame) -> np.ndarray:
    return count_hashes(
        sets.select("prefix"),
        lambda prefixes: from_binary_array(prefixes, np.uint32)[0],
    )


def _compute_split_counts(counts: np.ndarray, split_size: int) -> np.ndarray:
    """Return the number of splits for each hash counter's tokens, or 0 if the counter is empty.

    In a very large corpus many tokens collide on every counter, but each has its own cell. Only the count above the
    baseline can therefore be attributed to a single hot token.
    """
    baseline = 2 * int(np.median(counts[::64]))
    split_counts = (np.maximum(counts, baseline + 1) - baseline - 1) // split_size + (
        counts > 0
    )
    return split_counts.astype(np.min_scalar_type(split_counts.max()))


def _find_sets_with_sharded_token(
    sets: DataFrame, shard_counts: np.ndarray
) -> DataFrame:
    def has_sharded_token(prefixes: pa.Array) -> list:
        tokens, offsets = from_binary_array(prefixes, np.uint32)
        return [totals(shard_counts[counter_index(tokens)] > 1, offsets) > 0]

    return (
        expand_struct(
            sets, apply_arrow_udf(has_sharded_token, "sharded boolean", "prefix")
        )
        .where("sharded")
        .select("id")
    )


def _pack_entries_by_bucket(
    sets: DataFrame,
    role: int,
    shard_counts: np.ndarray,
    probe_split_counts: np.ndarray,
    num_entries: int,
) -> DataFrame:
    """Pack the sets' entries by bucket, sized for a shuffle of ``num_entries`` entries in total.

    Each token's build side is split by ``shard_counts`` and its probe side by ``probe_split_counts``. There is one
    cell per (shard, probe split) pair, which keeps cells small under skew. An entry is hashed to one split on its own
    side and replicated across every split of the other side.
    """
    own_split_counts, other_split_counts = (
        (probe_split_counts, shard_counts)
        if role == _PROBES
        else (shard_counts, probe_split_counts)
    )
    num_buckets = max(
        int(num_entries) // ENTRIES_PER_BUCKET,
        2 * sets.sparkSession.sparkContext.defaultParallelism,
    )

    def pack_partition(batches: Iterator[Columns]) -> Iterator[list]:
        for ids, sizes, prefixes, bitmaps in batches:
            (tokens, offsets), (lanes, lane_offsets) = from_binary_array(
                prefixes, np.uint32
            ), from_binary_array(bitmaps, np.uint64)
            set_idx = owners(offsets)
            counter_idx = counter_index(tokens)
            widths = np.diff(lane_offsets)
            entries = np.zeros(len(tokens), _ENTRY_DTYPE)
            entries["id"], entries["size"] = (
                ids.to_numpy()[set_idx],
                sizes.to_numpy()[set_idx],
            )
            entries["position"] = np.arange(len(tokens)) - offsets[set_idx]
            own_split = (
                mix64(entries["id"].view(np.uint64) * GOLDEN_GAMMA + tokens)
                % own_split_counts[counter_idx]
            )
            replica_counts = other_split_counts[counter_idx]
            for other_split in np.arange(replica_counts.max(), dtype=np.uint64):
                entry_idx = np.flatnonzero(replica_counts > other_split)
                shard, probe_split = (
                    (other_split, own_split[entry_idx])
                    if role == _PROBES
                    else (own_split[entry_idx], other_split)
                )
                cells = mix64(mix64(shard << 32 | probe_split) + tokens[entry_idx])
                entries["cell"][entry_idx] = cells
                sorted_keys = np.sort(
                    (cells % num_buckets).view(np.int64) << 32 | entry_idx
                )
                bucket = sorted_keys >> 32
                entry_idx = sorted_keys & 0xFFFFFFFF
                bucket_offsets = np.append(
                    np.flatnonzero(run_start_mask(bucket)), len(entry_idx)
                )
                entry_widths = widths[set_idx[entry_idx]]
                packed_bitmaps = to_binary_array(
                    lanes[
                        concat_ranges(lane_offsets[set_idx[entry_idx]], entry_widths)
                    ],
                    sizes_to_offsets(entry_widths)[bucket_offsets],
                )
                yield [
                    bucket[bucket_offsets[:-1]],
                    to_binary_array(entries.take(entry_idx), bucket_offsets),
                    packed_bitmaps,
                ]

    sketches = sets.select("id", "size", "prefix", "bitmap")
    return map_partitions(
        sketches, pack_partition, "bucket long, entries binary, bitmaps binary"
    ).withColumn("role", lit(role))


def _scan_buckets(
    packed: DataFrame,
    threshold: Fraction,
    scan_fn: Callable[[CellIndex], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Repartition the packed entries by bucket and apply ``scan_fn`` to an index of the buckets' cells."""

    def scan_partition(batches: Iterator[Columns]) -> Iterator[list]:
        for _, packed_entries, bitmaps, roles in rebatch_by_key(batches):
            (entries, offsets), (lanes, _) = from_binary_array(
                packed_entries, _ENTRY_DTYPE
            ), from_binary_array(bitmaps, np.uint64)
            yield from scan_fn(
                CellIndex(entries, lanes, to_numpy(roles)[owners(offsets)], threshold)
            )

    return map_partitions(
        packed.repartition("bucket").sortWithinPartitions("bucket"),
        scan_partition,
        schema,
    )
