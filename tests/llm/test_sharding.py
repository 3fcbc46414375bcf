"""Tests that rendezvous hashing matches a reference implementation, respects weights and minimizes data movement."""

import math
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id
from xxhash import xxh64_intdigest

from brokerbook.llm import queries
from brokerbook.llm.documents import read_table
from brokerbook.llm.sharding import (
    ShardLayout,
    assign_shards,
    assign_slots,
    find_moved_records,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    make_documents,
    with_conflicting_columns,
)
from tests.support import NO_COALESCE_CONF, to_multiset, collect_by_key, settings

WEIGHTED_LAYOUT = ShardLayout({0: 1, 1: 1, 5: 2, 9: 4})
NUM_KEYS = 40_000


def hash_key(key):
    return xxh64_intdigest(str(key).encode(), 42)


def reference_shard(key, layout):
    def score_shard(shard):
        hashed = xxh64_intdigest(
            struct.pack("<i", shard),
            xxh64_intdigest(struct.pack("<Q", hash_key(key)), 42),
        )
        return -math.log(((hashed >> 12) + 0.5) / 2**52) / layout.weights[shard]

    return min(layout.weights, key=score_shard)


def reference_slots(keys, layout):
    shard_sizes, assignments = Counter(), {}
    for key in sorted(keys, key=lambda key: hash_key(key) ^ 1 << 63):
        shard = reference_shard(key, layout)
        assignments[key] = shard, shard_sizes[shard]
        shard_sizes[shard] += 1
    return assignments


def assert_contiguous_slots(assigned_df):
    assignments = to_multiset(assigned_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in assignments.elements())
    assert assignments == {
        (shard, slot): 1 for shard, size in sizes.items() for slot in range(size)
    }


@pytest.fixture
def records(spark):
    return spark.range(NUM_KEYS).toDF("doc_id")


def test_shards_and_slots_match_reference_regardless_of_partitioning(spark, records):
    with settings(spark, NO_COALESCE_CONF):
        assigned_df = assign_slots(
            records.repartition(5).selectExpr("int(doc_id) AS doc_id"), WEIGHTED_LAYOUT
        )
        assert collect_by_key(
            assigned_df, "doc_id", "shard", "slot"
        ) == reference_slots(range(NUM_KEYS), WEIGHTED_LAYOUT)


def test_shard_sizes_are_proportional_to_weights(records):
    sizes = collect_by_key(
        assign_shards(records, WEIGHTED_LAYOUT).groupBy("shard").count(),
        "shard",
        "count",
    )
    assert sizes == pytest.approx(
        {
            shard: NUM_KEYS * weight / 8
            for shard, weight in WEIGHTED_LAYOUT.weights.items()
        },
        rel=0.05,
    )


def test_resharding_moves_records_only_to_or_from_changed_shard(records):
    def count_moves(new_layout, shard_col):
        return collect_by_key(
            find_moved_records(records, WEIGHTED_LAYOUT, new_layout)
            .groupBy(shard_col)
            .count(),
            shard_col,
            "count",
        )

    assert count_moves(WEIGHTED_LAYOUT.grown(2), "to_shard") == pytest.approx(
        {10: NUM_KEYS / 5}, rel=0.05
    )
    assert count_moves(WEIGHTED_LAYOUT.without(5), "from_shard") == pytest.approx(
        {5: NUM_KEYS / 4}, rel=0.05
    )
    assert count_moves(
        ShardLayout({**WEIGHTED_LAYOUT.weights, 0: 3}), "to_shard"
    ) == pytest.approx({0: NUM_KEYS * 0.175}, rel=0.05)
    assert count_moves(WEIGHTED_LAYOUT, "to_shard") == {}


def test_writes_records_in_slot_order(spark, records, tmp_path):
    with settings(spark, NO_COALESCE_CONF):
        write_shards(records, WEIGHTED_LAYOUT, str(tmp_path / "shards"))
    actual = {}
    for shard in WEIGHTED_LAYOUT.weights:
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        keys = [
            key for file in files for key in pq.read_table(file)["doc_id"].to_pylist()
        ]
        actual |= {key: (shard, slot) for slot, key in enumerate(keys)}
    assert actual == reference_slots(range(NUM_KEYS), WEIGHTED_LAYOUT)


def test_slot_assignment_spreads_duplicate_rows_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        assigned_df = assign_slots(
            spark.range(0, 8_000, 1, 8).select(lit(7).alias("doc_id")), WEIGHTED_LAYOUT
        )
        assert (
            max(to_multiset(assigned_df.select(spark_partition_id())).values()) <= 3_000
        )
        assert_contiguous_slots(assigned_df)


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (3, "other"),
        (None, "a"),
        (None, None),
        (-(2**63), "low"),
    ]
    documents = with_conflicting_columns(
        make_documents(spark, rows), "shard", "slot", "place", "record", "size"
    )
    assigned_df = assign_slots(
        documents.withColumn("tags", create_map(lit("a"), lit(1))), ShardLayout.even(3)
    )
    assert to_multiset(assigned_df, "doc_id", "text") == Counter(rows)
    assert len(to_multiset(assigned_df, "doc_id", "shard")) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert_contiguous_slots(assigned_df)
    assert_passed_through(assigned_df, "place", "record", "size")
    assert assign_slots(documents.limit(0), ShardLayout.even(3)).collect() == []


@pytest.mark.parametrize(
    "weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}, {0: math.inf}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="positive"):
        ShardLayout(weights)


def test_query_assigns_every_sample_document_to_expected_shard(spark, corpus_dir):
    texts = collect_by_key(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    expected_slots = reference_slots(texts, ShardLayout.even(8))
    assigned_df = queries.document_shards(spark, corpus_dir)
    assert collect_by_key(assigned_df, *assigned_df.columns) == {
        key: (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "key",
            *expected_slots[key],
            reference_shard(key, ShardLayout.even(9)),
        )
        for key, text in texts.items()
    }
