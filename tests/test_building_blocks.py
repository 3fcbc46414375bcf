"""Tests for the skew-resistant operators, which spread a hot key across multiple tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, spark_partition_id, xxhash64

from brokerbook.operators import numbering
from brokerbook.operators.chains import resolve_chains
from brokerbook.operators.keyed import lookup, upsert
from brokerbook.operators.numbering import number_rows
from tests.support import NO_COALESCE_CONF, collect_by_key, make_df, settings

# Disable auto-broadcast and lower the AQE thresholds so that a few megabytes trigger skew join handling.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key and some keys are null."""
    key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 5000 END")
    return spark.range(60_000, numPartitions=8).select(
        "id", key.alias("key"), xxhash64("id").alias("value")
    )


def test_lookup_against_unmaterialized_aggregate_splits_hot_key(spark, skewed):
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = lookup(
            skewed, skewed.groupBy("key").agg(F.max("value").alias("top")), ["key"]
        )
        partition_sizes = Counter(
            row.task
            for row in joined_df.withColumn("task", spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 60_000
    assert max(partition_sizes.values()) < 10_000


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "id int, key string", [{"id": 1, "key": ""}, {"id": 2}])
    lookup_df = make_df(
        spark, "key string, value int", [{"key": "", "value": 10}, {"value": 20}]
    )
    assert collect_by_key(lookup(df, lookup_df, ["key"]), "id", "value") == {
        1: 10,
        2: None,
    }
    assert collect_by_key(
        lookup(df, lookup_df, ["key"], match_nulls=True), "id", "value"
    ) == {1: 10, 2: 20}


def test_upsert_replaces_all_rows_for_a_key(spark):
    target_df = make_df(
        spark,
        "key int, value int",
        [{"key": 1, "value": 1}, {"value": 2}, {"value": 3}],
    )
    updates_df = make_df(
        spark, "key int, value int", [{"value": 4}, {"key": 2, "value": 5}]
    )
    assert collect_by_key(upsert(target_df, updates_df, ["key"]), "key", "value") == {
        1: 1,
        None: 4,
        2: 5,
    }


@pytest.mark.parametrize("broadcast_limit", [numbering.MAX_BROADCAST_OFFSETS, 0])
def test_number_rows_matches_row_number_without_partition_skew(
    spark, skewed, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(numbering, "MAX_BROADCAST_OFFSETS", broadcast_limit)
    window = Window.partitionBy("key").orderBy(desc("value"))
    expected = (
        skewed.withColumn("n", row_number().over(window)).orderBy("key", "n").collect()
    )
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        numbered_df = number_rows(
            skewed, ["key"], [desc("value")], "n", keep_sorted=True
        )
        rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert [row[:-1] for row in rows] == [tuple(row) for row in expected]
    assert max(Counter(row.task for row in rows).values()) < 12_000


def test_number_rows_handles_empty_input(spark, skewed):
    assert number_rows(skewed.where("id < 0"), [], ["id"], "n").collect() == []


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    rng = random.Random(3)
    edges = {n: n - 1 for n in range(1, 300)} | {
        1000: 1000,
        1001: 1002,
        1002: 1003,
        1003: 1001,
    }
    edges |= {
        n: rng.choice([rng.randrange(300), rng.randrange(995, 1200)])
        for n in range(1010, 1200)
    }

    def find_chain_end(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    edges_df = make_df(
        spark,
        "node bigint, target bigint",
        [{"node": n, "target": t} for n, t in edges.items()],
    )
    assert collect_by_key(resolve_chains(edges_df), "node", "chain_end", "hops") == {
        node: find_chain_end(node) for node in edges
    }
