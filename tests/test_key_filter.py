"""Tests that key Bloom filters have no false negatives and exclude most receipt lines from shuffles."""

import pytest
from brokerbook.operators.key_filter import KeyBloomFilter
from brokerbook.operators.receipts import history
from tests.support import to_multiset


def test_matches_all_duplicate_keys_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id >= 1000 THEN id WHEN id >= 2 THEN id div 2 END AS key"
    )
    matched, unmatched = (
        to_multiset(split_df, "id")
        for split_df in KeyBloomFilter(df, ["key"], at_least=2).split(df)
    )
    assert matched + unmatched == to_multiset(df, "id")
    assert min(unmatched) >= (1_000,) and matched.total() < 1_100
