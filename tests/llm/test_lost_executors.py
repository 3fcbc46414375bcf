"""Tests that corpus queries and the full pipeline return the same rows when Spark recomputes lost shuffle output."""

import pytest

import corpus_pipeline
from brokerbook.llm import queries
from tests.support import to_multiset, losing_shuffles

QUERIES = [
    queries.document_shards,
    queries.token_alignment,
    queries.spelling_variants,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    input_dir = str(data_dir / "sf0.001")
    with losing_shuffles(spark):
        recovered = to_multiset(query(spark, input_dir))
    assert recovered and recovered == to_multiset(query(spark, input_dir))
