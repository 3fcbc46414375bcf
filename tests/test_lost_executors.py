"""Tests that invoice numbers and observed load counts stay correct when Spark recomputes lost shuffle output."""

import pytest

from brokerbook.plans.catalog import discover_queries, load_sql
from tests.support import assert_equals_sql, losing_shuffles, open_database


@pytest.mark.parametrize("name", ["invoice_run", "receipt_load_counts"])
def test_query_matches_reference_sql_after_shuffle_output_loss(spark, data_dir, name):
    dataset_dir = data_dir / "sf0.001"
    with losing_shuffles(spark):
        assert_equals_sql(
            discover_queries()[name](spark, str(dataset_dir)),
            open_database(dataset_dir),
            load_sql(name),
        )
