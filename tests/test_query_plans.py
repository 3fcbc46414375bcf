"""Tests for physical plan properties that only matter at scale and so are not covered by other tests."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from brokerbook.plans.catalog import discover_queries
from tests.support import settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name):
        discover_queries()[name](spark, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "broker_month_totals",
        "commission_rate_audit",
        "ledger_postings",
        "payment_reconciliation",
        "period_assignment",
        "receipt_ageing",
        "reprocess_net_effect",
        "special_rate_inheritance",
        "txn_keep_latest",
        "vendor_master",
    ],
)
def test_plan_avoids_forced_broadcast_cartesian_window_and_python_operators(
    spark, plan_of, name
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(name)
    assert not re.findall(
        "Broadcast|Cartesian|Window|SinglePartition|Python|InArrow|InPandas", plan
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("broker_month_totals", "premium_txns"),
        ("commission_return_file", "premium_txns"),
        ("ledger_export", "premium_txns"),
        ("receipt_file_load", "receipt_feed"),
    ],
)
def test_largest_table_is_scanned_once_across_all_job_writes(
    plan_of, monkeypatch, name, table
):
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain("formatted")
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    assert plan_of(name).count(f"{table}.parquet") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("reprocess_reversals")
    assert "EqualTo(status,PENDIENTE)" in plan
    assert "remarks" not in plan
    assert "In(credit_name" in plan_of("commission_facts")


def test_row_level_enrichment_does_not_shuffle_input_rows(plan_of):
    assert "Exchange" not in plan_of("risk_classification")
    for name, key in (
        ("product_resolution", "row_id"),
        ("txn_enrichment", "txn_id"),
        ("period_assignment", "txn_id"),
    ):
        exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(name))
        assert exchange_inputs and not any(
            key in columns for columns in exchange_inputs
        )


def test_broker_directory_join_does_not_reshuffle_events(spark, plan_of):
    with settings(spark, NO_BROADCAST_CONF):
        exchange_inputs = re.findall(
            r"\) Exchange\nInput .*", plan_of("receipt_transaction_generation")
        )
    assert exchange_inputs and not any(
        "row_id" in columns and "position_name" in columns
        for columns in exchange_inputs
    )
