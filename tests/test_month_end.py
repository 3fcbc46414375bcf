"""Tests for the commission return, ledger export and invoices, individually and as a full month-end close."""

import csv
from datetime import date
from pathlib import Path

import pytest

from brokerbook.jobs import ledger, month_end
from brokerbook.operators.commissions.facts import (
    allocate_premium_to_principal,
    build_signed_facts,
)
from tests.samples import CLASSIFIERS, broker, credit, txn
from tests.support import collect_by_key, make_tables

pytestmark = pytest.mark.side_by_side

TODAY = date(2024, 12, 16)


def read_output_lines(output_dir):
    return [
        line
        for part_file in sorted(Path(output_dir).glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def make_commission_inputs(
    spark, credits=(), txns=(txn(),), brokers=(broker(1),), payments=()
):
    payment_trace = [node for chain in payments for node in chain]
    tables = {
        "commission_credits": credits,
        "premium_txns": txns,
        "brokers": brokers,
        "payment_trace": payment_trace,
    }
    return make_tables(spark, **tables, classifiers=CLASSIFIERS)


def facts_of(inputs):
    return build_signed_facts(
        inputs.commission_credits, inputs.premium_txns, inputs.brokers
    )


def test_cancellation_amounts_are_negative_in_both_currencies(spark):
    assignments = [
        None,
        {"position_name": "0001-0000", "broker_share": "0.6"},
        {"position_name": "0001-0000"},
    ]
    cancellation_txn = txn(
        order_id="09800000001", event_code="AE", fx_rate="1.1", assignments=assignments
    )
    [fact] = facts_of(
        make_commission_inputs(spark, [credit(amount=60)], [cancellation_txn])
    ).collect()
    assert fact.policy_key == "0910000000120240101"
    assert (fact.issued_premium, fact.issued_commission, fact.collected_premium) == (
        -600,
        -60,
        0,
    )
    assert (fact.issued_premium_fx, fact.issued_commission_fx) == (-660, -66)


@pytest.mark.parametrize(
    ("rates", "channels", "single_winner", "keepers"),
    [
        (["0.05", "0.1"], "32", False, {2}),
        (["0.1", "0.1"], "23", False, {2}),
        (["0.1", "0.1"], "22", False, {1}),
        (["0.05", "0.1", "0.1"], "222", False, {2, 3}),
        (["0.05", "0.1", "0.1"], "222", True, {2}),
        ([None, None], [None, None], False, set()),
    ],
)
def test_allocates_premium_to_principal_broker(
    spark, rates, channels, single_winner, keepers
):
    credits = [credit(position_id=n, rate=rate) for n, rate in enumerate(rates, 1)]
    inputs = make_commission_inputs(
        spark,
        credits,
        brokers=[broker(n, channel=channel) for n, channel in enumerate(channels, 1)],
    )
    allocated_df = allocate_premium_to_principal(
        facts_of(inputs), single_winner=single_winner
    )
    expected = {n: (1000 if n in keepers else 0, 100) for n in range(1, len(rates) + 1)}
    assert (
        collect_by_key(allocated_df, "credit_id", "issued_premium", "issued_commission")
        == expected
    )
