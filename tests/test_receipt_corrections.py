"""Tests that reloading a receipt file replaces unsent transactions and restates or reverses sent ones exactly once."""

import random
from collections import Counter
from unittest.mock import patch

import pytest
from brokerbook.jobs import receipts
from brokerbook.operators.pairing import pair_rows
from brokerbook.operators.receipts.attribution import (
    enrich_events,
    build_event_transactions,
    assign_event_ordinals,
)
from brokerbook.operators.receipts.events import compute_movement_outcomes
from brokerbook.sources.literals import create_literal_df
from brokerbook.streaming.feeds import RECEIPT_EVENTS
from tests.samples import CLASSIFIERS, broker, make_receipt_line
from tests.support import NO_COALESCE_CONF, to_multiset, make_tables, settings

pytestmark = pytest.mark.side_by_side

ACTIVE_TERM = {
    "business_line": "CREDITO",
    "start_date": "2024-01-01",
    "end_date": "2024-12-31",
    "active": 1,
}
SHARED_PORTFOLIO = [
    ACTIVE_TERM | {"policy_no": "00000001", "position_name": name, "share_pct": share}
    for name, share in (("0001-0000", 60), ("0002-0000", 40))
]
TRANSFERRED_PORTFOLIO = [
    ACTIVE_TERM
    | {"policy_no": "00000001", "position_name": "0003-0000", "share_pct": 100}
]
CHANGE_COLUMNS = ("action", "event_code", "old_amount", "new_amount")


@pytest.fixture(autouse=True)
def without_orders():
    """Load only the history and events, since transactions depend on nothing else."""
    with patch.object(receipts, "LOADER", RECEIPT_EVENTS):
        yield


def make_receipt_inputs(spark, lines_by_id, portfolio=SHARED_PORTFOLIO):
    """Build input tables from a mapping of row ID to receipt line."""
    feed_rows = [line | {"row_id": row_id} for row_id, line in lines_by_id.items()]
    return make_tables(
        spark,
        receipt_feed=feed_rows,
        portfolio=portfolio,
        brokers=[broker(1)],
        classifiers=CLASSIFIERS,
    )


def make_levy_line(levy_code, amount, **overrides):
    return make_receipt_line(
        levy_code=str(levy_code), risk_amount=str(amount), **overrides
    )


@pytest.mark.alone
def test_pairing_prefers_most_specific_key_and_uses_each_row_once(spark):
    rng = random.Random(1)
    old_rows, new_rows = (
        [(rng.choice([1, 1, 1, 2, 3, None]), rng.randrange(60)) for _ in range(n)]
        for n in (300, 260)
    )
    with settings(spark, NO_COALESCE_CONF):
        dfs = (
            create_literal_df(spark, rows, "a int, b int")
            for rows in (old_rows, new_rows)
        )
        pairs = pair_rows(*dfs, ["a", "b"], ["a"]).collect()
    assert [Counter(filter(None, side)) for side in zip(*pairs)] == [
        Counter(old_rows),
        Counter(new_rows),
    ]
    assert Counter(old for old, new in pairs if old == new) == Counter(
        old_rows
    ) & Counter(new_rows)
    matched_key_counts = Counter(
        old[0] for old, new in pairs if old and new and old[0] == new[0]
    )
    assert matched_key_counts == Counter(a for a, _ in old_rows) & Counter(
        a for a, _ in new_rows
    )
    assert matched_key_counts.total() == sum(map(all, pairs))


@pytest.mark.alone
def test_skew_handling_does_not_change_pairing(spark, monkeypatch):
    rng = random.Random(2)
    old_rows, new_rows = (
        [(rng.choice([1, 2, None]), rng.choice([None, *range(30)])) for _ in range(n)]
        for n in (90, 70)
    )
    dfs = [
        create_literal_df(spark, rows, "a int, b int") for rows in (old_rows, new_rows)
    ]
    expected = to_multiset(pair_rows(*dfs, ["a", "b"], ["a"]))
    monkeypatch.setattr("brokerbook.operators.numbering.MAX_GROUP_ROWS", 0)
    assert to_multiset(pair_rows(*dfs, ["a", "b"], ["a"])) == expected
