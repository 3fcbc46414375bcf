"""The broker audit reports each mismatch between booked brokers and the portfolio, with its correction request."""

import pytest

from brokerbook.operators.portfolio.broker_changes import find_broker_changes
from brokerbook.plans.catalog import load_sql
from brokerbook.plans.portfolio.queries import (
    credit_portfolio_load,
    surety_portfolio_load,
)
from brokerbook.session import side_by_side
from tests.samples import credit, txn
from tests.support import to_multiset, make_tables

pytestmark = pytest.mark.side_by_side


def booked(**shares):
    return [
        {"position_name": name, "broker_share": share} for name, share in shares.items()
    ]


def test_broker_changes_match_hand_computed_results(spark):
    policy_term = {
        "business_line": "CREDITO",
        "policy_no": "00000001",
        "start_date": "2024-01-01",
        "end_date": "2024-12-31",
    }
    shares = {"A": 60, "B": None}
    portfolio = [
        policy_term | {"active": 1, "position_name": name, "share_pct": share}
        for name, share in shares.items()
    ]
    txns = [
        txn(subline="right", assignments=booked(A="0.6", B="0.1")),
        txn(subline="twice", assignments=booked(X="1")),
        txn(
            subline="twice",
            assignments=[*booked(A="0", C="0.4"), *booked(A="0.6"), None],
        ),
        txn(subline="orphan", assignments=None, stage_status="SIN MEDIADOR"),
        txn(subline="uncredited", assignments=booked(A="0.6")),
        txn(subline="unsent", stage_status="PENDIENTE"),
        txn(subline="uncovered", policy_year_date="2023-01-01"),
    ]
    inputs = make_tables(
        spark,
        premium_txns=txns,
        portfolio=portfolio,
        commission_credits=[credit(txn_id=3)] * 2,
    )
    changes_df = find_broker_changes(
        inputs.premium_txns, inputs.commission_credits, inputs.portfolio
    )
    assert sorted(to_multiset(changes_df, *changes_df.columns[:6]).elements()) == [
        (3, "A", "RESHARE", 100, 60, "-CRED"),
        (3, "B", "ADD", None, None, "-CRED"),
        (3, "C", "REMOVE", 40, None, "-CRED"),
        (4, "A", "ADD", None, 60, "-SINMED"),
        (4, "B", "ADD", None, None, "-SINMED"),
        (5, "B", "ADD", None, None, "-TXN"),
    ]
