"""Test report queries on small inputs against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from brokerbook.plans.catalog import discover_queries
from tests.samples import (
    CLASSIFIERS,
    broker,
    make_classifier,
    credit,
    make_payment_chain,
    make_policy_line,
    make_receipt_line,
    txn,
)
from tests.support import to_multiset, collect_by_key, make_tables

EARLY, RELEASING = (13, 12), (15, 22)
BROKER_SHARES = [
    {"position_name": "0001-0000", "broker_share": "0.6"},
    {"position_name": "0002-0000", "broker_share": "0.4"},
]

# Two brokers tie on rate and channel, so the premium is allocated to the lower key. The last credit's broker is unknown.
COBROKERED_TABLES = {
    "commission_credits": [
        credit(amount=60),
        credit(position_id=2, amount=40),
        credit(txn_id=2, position_id=9, rate=None),
    ],
    "premium_txns": [
        txn(assignments=BROKER_SHARES),
        txn(event_code="C", movement_no="2", amount="0.005"),
    ],
    "brokers": [broker(1), broker(2)],
}


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, **rows_by_table):
        inputs = make_tables(spark, **{"classifiers": CLASSIFIERS} | rows_by_table)
        for table in {"classifiers", *rows_by_table}:
            inputs.read(table).write.parquet(str(tmp_path / f"{table}.parquet"))
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def test_parked_collections(query):
    lines = [
        make_receipt_line("MVREC_01", EARLY),
        make_receipt_line("MVREC_01", RELEASING),
        make_receipt_line("MVREC_02", EARLY, receipt_no="2", movement_date="20241216"),
        make_receipt_line(
            "MVREC_03",
            EARLY,
            receipt_no="3",
            movement_date="20241216",
            risk_amount="0,5",
        ),
        make_receipt_line(
            "MVREC_03", EARLY, risk_code="2", movement_date="20241217", movement_no=None
        ),
    ]
    assert set(to_multiset(query("parked_collections", receipt_feed=lines))) == {
        ("10000000001", 1010101, 281, 2, Decimal("100.5"), "MVREC_02", 0, True),
        ("10000000001", 2, 281, 1, 100, "MVREC_03", -1, False),
    }


def test_receipt_ageing(query):
    lines = [
        make_receipt_line(receipt_no="1", issue_date="20241116", total_amount="10"),
        make_receipt_line(
            movement=(16, 24),
            receipt_no="2",
            issue_date="20250101",
            collected_amount="4",
        ),
        make_receipt_line(receipt_no="3", issue_date="20241115", total_amount="7"),
        make_receipt_line(receipt_no="4", total_amount="1"),
        make_receipt_line(receipt_no="4", total_amount="2", levy_code="3"),
        make_receipt_line(receipt_no="5", total_amount="99"),
        make_receipt_line(movement=(13, 22), receipt_no="5", movement_no="2"),
    ]
    ageing_df = query("receipt_ageing", receipt_feed=lines)
    assert collect_by_key(
        ageing_df, "age_band", "receipt_count", "policy_count", "outstanding"
    ) == {
        "0-30": (2, 1, 6),
        "31-60": (1, 1, 7),
        "unknown": (1, 1, 2),
    }


def test_receipt_file_reconciliation(query):
    batch_a = [
        make_receipt_line(),
        make_receipt_line(),
        make_receipt_line(movement=EARLY),
        make_receipt_line(movement=(99, 1)),
    ]
    batch_b = [
        make_receipt_line("B"),
        make_receipt_line("B"),
        make_receipt_line("B", EARLY, risk_code="2"),
    ]
    batch_b.append(make_receipt_line("B", RELEASING, receipt_no="2"))
    lines = [
        *(line | {"batch": "A"} for line in batch_a),
        *batch_b,
        make_receipt_line("C", receipt_no=None),
    ]
    assert set(
        to_multiset(query("receipt_file_reconciliation", receipt_feed=lines))
    ) == {
        ("A", 4, 0, 1, 0, 1, 1, 0, 1),
        ("B", 4, 0, 1, 1, 1, 0, 1, 0),
        ("C", 1, 1, 0, 0, 0, 0, 0, 0),
    }


def test_receipt_order_staging(query):
    lines = [
        make_receipt_line(movement_no="9", total_amount="99"),
        make_receipt_line(movement_no="10", total_amount="5"),
        make_receipt_line(
            movement_no="10", total_amount="7", levy_code="3", country_code="116"
        ),
        make_receipt_line(
            "MVREC_02", receipt_no="1234567", currency_code="999", country_code="116"
        ),
    ]
    txns = [txn(issued_state="old", collected_state="old"), txn(issued_state="new")]
    orders_df = query("receipt_order_staging", receipt_feed=lines, premium_txns=txns)
    assert collect_by_key(
        orders_df,
        "order_id",
        "product_id",
        "total_amount",
        "currency",
        "issued_state",
        "collected_state",
    ) == {
        "10000000001000001": ("E100", 7, "EUR", "new", None),
        "100000000011234567": ("E100", None, "", None, None),
    }


def test_cobroker_group_stats(query):
    stats_df = query("cobroker_group_stats", **COBROKERED_TABLES)
    assert collect_by_key(
        stats_df,
        "movement_no",
        "broker_count",
        "max_channel",
        "min_rate",
        "max_broker_key",
    ) == {
        "1": (2, "2", Decimal("0.1"), "0002-0000"),
        "2": (0, None, None, None),
    }


def test_return_contra_rows(query):
    columns = (
        "credit_id",
        "broker",
        "territory_code",
        "issued_premium",
        "issued_commission",
        "issued_commission_fx",
    )
    assert set(
        to_multiset(query("return_contra_rows", **COBROKERED_TABLES), *columns)
    ) == {
        (1, "0001", "10", 600, 60, 60),
        (1, "0000", "000", -600, 60, 0),
        (2, "0002", "10", 0, 40, 40),
        (2, "0000", "000", 0, 40, 0),
        (3, None, None, 0, 0, 0),
        (3, "0000", "000", 0, 0, 0),
    }


def test_broker_month_totals(query):
    assert set(to_multiset(query("broker_month_totals", **COBROKERED_TABLES))) == {
        ("202401", "0001", "281", 1, 600, 0, 60, 0),
        ("202401", "0002", "281", 1, 0, 0, 40, 0),
        ("202401", None, "281", 1, 0, Decimal("0.01"), 0, 100),
        ("202401", "0000", "281", 3, -600, Decimal("-0.01"), 0, 0),
    }


def test_return_file_totals(query):
    assert set(to_multiset(query("return_file_totals", **COBROKERED_TABLES))) == {
        ("202401", 6, 0, 0, 0, 0, 100, 100, 100, 100)
    }


def test_assignment_credit_reconciliation(query):
    txns = [
        txn(assignments=[*BROKER_SHARES, BROKER_SHARES[0], None]),
        txn(stage_status="PENDIENTE"),
    ]
    credits = [
        credit(signed_amount="-5"),
        credit(amount=None),
        credit(txn_id=2),
        credit(position_id=9),
    ]
    tables = {
        "premium_txns": txns,
        "commission_credits": credits,
        "brokers": [broker(1)],
    }
    assert set(to_multiset(query("assignment_credit_reconciliation", **tables))) == {
        (1, "0001-0000", 2, 2, -5, "MATCHED"),
        (1, "0002-0000", 1, 0, 0, "UNCREDITED"),
        (1, None, 1, 1, 100, "UNIDENTIFIED"),
        (2, "0001-0000", 0, 1, 100, "UNASSIGNED"),
    }


def test_commission_rate_audit(query):
    plan = {
        "product_id": "P",
        "start_date": "2024-01-01",
        "end_date": "2024-02-01",
        "issue_rate": "0.1",
    }
    txns = [
        txn(
            product_id="P",
            assignments=[{"position_name": "0001-0000", "special_rate": "0.2"}],
        ),
        txn(product_id="P"),
        txn(product_id="P", compensation_date="2024-01-01"),
        txn(product_id="P", event_type="Renovacion"),
        txn(event_type="Servicios"),
    ]
    audit_df = query(
        "commission_rate_audit",
        premium_txns=txns,
        commission_credits=[credit(txn_id=n) for n in range(1, 6)],
        brokers=[broker(1, plans=[plan, plan | {"issue_rate": "0.3"}])],
        classifiers=[
            make_classifier("PRODUCT", "P", has_plan=False, issue_rate="0.05")
        ],
    )
    assert collect_by_key(audit_df, "credit_id", "rate_source", "verdict") == {
        1: ("SPECIAL", "UNDER"),
        2: ("PLAN", "OK"),
        3: ("PRODUCT", "OVER"),
        4: ("NONE", "UNKNOWN"),
    }


def test_payment_reconciliation(query):
    amounts = {10: "100.01", 20: "99.989", 30: None, 40: "5"}
    chains = [
        make_payment_chain(node_id, amount=amount)
        for node_id, amount in amounts.items()
    ]
    reconciled_df = query(
        "payment_reconciliation",
        payment_trace=[
            node
            for chain in (*chains, make_payment_chain(50, earning_code="SIN_PAGO"))
            for node in chain
        ],
        commission_credits=[
            credit(measurement_id=node_id) for node_id in (14, 24, 34, 54)
        ],
        premium_txns=[txn()],
        brokers=[],
    )
    assert collect_by_key(
        reconciled_df, "payment_id", "line_count", "difference", "verdict"
    ) == {
        10: (1, Decimal("0.01"), "BALANCED"),
        20: (1, Decimal("-0.011"), "DIFFERENT"),
        30: (1, None, "DIFFERENT"),
        40: (0, 5, "UNTRACED"),
    }


def test_reprocess_net_effect(query):
    request = {
        "status": "PENDIENTE",
        "kind": "X-CRED",
        "position_name": "0001-0000",
        "new_position_name": "0002-0000",
    }
    txns = [
        txn(assignments=BROKER_SHARES, amount="0.025", compensation_date="2024-11-30"),
        txn(event_code="AC"),
        txn(amount=None),
        txn(compensation_date="2024-12-01"),
    ]
    requests = [request | {"txn_id": n} for n in (1, 1, 2, 3, 4)]
    net_effect_df = query(
        "reprocess_net_effect",
        reprocess_requests=requests,
        premium_txns=txns,
        brokers=[broker(2)],
    )
    assert set(to_multiset(net_effect_df)) == {
        ("0001-0000", "281", 4, 0, Decimal("-0.04"), 1000),
        ("0002-0000", "281", 0, 4, Decimal("0.04"), -1000),
    }


def test_special_rate_inheritance(query):
    base_row = {
        "policy_no": "00000001",
        "product_id": "E100",
        "position_name": "0001-0000",
        "business_line": "CREDITO",
    }
    portfolio = [
        base_row | {"expiry_date": None, "special_issue_rate": "0.9"},
        base_row
        | {
            "expiry_date": "2030-01-01",
            "special_issue_rate": None,
            "special_renewal_rate": "0.8",
        },
        base_row
        | {
            "expiry_date": "2030-01-01",
            "special_issue_rate": "0",
            "special_renewal_rate": "0.2",
        },
    ]
    lines = [
        make_policy_line(),
        make_policy_line(broker=None),
        make_policy_line(country_code="999"),
    ]
    inherited_rates_df = query(
        "special_rate_inheritance", policy_feed=lines, portfolio=portfolio
    )
    assert set(to_multiset(inherited_rates_df)) == {
        (1, True, None, Decimal("0.2")),
        (2, False, None, None),
    }


def test_feed_run_ledger(query):
    def make_inbound_line(batch, day, text):
        return {"batch": batch, "loaded_at": f"2024-01-0{day}", "raw_line": text}

    runs_df = query(
        "feed_run_ledger",
        receipt_feed=[
            make_receipt_line(split_flag="S"),
            make_receipt_line(status_desc="S"),
        ],
        policy_feed=[make_policy_line("MVFID_MVCAR"), make_policy_line("mvcar")],
        inbound_lines=[
            make_inbound_line("BULK_COMRM", 2, text) for text in (None, None, "")
        ]
        + [make_inbound_line("BULK_COMRM", 1, "x")],
    )
    assert set(to_multiset(runs_df)) == {
        ("receipt_feed", "MVREC_01", 1, "receipts", 2, 2),
        ("policy_feed", "MVFID_MVCAR", 1, "credit", 1, 1),
        ("policy_feed", "mvcar", 1, "unknown", 1, 1),
        ("inbound_lines", "BULK_COMRM", 1, "service", 1, 1),
        ("inbound_lines", "BULK_COMRM", 2, "service", 3, 2),
    }


def test_calculation_run_context(query):
    periods = [
        make_classifier("PERIOD", "202401", label=name, start_date="2024-01-01")
        for name in ("old", "first", "next")
    ]
    periods[0]["is_last"] = 0
    credits = [credit(), credit(), credit(period_code="202402", run_no=2)]
    runs_df = query(
        "calculation_run_context", commission_credits=credits, classifiers=periods
    )
    assert collect_by_key(
        runs_df, "period_code", "run_no", "credit_count", "period_name", "start_date"
    ) == {
        "202401": (1, 2, "first", date(2024, 1, 1)),
        "202402": (2, 1, None, None),
    }
