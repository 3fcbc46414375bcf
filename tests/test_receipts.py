"""Tests for receipt validation, history and events, and the job that persists them."""

from decimal import Decimal

import pytest

from brokerbook.codes import INVALID_DATE, INVALID_NUMBER, MISSING_KEY, NOT_CONVERTIBLE
from brokerbook.operators.deliveries import RECEIPTS
from brokerbook.operators.receipts.history import get_new_movements, get_rejected_lines
from brokerbook.operators.receipts.state import add_receipt_product
from tests.samples import CLASSIFIERS, make_classifier, make_receipt_line
from tests.support import collect_by_key, make_tables

pytestmark = pytest.mark.side_by_side

EARLY, RELEASING = (13, 12), (15, 22)

# Line 1 is deferred until line 4, line 3 duplicates line 2, line 5 is invalid and line 6 arrives after the last issue.
RECEIPT_LINES = [
    make_receipt_line("MVREC_01", EARLY),
    make_receipt_line("MVREC_01", receipt_no="2"),
    make_receipt_line("MVREC_02", receipt_no="2"),
    make_receipt_line("MVREC_02", RELEASING, receipt_no="3"),
    make_receipt_line("MVREC_02", receipt_no=" "),
    make_receipt_line("MVREC_03", EARLY, receipt_no="4"),
]
EXPECTED_OUTCOMES = {
    1: ("MVREC_02", "C", 4),
    2: ("MVREC_01", "E", None),
    4: ("MVREC_02", "E", None),
    6: ("MVREC_03", None, None),
}


def make_receipt_inputs(spark, lines, **extra_tables):
    return make_tables(
        spark,
        receipt_feed=lines,
        premium_txns=[],
        classifiers=CLASSIFIERS,
        **extra_tables
    )


def test_rejected_lines_report_first_validation_failure(spark):
    cases = [
        ({"receipt_no": "  ", "issue_date": "2024-01"}, MISSING_KEY),
        ({"risk_amount": None}, MISSING_KEY),
        ({"issue_date": " ", "levy_code": "x"}, INVALID_DATE),
        ({"issue_date": "20240101;20240102"}, INVALID_DATE),
        ({"total_amount": "1e3", "issue_date": "20240230"}, INVALID_NUMBER),
        ({"total_amount": "1 "}, INVALID_NUMBER),
        ({"fx_rate": "-1"}, INVALID_NUMBER),
        ({"levy_code": "1\n"}, INVALID_NUMBER),
        ({"levy_code": "1;2"}, INVALID_NUMBER),
        ({"issue_date": "20240230"}, NOT_CONVERTIBLE),
        ({"levy_code": "1.0"}, NOT_CONVERTIBLE),
        ({"total_amount": "1.234,5"}, NOT_CONVERTIBLE),
        ({"fx_rate": "123456"}, NOT_CONVERTIBLE),
        ({"bond_code": "9" * 31}, NOT_CONVERTIBLE),
        (
            {
                "bond_code": "9" * 30,
                "real_receipt_no": "-1",
                "issue_date": "",
                "total_amount": "  ",
            },
            None,
        ),
    ]
    feed_df = make_tables(
        spark, receipt_feed=[make_receipt_line(**overrides) for overrides, _ in cases]
    ).receipt_feed
    assert collect_by_key(get_rejected_lines(feed_df), "row_id", "reason") == {
        n: reason for n, (_, reason) in enumerate(cases, 1) if reason
    }
    assert collect_by_key(
        get_new_movements(feed_df),
        "row_id",
        "bond_code",
        "real_receipt_no",
        "issue_date",
        "total_amount",
    ) == {len(cases): (Decimal("9" * 30), -1, None, None)}


def test_deduplicates_on_typed_values_and_null_keys_never_match_earlier_batches(spark):
    lines = [
        make_receipt_line(risk_amount="  12,5004"),
        make_receipt_line(risk_amount="12.5", receipt_no="001"),
        make_receipt_line(risk_amount="12,5005"),
        make_receipt_line("MVREC_02", risk_amount="1"),
        make_receipt_line("MVREC_02", levy_code=""),
        make_receipt_line("MVREC_03", levy_code=None),
    ]
    history_df = get_new_movements(make_tables(spark, receipt_feed=lines).receipt_feed)
    assert collect_by_key(history_df, "row_id", "risk_amount") == {
        1: Decimal("12.5"),
        3: Decimal("12.501"),
        5: 100,
        6: 100,
    }


def test_skips_product_with_invalid_regex(spark):
    product_fields = {"modality": "200", "business_unit": "Spain"}
    classifiers = [
        make_classifier("PRODUCT", "broken", policy_regex="([0-9", **product_fields),
        make_classifier("PRODUCT", "retired", is_last=0, **product_fields),
        make_classifier("PRODUCT", "odd", policy_regex="[13579]$", **product_fields),
    ]
    lines = [
        make_receipt_line(operation_code=code)
        for code in ("20000000001", "20000000002", "", None)
    ]
    inputs = make_tables(spark, receipt_feed=lines, classifiers=classifiers)
    resolved_df = add_receipt_product(inputs.receipt_feed, inputs.classifiers)
    assert collect_by_key(resolved_df, "row_id", "product_id") == {
        1: "odd",
        2: "200",
        3: None,
        4: None,
    }
