"""Test lookup, risk, payment and vendor rules against manually calculated results, including branches the sample data does not cover."""

import pytest

from brokerbook.operators import classifiers, payments, transactions, vendors
from tests.samples import (
    CLASSIFIERS,
    broker,
    make_classifier,
    credit,
    make_payment_chain,
    txn,
)
from tests.support import to_multiset, collect_by_key, make_tables

pytestmark = pytest.mark.side_by_side


def test_currency_lookup_uses_active_classifier_with_lowest_id(spark):
    classifier_rows = [
        make_classifier(
            "CURRENCY", "281", label="Retired", iso="EUR", remove_date="2023-01-01"
        ),
        make_classifier("CURRENCY", "281", label="Euro", iso="EUR"),
        make_classifier("CURRENCY", "281", label="Entered twice", iso="EUR"),
    ]
    input_currencies = [
        ("281", "USD"),
        ("", "EUR"),
        ("999", "EUR"),
        (None, "XXX"),
        ("", None),
    ]
    txns = [txn(currency_code=code, currency=iso) for code, iso in input_currencies]
    inputs = make_tables(spark, premium_txns=txns, classifiers=classifier_rows)
    enriched_df = classifiers.complete_currency(inputs.premium_txns, inputs.classifiers)
    assert collect_by_key(
        enriched_df, "txn_id", "currency_code", "currency_name", "currency_iso"
    ) == {
        1: ("281", "Euro", "EUR"),
        2: ("281", "Euro", "EUR"),
        3: ("999", "", ""),
        4: ("", "", "XXX"),
        5: (None, None, None),
    }


def test_period_lookup_matches_only_monthly_periods_within_the_month(spark):
    def make_period(code, start, end, calendar=classifiers.MONTHLY_CALENDAR):
        return make_classifier(
            "PERIOD", code, start_date=start, end_date=end, calendar=calendar
        )

    classifier_rows = [
        make_period("quarter", "2024-01-01", "2024-04-01"),
        make_period("week", "2024-01-08", "2024-01-15", "Weekly Calendar"),
        make_period("undated", None, None),
        make_period("202401", "2024-01-01", "2024-02-01"),
    ]
    txns = [txn(compensation_date=day) for day in ("2024-01-31", "2024-02-01", None)]
    inputs = make_tables(spark, premium_txns=txns, classifiers=classifier_rows)
    enriched_df = classifiers.with_period(
        inputs.premium_txns, inputs.classifiers, "compensation_date"
    )
    assert collect_by_key(enriched_df, "txn_id", "period_code") == {
        1: "202401",
        2: None,
        3: None,
    }


def test_risk_codes_depend_on_the_modality(spark):
    cases = {
        ("340", "1010102"): ("1", "1"),
        ("341", "1010102"): ("7", "1"),
        ("100", "3049999"): ("3", "2"),
        ("341", "2240101"): (None, "2"),
        ("1x0", "1010102"): (None, "1"),
        ("100", "4240101"): ("24", None),
        ("100", "101010"): (None, None),
    }
    txns = [
        txn(
            order_id=order_id,
            risk_code=risk_code,
            guarantee_code=None,
            risk_account=None,
        )
        for order_id, risk_code in cases
    ]
    filled_df = transactions.fill_risk_codes(
        make_tables(spark, premium_txns=txns).premium_txns
    )
    assert collect_by_key(
        filled_df, "txn_id", "guarantee_code", "risk_account"
    ) == dict(enumerate(cases.values(), 1))


def test_deduplication_skips_transactions_with_null_key_columns(spark):
    txns_df = make_tables(
        spark, premium_txns=[txn(), txn(), txn(), txn(subline=None), txn(subline=None)]
    ).premium_txns
    assert collect_by_key(
        transactions.deduplicate_transactions(txns_df), "txn_id", "dropped_copies"
    ) == {3: 2, 4: 0, 5: 0}


def test_receipt_lines_traverse_one_measurement_level_and_transitive_closure_traverses_all(
    spark,
):
    edges = {15: 14, 16: 15, 30: 31, 31: 30, 32: 99}
    measurement_nodes = [
        {"node_id": node_id, "target_id": target_id, "kind": "MEASUREMENT"}
        for node_id, target_id in edges.items()
    ]
    start_node_ids = [14, 15, 16, 10, 30, 32, None]
    inputs = make_tables(
        spark,
        payment_trace=[
            *make_payment_chain(10, target_id=20),
            *make_payment_chain(20),
            *measurement_nodes,
        ],
        commission_credits=[
            credit(measurement_id=node_id) for node_id in start_node_ids
        ],
        premium_txns=[txn(policy_no="12A", bond_code="-1.5")],
        brokers=[broker(1)],
        classifiers=CLASSIFIERS,
    )
    trace_df = inputs.payment_trace
    credits_df = inputs.commission_credits
    receipts_df = payments.build_payable_receipts(
        trace_df, inputs.brokers, inputs.classifiers
    )
    lines_df = payments.add_placeholder_lines(
        payments.build_traced_lines(
            receipts_df, trace_df, credits_df, inputs.premium_txns
        ),
        receipts_df,
    )
    assert collect_by_key(
        lines_df, "payment_id", "credit_id", "policy_no", "bond_code"
    ) == {
        10: (2, "0", "-1.5"),
        20: (None, "0", "0"),
    }
    final_payments = collect_by_key(
        payments.resolve_final_payments(credits_df, trace_df),
        "credit_id",
        "payment_id",
        "hop_count",
    )
    assert final_payments == {
        1: (10, 4),
        2: (10, 5),
        3: (10, 6),
        4: (10, 0),
    } | dict.fromkeys((5, 6, 7), (None, None))


def test_account_groups_and_payment_methods(spark):
    classifier_rows = [
        make_classifier("COUNTRY", "1", label="España", in_eu=False),
        *CLASSIFIERS,
        make_classifier("FINANCE", "CE03", business_unit="Portugal", channel="2"),
        make_classifier("FINANCE", "LA21", business_unit="Chile", channel="2"),
    ]
    cases = {
        ("Spain", "116", "1", True): ("PNAC", "000E"),
        ("Spain", "116", "2", True): ("PNAC", "000X"),
        ("Spain", "116", "2", None): ("PNAC", "000W"),
        ("Spain", "116", "3", None): ("PNAC", ""),
        ("Spain", "1", "2", True): ("PNAC", "000O"),
        ("Spain", "151", "1", None): ("PRUE", ""),
        ("Spain", None, "1", None): ("PEXT", ""),
        ("Portugal", "151", None, None): ("PNAC", "000V"),
        ("Chile", "116", "3", None): ("PLAT", "000P"),
    }
    fields = ("business_unit", "country_code", "payment_form", "self_billing")
    vendor_changes = [dict(zip(fields, values), channel="2") for values in cases]
    inputs = make_tables(
        spark, vendor_changes=vendor_changes, classifiers=classifier_rows
    )
    terms_df = vendors.add_payment_terms(inputs.vendor_changes, inputs.classifiers)
    assert collect_by_key(terms_df, "case_id", "account_group", "pay_terms") == dict(
        enumerate(cases.values(), 1)
    )


def test_bank_accounts_and_chilean_tax_ids(spark):
    # These account numbers and tax IDs are synthetic.
    base_change = {
        "change_kind": "SUBCLAVE",
        "business_unit": "cHILE",
        "channel": "2",
        "bic": " ZZZZES00XXXX ",
    }
    vendor_changes = [
        base_change | {"iban": "ES00 9900 0001\t2400 0000 0007", "tax_id": " 12345K "},
        base_change | {"iban": "PT00990000010000000000754", "tax_id": "12345-K"},
        base_change | {"iban": "es0099000001", "tax_id": "K"},
        base_change | {"iban": " "},
    ]
    classifier_rows = [*CLASSIFIERS, make_classifier("BANK", "99000001", label="Banco")]
    inputs = make_tables(
        spark, vendor_changes=vendor_changes, classifiers=classifier_rows
    )
    records_df = vendors.build_vendor_records(inputs.vendor_changes, inputs.classifiers)
    assert set(
        to_multiset(
            records_df, "has_payments", "account_no", "bank_name", "bic", "tax_id"
        )
    ) == {
        ("S", "0000000007", "Banco", "ZZZZES00XXX", "12345-K"),
        ("S", "00000000007", "Banco", "ZZZZES00XXX", "12345-K"),
        ("S", None, "NO_ENCONTRADO", "ZZZZES00XXX", "K"),
        ("N", None, "NO_ENCONTRADO", None, None),
    }
