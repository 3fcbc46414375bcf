"""Field layouts of the feed files and explicit schemas of the input tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Iterable


def names(text: str) -> tuple[str, ...]:
    """Split a whitespace-separated string into column names."""
    return tuple(text.split())


def build_string_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"{name} string" for name in columns)


# The fields of each delimited file, in file order.
RECEIPT_FIELDS = names("""
    data_date operation_code receipt_no movement_type movement_desc movement_no movement_date
    receipt_type receipt_type_desc policy_year_date status_date payment_date collection_date issue_date
    total_amount collected_amount split_flag status_code status_desc currency_code company_code
    country_code period_no payment_form fx_rate insured_tax_id insured_name risk_code levy_code
    risk_amount bond_code guarantee_code real_receipt_no
""")
POLICY_FIELDS = names("""
    modality submodality policy_no policy_year bond_no host_bond_no movement_type data_date issue_date
    effect_date expiry_date start_date end_date broker subkey broker_share country_code currency_code
    premium holder_tax_id holder_name origin_policy_no transfer_date origin_status
""")
BULK_FIELDS = names("""
    policy_no client_name policy_state company effect_date expiry_date created_date policy_kind
    contract_date net_premium policy_risk collaborator collaborator_client
""")
HOLDER_FIELDS = names("""
    crm_id external_id policy_no modality holder_name effect_date contract_end_date phase policy_state
    owner_name broker_account account_manager
""")

# The data columns of each feed table, excluding ingestion metadata.
FEED_FIELDS = {
    "receipt_feed": RECEIPT_FIELDS,
    "policy_feed": POLICY_FIELDS,
    "inbound_lines": ("raw_line",),
}

# Field widths of the 148-character fixed-width service commission record.
SERVICE_LAYOUT = {
    "closing_month": 6,
    "company_code": 1,
    "country_code": 3,
    "operation_code": 11,
    "policy_year_date": 8,
    "guarantee_code": 2,
    "risk_account": 1,
    "channel": 1,
    "broker": 4,
    "broker_type": 3,
    "commission_type": 3,
    "invoice_type": 3,
    "invoice_no": 8,
    "currency_code": 3,
    "movement_date": 8,
    "movement_no": 4,
    "movement_type": 3,
    "subkey": 4,
    "issued_premium": 18,
    "issued_commission": 18,
    "collected_premium": 18,
    "collected_commission": 18,
}

SCHEMAS = {
    "receipt_feed": f"row_id bigint, batch string, {build_string_ddl(RECEIPT_FIELDS)}",
    "policy_feed": f"row_id bigint, batch string, {build_string_ddl(POLICY_FIELDS)}",
    "inbound_lines": "row_id bigint, batch string, loaded_at timestamp_ntz, raw_line string",
    "portfolio": """
        policy_no string, business_line string, product_id string, bond_no string, host_bond_no string,
        policy_year int, position_name string, share_pct decimal(20,3), effect_date date,
        expiry_date date, start_date date, end_date date, premium decimal(18,3),
        special_issue_rate decimal(4,3), special_renewal_rate decimal(4,3), holder_tax_id string,
        holder_name string, active int
    """,
    "premium_txns": """
        txn_id bigint, batch string, order_id string, line_no int, subline string, event_type string,
        event_code string, amount decimal(15,3), currency_code string, currency string,
        fx_rate decimal(13,7), compensation_date date, issue_date date, movement_date date,
        policy_year_date date, product_id string, policy_no string, real_receipt_no string,
        bond_code string, guarantee_code string, risk_account string, risk_code string,
        movement_no string, movement_type string, status_code string, company_code string,
        country_code string, receipt_type string, receipt_type_desc string, skip_ledger boolean,
        issued_state string, collected_state string, stage_status string,
        assignments array<struct<position_name: string, broker_share: decimal(7,4),
                                 special_rate: decimal(5,4)>>
    """,
    "commission_credits": """
        credit_id bigint, txn_id bigint, position_id bigint, measurement_id bigint, period_code string,
        run_no int, credit_name string, amount decimal(15,3), signed_amount decimal(15,3),
        rate decimal(5,4), currency string
    """,
    "payment_trace": """
        node_id bigint, kind string, target_id bigint, position_id bigint, period_code string,
        amount decimal(15,3), currency string, earning_code string, receipted boolean,
        deposit_name string, prefix string
    """,
    "brokers": """
        position_id bigint, position_name string, broker string, subkey string, first_name string,
        surname string, tax_id string, host_id string, person_type string, broker_type string,
        channel string, territory string, territory_code string, manager string, business_unit string,
        country_code string, payment_form string, self_billing boolean,
        plans array<struct<business_line: string, product_id: string, start_date: date, end_date: date,
                           issue_rate: decimal(5,4), renewal_rate: decimal(5,4)>>,
        invoice_counters array<struct<entity: string, fiscal_year: int, entity_digit: int,
                                      last_number: int>>
    """,
    "reprocess_requests": """
        request_id bigint, case_code string, kind string, status string, txn_id bigint,
        feed_row_id bigint, position_name string, new_position_name string, old_rate decimal(5,4),
        new_rate decimal(5,4), new_date date, new_receipt_type string, new_receipt_desc string,
        remarks string
    """,
    "instalments": """
        concept_code string, kind string, pay_type string, position_name string, business_unit string,
        status string, amount decimal(15,2), planned_date date, actual_date date, description string
    """,
    "vendor_changes": """
        case_id bigint, changed_at timestamp_ntz, change_kind string, host_id string, first_name string,
        surname string, street string, postcode string, town string, province string,
        country_code string, phone string, email string, tax_id string, business_unit string,
        channel string, person_type string, iban string, bic string, payment_form string,
        self_billing boolean, withholding decimal(5,4)
    """,
    "classifiers": """
        classifier_id bigint, category string, code string, label string, iso string,
        business_unit string, company_code string, country_code string, modality string,
        submodality string, policy_regex string, business_line string, channel string, prefix string,
        calendar string, in_eu boolean, has_plan boolean, issue_rate decimal(5,4),
        renewal_rate decimal(5,4), start_date date, end_date date, remove_date date, is_last int
    """,
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string
    """,
}
