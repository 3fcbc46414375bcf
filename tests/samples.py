"""Factories for valid input rows with overridable defaults. All names, tax ids and accounts are synthetic."""

from brokerbook.sources.schemas import BULK_FIELDS, HOLDER_FIELDS, SERVICE_LAYOUT


def make_classifier(category, code, **overrides):
    return {
        "category": category,
        "code": code,
        "remove_date": "2200-01-01",
        "is_last": 1,
    } | overrides


CLASSIFIERS = [
    make_classifier(
        "COUNTRY", "116", label="España", iso="ES", business_unit="Spain", in_eu=True
    ),
    make_classifier(
        "COUNTRY",
        "151",
        label="Portugal",
        iso="PT",
        business_unit="Portugal",
        in_eu=True,
    ),
    make_classifier("CURRENCY", "281", label="Euro", iso="EUR"),
    make_classifier("COMPANY", "CE01", company_code="1", country_code="116"),
    make_classifier("ENTITY", "116", label="CE01"),
    make_classifier("ENTITY", "28", label="CE14"),
    make_classifier(
        "FINANCE", "CE01", label="4900", business_unit="Spain", channel="2", prefix="C"
    ),
    make_classifier(
        "PRODUCT",
        "E100",
        modality="100",
        business_unit="Spain",
        business_line="CREDITO",
    ),
]


def make_receipt_line(batch="MVREC_01", movement=(15, 21), **overrides):
    return {
        "batch": batch,
        "data_date": "20240116",
        "operation_code": "10000000001",
        "bond_code": "0",
        "receipt_no": "1",
        "movement_no": "1",
        "movement_type": str(movement[0]),
        "status_code": str(movement[1]),
        "movement_date": "20240110",
        "receipt_type": "2",
        "collected_amount": "0,00",
        "currency_code": "281",
        "period_no": "1",
        "risk_code": "1010101",
        "levy_code": "0",
        "risk_amount": "100,00",
    } | overrides


def make_policy_line(batch="MVCAR_01", **overrides):
    return {
        "batch": batch,
        "modality": "100",
        "policy_no": "1",
        "policy_year": "1",
        "movement_type": "1",
        "effect_date": "20240101",
        "expiry_date": "20241231",
        "start_date": "20240101",
        "end_date": "20241231",
        "broker": "1",
        "broker_share": "1,000",
        "country_code": "116",
    } | overrides


def make_inbound_line(batch, day, raw_line):
    return {
        "batch": batch,
        "loaded_at": f"2024-01-{day:02d}T06:00:00",
        "raw_line": raw_line,
    }


def make_service_line(batch="COMRM_01", day=1, **overrides):
    fields = {
        "closing_month": "202401",
        "country_code": "116",
        "operation_code": "10000000001",
        "broker": "0001",
        "commission_type": "014",
        "currency_code": "281",
        "movement_date": "20240110",
        "movement_no": "7",
        "movement_type": "2",
        "collected_premium": "100000",
        "collected_commission": "10000",
    } | overrides
    record = "".join(
        fields.get(name, "").zfill(width) for name, width in SERVICE_LAYOUT.items()
    )
    return make_inbound_line(batch, day, record)


def make_bulk_line(batch="BULK_01", day=1, **overrides):
    fields = (
        dict.fromkeys(BULK_FIELDS, "01/02/2024")
        | {"policy_no": "7", "net_premium": "10.505"}
        | overrides
    )
    return make_inbound_line(batch, day, ";".join(fields.values()))


def make_holder_line(day, policy_no, holder_name, **overrides):
    fields = (
        dict.fromkeys(HOLDER_FIELDS, "")
        | {"policy_no": policy_no, "holder_name": holder_name}
        | overrides
    )
    return make_inbound_line(f"HOLDER_{day:02d}", day, ";".join(fields.values()))


def broker(number, **overrides):
    return {
        "position_id": number,
        "position_name": f"{number:04d}-0000",
        "broker": f"{number:04d}",
        "subkey": "0000",
        "surname": f"Broker {number}",
        "tax_id": f"ZZ{number}",
        "host_id": f"00{number}",
        "person_type": "PJ",
        "broker_type": "2",
        "channel": "2",
        "territory": "DT CENTRO",
        "territory_code": "10",
        "country_code": "116",
    } | overrides


def txn(**overrides):
    return {
        "batch": "MVREC_01",
        "order_id": "10000000001000001",
        "line_no": 202401,
        "subline": "1234567012345",
        "event_type": "Emision",
        "event_code": "E",
        "amount": "1000",
        "currency_code": "281",
        "fx_rate": "1",
        "compensation_date": "2024-01-15",
        "issue_date": "2024-01-10",
        "movement_date": "2024-01-10",
        "policy_year_date": "2024-01-01",
        "policy_no": "1",
        "real_receipt_no": "1",
        "guarantee_code": "1",
        "risk_account": "1",
        "risk_code": "1010101",
        "movement_no": "1",
        "movement_type": "15",
        "status_code": "21",
        "company_code": "1",
        "country_code": "116",
        "stage_status": "ENVIADA",
        "assignments": [{"position_name": "0001-0000", "broker_share": "1"}],
    } | overrides


def credit(**overrides):
    return {
        "txn_id": 1,
        "position_id": 1,
        "period_code": "202401",
        "run_no": 1,
        "credit_name": "CD_SP_Comision_Emision",
        "amount": "100",
        "rate": "0.1",
        "currency": "EUR",
    } | overrides


def make_payment_chain(payment_id, prefix="C", **overrides):
    """Return a payment node and its four descendants. The measurement node has id ``payment_id + 4``."""
    common = {"period_code": overrides.get("period_code", "202401"), "currency": "EUR"}
    descendants = [
        common
        | {"node_id": payment_id + n, "target_id": payment_id + n - 1, "kind": kind}
        for n, kind in enumerate(["APPLIED", "DEPOSIT", "INCENTIVE", "MEASUREMENT"], 1)
    ]
    descendants[1] |= {"deposit_name": "D_Mensual", "prefix": prefix}
    return [
        common
        | {"node_id": payment_id, "kind": "PAYMENT", "position_id": 1, "amount": "100"}
        | overrides,
        *descendants,
    ]
