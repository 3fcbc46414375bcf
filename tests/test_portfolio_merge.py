"""Tests that the parallel portfolio merge exactly matches the sequential reference implementation."""

import random
import time
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest
from brokerbook.operators.portfolio.merge import merge_credit, merge_surety
from brokerbook.operators.rows import union_by_name
from brokerbook.plans.portfolio import queries
from brokerbook.plans.portfolio.queries import CREDIT_COLUMNS, SURETY_COLUMNS
from brokerbook.sources.schemas import SCHEMAS
from brokerbook.sources.tables import Tables
from tests.naive_portfolio import RATE_COLUMNS, apply_credit, apply_surety
from tests.support import (
    NO_COALESCE_CONF,
    to_multiset,
    collect_dicts,
    make_df,
    settings,
)

pytestmark = pytest.mark.side_by_side

COMMON_MOVEMENT_SCHEMA = """
    row_id bigint, batch string, state string, movement_type int, policy_no string, product_id string,
    position_name string, effect_date date, expiry_date date, premium decimal(18,3), holder_tax_id string
"""
CREDIT_MOVEMENT_SCHEMA = f"{COMMON_MOVEMENT_SCHEMA}, policy_year int, broker_share decimal(18,3), start_date date, end_date date"
SURETY_MOVEMENT_SCHEMA = (
    f"{COMMON_MOVEMENT_SCHEMA}, bond_no string, host_bond_no string, holder_name string"
)


def dicts_to_multiset(rows, columns):
    return Counter(tuple(row[name] for name in columns) for row in rows)


def generate_colliding_inputs(
    spark, seed, business_line, schema, num_policies, num_bonds, num_expiries
):
    """Generate portfolio and movement DataFrames from low-cardinality values to force frequent key collisions."""
    rng = random.Random(seed)

    def choice_or_none(values):
        return None if rng.random() < 0.04 else rng.choice(values)

    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(max(num_expiries, 4))]

    def make_common_fields():
        return {
            "policy_no": choice_or_none([f"{n:08d}" for n in range(num_policies)]),
            "product_id": choice_or_none(["P"]),
            "position_name": choice_or_none(
                ["0001-0000", "0001-0000", "0002-0000", "0003-0000"]
            ),
            "policy_year": choice_or_none([0, 1, 2, 3]),
            "effect_date": choice_or_none(days[:3]),
            "start_date": choice_or_none(days[:3]),
            "end_date": choice_or_none(days[:4]),
            "holder_tax_id": choice_or_none(["A", "B"]),
        } | (
            {
                "bond_no": choice_or_none([str(n) for n in range(num_bonds)]),
                "host_bond_no": choice_or_none(["9"]),
            }
            if num_bonds
            else {}
        )

    portfolio_rows = [
        make_common_fields()
        | {
            "business_line": business_line,
            "expiry_date": choice_or_none(days[: len(days) // 2]),
            "active": choice_or_none([0, 1, 1, 2]),
        }
        | {
            name: choice_or_none([None, "0", "-0.010", "0.020", "0.030", "0.040"])
            for name in RATE_COLUMNS
        }
        for _ in range(250)
    ]
    columns = make_df(spark, schema, []).columns
    movements = [
        make_common_fields()
        | {
            "row_id": row_id,
            "batch": rng.choice("ABC"),
            "state": rng.choice(["PENDIENTE"] * 9 + ["ERROR_PAIS"]),
        }
        | {
            "movement_type": choice_or_none([1, 2, 3, 3, 4]),
            "expiry_date": rng.choice(days),
        }
        | {"broker_share": choice_or_none(["0.5", "1"])}
        for row_id in range(-50, 950)
    ]
    movements = [{name: row.get(name) for name in columns} for row in movements]
    return make_df(
        spark, SCHEMAS["portfolio"], portfolio_rows + portfolio_rows[:30]
    ), make_df(spark, schema, movements)


@pytest.mark.alone
@pytest.mark.parametrize(
    ("seed", "policies", "expiries", "busy_above"),
    [
        (1, 1, 4, 256),
        (2, 40, 4, 256),
        (3, 150, 9, 256),
        (1, 1, 4, 9_999),
        (2, 40, 4, 28),
        (3, 150, 9, 0),
    ],
)
def test_credit_merge_matches_sequential_reference(
    spark, seed, policies, expiries, busy_above
):
    portfolio_df, movements_df = generate_colliding_inputs(
        spark, seed, "CREDITO", CREDIT_MOVEMENT_SCHEMA, policies, 0, expiries
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = to_multiset(
            merge_credit(portfolio_df, movements_df, busy_above), *CREDIT_COLUMNS
        )
    assert actual == dicts_to_multiset(
        apply_credit(collect_dicts(portfolio_df), collect_dicts(movements_df)),
        CREDIT_COLUMNS,
    )


@pytest.mark.alone
@pytest.mark.parametrize(
    ("seed", "policies", "bonds", "expiries", "block_size"),
    [
        (1, 1, 80, 400, 16),
        (2, 25, 3, 4, 65_536),
        (3, 25, 3, 30, 100),
        (4, 60, 2, 6, 1),
        (5, 8, 12, 1000, 65_536),
    ],
)
@pytest.mark.parametrize("busy_above", [9_999, 3], ids=["arrays", "streams"])
def test_surety_merge_matches_sequential_reference(
    spark, seed, policies, bonds, expiries, block_size, busy_above
):
    portfolio_df, movements_df = generate_colliding_inputs(
        spark, seed, "CAUCION", SURETY_MOVEMENT_SCHEMA, policies, bonds, expiries
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = to_multiset(
            merge_surety(portfolio_df, movements_df, block_size, busy_above),
            *SURETY_COLUMNS,
        )
    assert actual == dicts_to_multiset(
        apply_surety(collect_dicts(portfolio_df), collect_dicts(movements_df)),
        SURETY_COLUMNS,
    )


@pytest.mark.alone
@pytest.mark.parametrize(
    "query", [queries.credit_portfolio_load, queries.surety_portfolio_load]
)
def test_unskewed_load_does_not_use_python_workers(spark, data_dir, query):
    with patch.object(type(spark.range(0)), "mapInArrow", side_effect=AssertionError):
        assert query(spark, str(data_dir / "sf0.01")).count() > 0


def test_credit_merge_handles_skewed_policy_key(spark):
    movements_df = spark.range(60_000).selectExpr(
        "id AS row_id",
        "string(if(id % 3 = 0, 0, id)) AS policy_no",
        *(
            f"date_add(DATE '2000-01-01', int(id div 6)) AS {name}_date"
            for name in ("effect", "expiry", "start")
        ),
    )
    defaults = {
        "batch": "A",
        "state": "PENDIENTE",
        "product_id": "P",
        "position_name": "0001-0000",
    }
    typed_df = union_by_name(
        [make_df(spark, CREDIT_MOVEMENT_SCHEMA, []), movements_df]
    ).fillna(defaults)
    merged_df = merge_credit(make_df(spark, SCHEMAS["portfolio"], []), typed_df)
    assert to_multiset(merged_df.selectExpr("policy_no = '0'")) == {
        (True,): 10_000,
        (False,): 40_000,
    }


def test_new_bonds_inherit_rate_transitively_after_source_bond_is_shortened(spark):
    cover = {
        "policy_no": "1",
        "product_id": "P",
        "position_name": "0001-0000",
        "effect_date": "2024-01-01",
    }
    base_row = cover | {
        "business_line": "CAUCION",
        "start_date": "2024-01-01",
        "host_bond_no": "9",
    }
    portfolio_rows = [
        base_row
        | {"bond_no": "1", "expiry_date": "2026-01-01", "special_issue_rate": "0.100"},
        base_row
        | {"bond_no": "2", "expiry_date": "2025-01-01", "special_issue_rate": "0.200"},
    ]
    bond_expiries = [
        ("3", "2027-01-01"),
        ("1", "2024-06-01"),
        ("4", "2024-07-01"),
        ("3", "2024-06-01"),
        ("5", "2024-07-01"),
    ]
    base_movement = cover | {"batch": "A", "state": "PENDIENTE", "host_bond_no": "9"}
    movements = [
        base_movement | {"row_id": n, "bond_no": bond, "expiry_date": expiry}
        for n, (bond, expiry) in enumerate(bond_expiries)
    ]
    merged_df = merge_surety(
        make_df(spark, SCHEMAS["portfolio"], portfolio_rows),
        make_df(spark, SURETY_MOVEMENT_SCHEMA, movements),
    )
    rates = {
        bond: str(rate)
        for bond, rate in to_multiset(merged_df, "bond_no", "special_issue_rate")
    }
    assert rates == {
        "1": "0.100",
        "2": "0.200",
        "3": "0.100",
        "4": "0.100",
        "5": "0.200",
    }


def test_earlier_expiry_advances_pending_transfer_and_renewal_uses_new_broker(spark):
    policy_year_key = {"policy_no": "1", "product_id": "P", "policy_year": 1}
    term = policy_year_key | {"position_name": "0001-0000", "start_date": "2024-01-01"}
    active_row = term | {
        "business_line": "CREDITO",
        "effect_date": "2024-01-01",
        "expiry_date": "2024-12-31",
        "active": 1,
    }
    portfolio_rows = [
        active_row,
        active_row
        | {"position_name": "0002-0000", "start_date": "2025-01-01", "active": 2},
    ]
    base_movement = term | {"batch": "A", "state": "PENDIENTE"}
    expiry_update = base_movement | {
        "row_id": 1,
        "movement_type": 3,
        "effect_date": "2024-01-01",
        "expiry_date": "2024-06-30",
    }
    renewal = base_movement | {
        "row_id": 2,
        "movement_type": 2,
        "policy_year": 2,
        "expiry_date": "2025-06-30",
    }
    merged_df = merge_credit(
        make_df(spark, SCHEMAS["portfolio"], portfolio_rows),
        make_df(spark, CREDIT_MOVEMENT_SCHEMA, [expiry_update, renewal]),
    )
    assert set(
        to_multiset(
            merged_df,
            "position_name",
            "policy_year",
            "start_date",
            "expiry_date",
            "active",
        )
    ) == {
        ("0001-0000", 1, date(2024, 1, 1), date(2024, 6, 30), 1),
        ("0002-0000", 2, date(2024, 7, 1), date(2025, 6, 30), 1),
    }


@pytest.fixture(scope="module")
def sample(spark, damaged_dir):
    dataset_dir = str(damaged_dir)
    credit_df = queries.credit_movement_history(spark, dataset_dir)
    surety_df = queries.surety_movement_history(spark, dataset_dir)
    return (
        dataset_dir,
        collect_dicts(Tables(spark, dataset_dir).portfolio),
        collect_dicts(credit_df),
        collect_dicts(surety_df),
    )


def filter_by_renewal(movements, is_renewal):
    return [
        m
        for m in movements
        if is_renewal is None or (m["movement_type"] == 2) == is_renewal
    ]


@pytest.mark.parametrize(
    ("query", "renewals"),
    [
        (queries.credit_portfolio_load, None),
    ],
)
def test_credit_queries_match_sequential_reference(spark, sample, query, renewals):
    dataset_dir, portfolio_rows, credit_movements, _ = sample
    assert to_multiset(query(spark, dataset_dir)) == dicts_to_multiset(
        apply_credit(portfolio_rows, filter_by_renewal(credit_movements, renewals)),
        CREDIT_COLUMNS,
    )


@pytest.mark.parametrize(
    ("query", "renewals"),
    [
        (queries.surety_portfolio_load, None),
    ],
)
def test_surety_queries_match_sequential_reference(spark, sample, query, renewals):
    dataset_dir, portfolio_rows, _, surety_movements = sample
    assert to_multiset(query(spark, dataset_dir)) == dicts_to_multiset(
        apply_surety(portfolio_rows, filter_by_renewal(surety_movements, renewals)),
        SURETY_COLUMNS,
    )


def test_share_check_reports_policy_years_not_summing_to_100(spark, sample):
    dataset_dir, portfolio_rows, credit_movements, _ = sample
    rows_by_policy_year = defaultdict(list)
    for row in apply_credit(portfolio_rows, credit_movements):
        if row["active"] == 1:
            rows_by_policy_year[
                row["policy_no"], row["product_id"], row["policy_year"]
            ].append(row)
    expected = Counter()
    for key, rows in rows_by_policy_year.items():
        total_share = sum(row["share_pct"] or Decimal(0) for row in rows)
        if total_share != 100:
            broker_count = len({row["position_name"] for row in rows} - {None})
            expected[
                *key,
                len(rows),
                broker_count,
                total_share,
                "OVER" if total_share > 100 else "UNDER",
            ] += 1
    assert to_multiset(queries.portfolio_share_check(spark, dataset_dir)) == expected
