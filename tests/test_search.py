"""Test search filters, pagination and row-level access control."""

from datetime import date

import pytest

from brokerbook.operators.access import User, with_visible_totals
from brokerbook.operators.search import (
    PlanSearch,
    PortfolioSearch,
    find_brokers,
    page,
    get_plan_page,
    get_portfolio_page,
    search_plans,
    search_portfolio,
)
from tests.samples import broker
from tests.support import (
    NO_COALESCE_CONF,
    to_multiset,
    collect_by_key,
    make_df,
    make_tables,
    settings,
)

pytestmark = pytest.mark.side_by_side

OPEN_ENDED_TERM = {"start_date": "2024-01-01", "end_date": "2200-01-01"}
BROKERS = [
    broker(
        1,
        manager="Mar Ríos",
        surname="CORREDURÍA 100%",
        plans=[OPEN_ENDED_TERM | {"business_line": "CREDITO"}, None],
    ),
    broker(
        2, plans=[OPEN_ENDED_TERM | {"business_line": "CAUCION", "product_id": "P"}]
    ),
    broker(3, territory="DT ULTRAMAR", plans=[OPEN_ENDED_TERM]),
    broker(4, territory=None),
]


def test_portfolio_search_requires_a_filter():
    with pytest.raises(ValueError, match="at least one filter"):
        PortfolioSearch(policy_no="", user=User("central", "central"))


def test_portfolio_filters(spark):
    # This synthetic SQL injection payload must be treated as a literal and match only the row with that exact value.
    injection_payload = "x' OR '1'='1"
    rows = [
        OPEN_ENDED_TERM
        | {
            "policy_no": "1",
            "position_name": "0000-0001",
            "holder_tax_id": injection_payload,
        },
        OPEN_ENDED_TERM
        | {"policy_no": "2", "position_name": "0001-0000", "host_bond_no": "5"},
    ]
    inputs = make_tables(spark, portfolio=rows, brokers=BROKERS)
    searches = {
        "text": PortfolioSearch(holder_tax_id=injection_payload),
        "bond": PortfolioSearch(host_bond_no="5"),
        "direct first": PortfolioSearch(direct_channel=True, position_name="0001-0000"),
        "first day": PortfolioSearch(active_on=date(2024, 1, 1)),
        "scoped": PortfolioSearch(
            active_on=date(2024, 1, 2), user=User("DT CENTRO", "territory")
        ),
    }
    results_df = search_portfolio(inputs.portfolio, inputs.brokers, searches)
    assert collect_by_key(results_df, "search_name", "policy_no") == {
        "text": "1",
        "bond": "2",
        "direct first": "1",
        "scoped": "2",
    }


@pytest.mark.alone
def test_duplicate_rows_are_paginated_without_gaps(spark):
    inputs = make_tables(spark, portfolio=[{"policy_no": "1"}] * 1700, brokers=[])
    with settings(spark, NO_COALESCE_CONF):
        results_df = search_portfolio(
            inputs.portfolio, inputs.brokers, {"all": PortfolioSearch(policy_no="1")}
        )
    assert [row.result_no for row in page(results_df, 2).collect()] == list(
        range(1001, 1701)
    )


def test_plan_filters(spark):
    searches = {
        "any line": PlanSearch(business_line="AMBOS", user=User("central", "spain")),
        "product": PlanSearch(product_id="P", position_name="0002-0000"),
        "first day": PlanSearch(day=date(2024, 1, 1)),
    }
    results_df = search_plans(make_tables(spark, brokers=BROKERS).brokers, searches)
    assert set(
        to_multiset(results_df, "search_name", "result_no", "position_name", "valid_to")
    ) == {
        ("any line", 1, "0001-0000", "01/01/2200"),
        ("any line", 2, "0002-0000", "01/01/2200"),
        ("product", 1, "0002-0000", "01/01/2200"),
    }


@pytest.mark.parametrize(
    ("text", "user", "found"),
    [
        ("zz", ("central", "central"), [1, 2, 3]),
        ("zz", ("central", "spain"), [1, 2]),
        ("zz", ("DT ULTRAMAR", "territory"), [3]),
        ("zz", ("central", "manager", "MAR RÍOS"), [1]),
        ("correduría", ("central", "central"), [1]),
        ("correduria", ("central", "central"), []),
        ("%", ("central", "central"), [1]),
    ],
)
def test_broker_search(spark, text, user, found):
    brokers_df = make_tables(spark, brokers=BROKERS).brokers
    assert [
        row.position_id for row in find_brokers(brokers_df, text, *user).collect()
    ] == found


def test_visible_totals_per_user(spark):
    portfolio = [
        {"policy_no": "7", "position_name": f"000{n}-0000", "premium": 10**n}
        for n in range(5)
    ]
    inputs = make_tables(spark, portfolio=portfolio, brokers=BROKERS)
    users = [
        {"login": "a", "user_role": "central"},
        {"login": "b", "user_role": "spain"},
        {"login": "c", "user_role": "territory", "territory": "DT ULTRAMAR"},
        {
            "login": "d",
            "user_role": "manager",
            "territory": "DT CENTRO",
            "manager": "MAR RÍOS",
        },
        {"login": "e", "user_role": "manager", "territory": "DT CENTRO"},
    ]
    users = make_df(
        spark, "login string, user_role string, territory string, manager string", users
    )
    totals_df = with_visible_totals(inputs.portfolio, inputs.brokers, users)
    assert collect_by_key(
        totals_df, "login", "visible_rows", "policy_count", "premium_total"
    ) == {
        "a": (3, 1, 1110),
        "b": (2, 1, 110),
        "c": (1, 1, 1000),
        "d": (1, 1, 10),
        "e": (0, 0, 0),
    }


def test_single_page_lookup_returns_requested_page_with_policy_columns(spark):
    policy = {
        "business_line": "CAUCION",
        "holder_name": "Ana",
        "bond_no": "7",
        "special_issue_rate": "0.5",
    }
    plans = [
        {"start_date": "2024-01-01", "end_date": "2200-01-01", "product_id": str(n)}
        for n in range(1001)
    ]
    rows = [policy | {"policy_no": f"{n:08d}", "policy_year": n} for n in range(1001)]
    inputs = make_tables(spark, portfolio=rows, brokers=[{"plans": plans}])
    page_df = get_portfolio_page(
        inputs.portfolio, inputs.brokers, PortfolioSearch(business_lines=["CAUCION"]), 2
    )
    assert to_multiset(page_df, *policy, "policy_year") == {
        ("CAUCION", "Ana", "7", 0.5, 1000): 1
    }
    assert [
        row.product_id
        for row in get_plan_page(inputs.brokers, PlanSearch(), 2).collect()
    ] == ["1000"]
