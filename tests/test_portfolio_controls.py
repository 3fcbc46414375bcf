"""Tests for broker cover gap detection and for diffing the portfolio against a backup."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from brokerbook.jobs import portfolio
from brokerbook.operators.portfolio.changes import portfolio_changes
from brokerbook.operators.portfolio.cover_gaps import find_cover_gaps
from brokerbook.operators.receipts.attribution import ASSIGNED, attribute_events
from brokerbook.operators.spans import compute_max_active_rank
from brokerbook.sources.literals import create_literal_df
from tests.support import to_multiset, make_df, make_tables

pytestmark = pytest.mark.side_by_side

POLICY_YEAR_DATES = {
    "effect_date": "2024-01-01",
    "expiry_date": "2024-12-31",
    "start_date": "2024-01-01",
    "end_date": "2024-12-31",
}
EVENT_SCHEMA = "operation_code string, bond_code int, policy_year_date date, movement_date date, risk_amount decimal(18,3)"


def make_portfolio_row(
    policy_no="00000001", position_name="A", share_pct="100", **overrides
):
    base_fields = {
        "policy_no": policy_no,
        "position_name": position_name,
        "share_pct": share_pct,
    }
    return (
        {"business_line": "CREDITO", "active": 1}
        | POLICY_YEAR_DATES
        | base_fields
        | overrides
    )


def table(spark, rows):
    return make_tables(spark, portfolio=rows).portfolio


def test_max_active_rank_matches_brute_force(spark):
    rng, rows = random.Random(1), []
    for key in [*range(20), *[None] * 300, *[1] * 30]:
        first = rng.randrange(1, 3000)
        rows.append(
            (
                key,
                first,
                first + rng.randrange(-1, 1 << rng.randrange(11)),
                rng.randrange(50),
            )
        )
    expected = {
        (
            key,
            day,
            max(
                (
                    rank
                    for span_key, start, end, rank in rows
                    if span_key == key and start <= day <= end
                ),
                default=None,
            ),
        )
        for key, first, last, _ in rows
        for day in (first, last + 1)
        if first <= last
    }
    actual_df = compute_max_active_rank(
        create_literal_df(spark, rows * 2, "key int, first long, last long, rank int"),
        ["key"],
    )
    assert to_multiset(actual_df) == Counter(expected)


def test_reports_each_gap_type_with_date_range(spark):
    rows = [
        make_portfolio_row("1", end_date="2024-02-28"),
        make_portfolio_row("1", "B", start_date="2024-03-01", end_date="9999-12-31"),
        make_portfolio_row("2", end_date="2024-06-30"),
        make_portfolio_row("2", "B", start_date="2024-06-21"),
        make_portfolio_row("3", start_date="1900-01-01"),
        make_portfolio_row(
            "3", share_pct="60", start_date="2024-05-01", end_date="2024-05-31"
        ),
        make_portfolio_row("4", None, end_date="2024-06-30"),
        make_portfolio_row("4", None, start_date="2024-07-01"),
        make_portfolio_row("5", host_bond_no="7", end_date=None),
        *[make_portfolio_row("6")] * 3,
        make_portfolio_row("6", "B", active=2),
        make_portfolio_row(None, share_pct="1"),
    ]
    assert to_multiset(find_cover_gaps(table(spark, rows))) == {
        ("1", "0", date(2024, 2, 29), date(2024, 2, 29), 1, "NO_CARTERA", 0, 0): 1,
        ("2", "0", date(2024, 6, 21), date(2024, 6, 30), 10, "OVER", 2, 200): 1,
        ("3", "0", date(2024, 5, 1), date(2024, 5, 31), 31, "UNDER", 1, 60): 1,
        ("4", "0", date(2024, 1, 1), date(2024, 12, 31), 366, "SIN MEDIADOR", 0, 0): 1,
        ("5", "7", date(2024, 1, 1), date(2024, 12, 31), 366, "NO_CARTERA", 0, 0): 1,
    }
    assert find_cover_gaps(table(spark, [])).collect() == []


def test_gaps_match_days_where_attributed_share_is_not_100_percent(spark):
    rng = random.Random(2)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(40)]
    policies = [f"{number:08d}" for number in range(12)]
    rows = []
    for policy_no in policies * 5:
        start, end = sorted(rng.choices(days, k=2))
        broker = rng.choice(["A", "A", "B", None])
        share = rng.choice(["100", "50", "50", None])
        rows.append(
            make_portfolio_row(
                policy_no,
                broker,
                share,
                start_date=start,
                end_date=end,
                expiry_date=days[-1],
            )
        )
    events = [
        {"operation_code": f"100{policy_no}", "movement_date": day}
        for policy_no in policies
        for day in days
    ]

    attributions_by_key = defaultdict(list)
    expected = Counter()
    for row in attribute_events(
        make_df(spark, EVENT_SCHEMA, events), table(spark, rows)
    ).collect():
        attributions_by_key[row.policy_no, row.movement_date].append(row)
    for key, attributions in attributions_by_key.items():
        if attributions[0].outcome != ASSIGNED:
            expected[*key, attributions[0].outcome, 0, 0] += 1
        elif (total_share := sum(row.share_pct or 0 for row in attributions)) != 100:
            expected[
                *key,
                "OVER" if total_share > 100 else "UNDER",
                len(attributions),
                total_share,
            ] += 1

    assert len({finding for _, _, finding, _, _ in expected}) == 4
    assert expected == Counter(
        (
            gap.policy_no,
            gap.first_day + timedelta(n),
            gap.finding,
            gap.broker_count,
            gap.share_total,
        )
        for gap in find_cover_gaps(table(spark, rows)).collect()
        for n in range(gap.day_count)
    )


def test_diff_drops_identical_rows_one_to_one_and_pairs_remainder_by_holding(spark):
    old_df = table(
        spark,
        [
            *[make_portfolio_row("1")] * 3,
            make_portfolio_row("2"),
            make_portfolio_row(None, None),
            make_portfolio_row("4"),
            make_portfolio_row("5", policy_year=2),
        ],
    )
    updated_rows = [
        make_portfolio_row("1", share_pct="40", end_date=None),
        make_portfolio_row("4", policy_year=2),
        make_portfolio_row("5", policy_year=2, active=0),
    ]
    new_df = table(
        spark,
        [
            make_portfolio_row("1"),
            *updated_rows,
            make_portfolio_row("2", "B"),
            make_portfolio_row(None, None, active=0),
            make_portfolio_row("5", policy_year=1),
        ],
    )
    assert to_multiset(
        portfolio_changes(old_df, new_df),
        "policy_no",
        "position_name",
        "change",
        "changed_fields",
    ) == {
        ("1", "A", "UPDATED", "share_pct,end_date"): 1,
        ("1", "A", "REMOVED", None): 1,
        ("2", "A", "REMOVED", None): 1,
        ("2", "B", "INSERTED", None): 1,
        (None, None, "UPDATED", "active"): 1,
        ("4", "A", "UPDATED", "policy_year"): 1,
        ("5", "A", "UPDATED", "active"): 1,
        ("5", "A", "INSERTED", None): 1,
    }
    assert portfolio_changes(old_df, old_df).collect() == []


@pytest.mark.alone
def test_diff_shuffles_once_to_drop_unchanged_rows_and_once_to_pair(spark, exchanges):
    old_df, new_df = (
        make_tables(
            spark,
            portfolio=[{"policy_no": "1", "premium": premium} for premium in premiums],
        ).portfolio
        for premiums in ([1, 1, 1, 2, None], [1, 2, 5, 4, 4])
    )
    changes = to_multiset(
        portfolio_changes(old_df, new_df), "old_premium", "new_premium"
    )
    assert changes == {(None, 4): 1, (1, 4): 1, (1, 5): 1}
    assert (
        len([columns for columns in exchanges() if columns & {"premium", "key"}]) == 2
    )
