"""Tests for queries with no exact SQL equivalent: approximate aggregates, the risk model and generated documents."""

import random
from collections import Counter

import pytest

from brokerbook.operators.receipts.cancellation import FEATURE_COLUMNS, score_receipts
from brokerbook.plans.catalog import discover_queries, load_sql
from tests.support import assert_equals_sql, to_multiset, make_df, open_database

pytestmark = pytest.mark.side_by_side

RECEIPT_SCHEMA = "payment_form int, split_flag string, receipt_type int, is_training boolean, cancelled boolean"


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return lambda name: discover_queries()[name](spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def database(data_dir):
    """Return a shared database connection. Tests run in threads, so each must use its own cursor."""
    return open_database(data_dir / "sf0.01")


def exact(cursor, query_name):
    return cursor.execute(load_sql(query_name)).fetchall()


def test_approx_distinct_counts_are_within_five_percent(run, database):
    exact_counts = exact(database.cursor(), "exact_commissioned_policies")
    for estimate, expected in zip(
        sorted(run("approx_commissioned_policies").collect()),
        sorted(exact_counts),
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_delay_quantiles_are_within_rank_tolerance(run, database):
    groups = exact(database.cursor(), "collection_delay_lists")
    delays_by_group = {
        (modality, payment_form): delays for modality, payment_form, delays in groups
    }
    for modality, payment_form, count, *quantiles in run(
        "collection_delay_quantiles"
    ).collect():
        delays = delays_by_group.pop((modality, payment_form))
        assert count == len(delays)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in delays
            assert (
                sum(delay < value for delay in delays)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(delay <= value for delay in delays)
                >= (probability - 0.005) * count - 1
            )
    assert not delays_by_group


def test_risk_model_holdout_brier_score_is_near_optimal(spark):
    rng = random.Random(5)

    def true_probability(row):
        odds = (
            0.1
            * {1: 1, 2: 6, None: 20}[row["payment_form"]]
            * {"S": 3, "": 1, None: 0.3}[row["split_flag"]]
        )
        return odds / (1 + odds)

    rows = []
    for n in range(8000):
        row = {
            "payment_form": rng.choice([1, 2, None]),
            "split_flag": rng.choice(["S", "", None]),
        }
        rows.append(
            row
            | {
                "receipt_type": n % 3,
                "is_training": n % 4 != 0,
                "cancelled": rng.random() < true_probability(row),
            }
        )
    holdout_rows = (
        score_receipts(make_df(spark, RECEIPT_SCHEMA, rows))
        .where("NOT is_training")
        .collect()
    )

    def brier_score(predict):
        return sum((predict(row) - row.cancelled) ** 2 for row in holdout_rows) / len(
            holdout_rows
        )

    assert (
        brier_score(lambda row: row.risk)
        < brier_score(true_probability) + 0.002
        < brier_score(lambda row: 0.37) - 0.05
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([False] * 3, 0), ([True] * 3, 1), ([True, False] * 2, 0.5)],
)
def test_risk_model_handles_degenerate_training_data_and_unseen_categories(
    spark, labels, expected
):
    training_rows = [
        {"payment_form": 1, "is_training": True, "cancelled": label} for label in labels
    ]
    unseen_row = {"payment_form": 9, "is_training": False, "cancelled": True}
    scored_df = score_receipts(
        make_df(spark, RECEIPT_SCHEMA, [*training_rows, unseen_row])
    )
    assert [row.risk for row in scored_df.collect()] == pytest.approx(
        [expected] * (len(training_rows) + 1), abs=0.01
    )


def test_all_issued_receipts_get_calibrated_risk_scores(run, database):
    scored_df = run("receipt_cancellation_risk")
    assert_equals_sql(
        scored_df.drop("risk"), database.cursor(), load_sql("issued_receipts")
    )
    assert len(to_multiset(scored_df, *FEATURE_COLUMNS, "risk")) == len(
        to_multiset(scored_df, *FEATURE_COLUMNS)
    )
    training_rows = scored_df.where("is_training").collect()
    assert abs(sum(row.risk - row.cancelled for row in training_rows)) < 0.005 * len(
        training_rows
    )
    base_rate = sum(row.cancelled for row in training_rows) / len(training_rows)
    assert sum(
        (row.risk - row.cancelled) ** 2 for row in training_rows
    ) <= base_rate * (1 - base_rate) * len(training_rows)


def test_generated_transactions_cover_every_event_with_unique_key(run, database):
    rows = run("receipt_transaction_generation").collect()
    attributed_rows = exact(database.cursor(), "receipt_broker_attribution")
    assert Counter(
        (r.row_id, r.position_name, r.event_code, r.broker_premium) for r in rows
    ) == Counter((*row[:3], row[-1]) for row in attributed_rows)
    assert len({(row.order_id, row.line_no, row.subline) for row in rows}) == len(
        {row.row_id for row in rows}
    )


def test_bulk_landing_contains_valid_lines_from_latest_deliveries(run, database):
    assert_equals_sql(
        run("bulk_policy_landing").drop("loaded_by"),
        database.cursor(),
        load_sql("landed_bulk_lines"),
    )
