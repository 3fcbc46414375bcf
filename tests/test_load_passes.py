"""Tests that loads avoid redundant shuffles and writes and produce few output files."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal
from brokerbook.jobs import portfolio
from brokerbook.operators.receipts import history, state
from tests.samples import make_receipt_line
from tests.support import to_multiset, make_tables


def test_latest_receipt_states_use_one_shuffle_and_ignore_older_movements(
    spark, exchanges
):
    columns = (
        "receipt_no",
        "movement_no",
        "real_receipt_no",
        "total_amount",
        "insured_name",
    )
    input_rows = [
        ("1", "1", "-9", "900", "Z"),
        ("1", "2", "7", None, "A"),
        ("1", "2", "-3", "5", None),
        ("1", "2", None, "4", "B"),
        ("2", None, "1", "9", "Z"),
        ("2", "0", None, None, None),
        ("3", None, "8", "1", "A"),
        ("3", None, "6", "2", None),
    ]
    feed_df = make_tables(
        spark,
        receipt_feed=[
            make_receipt_line(**dict(zip(columns, row))) for row in input_rows
        ],
    ).receipt_feed
    states_df = state.get_latest_states(history.parse_valid_lines(feed_df))
    states_df.explain("formatted")
    assert to_multiset(states_df, *columns) == Counter(
        [
            (1, 2, -3, Decimal(5), "B"),
            (2, 0, None, None, None),
            (3, None, 6, Decimal(2), "A"),
        ]
    )
    assert len(exchanges()) == 1
