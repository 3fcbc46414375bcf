"""Tests for column expressions against manually computed values."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from brokerbook.functions import casts, fixed_width, keys, text
from tests.support import collect_by_key, make_df


def assert_column_results(spark, column_fn, cases, data_type="string"):
    input_df = make_df(
        spark, f"value {data_type}", [{"value": value} for value in cases]
    )
    assert (
        collect_by_key(
            input_df.withColumn("result", column_fn(col("value"))), "value", "result"
        )
        == cases
    )


def write_amount(amount):
    return fixed_width.write_number(fixed_width.to_thousandths(amount))


def test_parses_only_valid_calendar_dates(spark):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = [
        (year, month, day)
        for year in (0, 1, 1582, 2023, 9999)
        for month in range(14)
        for day in range(33)
    ]
    date_parts += [(year, 2, 29) for year in range(10_000)]
    malformed = dict.fromkeys(
        [
            "",
            "2024011",
            "202401011",
            "2024-1-1",
            "20240101\n",
            " 2024011",
            "٢٠٢٤٠١٠١",
            None,
        ]
    )
    assert_column_results(
        spark,
        casts.day,
        {f"{y:04d}{m:02d}{d:02d}": date_or_none(y, m, d) for y, m, d in date_parts}
        | malformed,
    )


def test_month_end(spark):
    assert_column_results(
        spark,
        casts.month_end,
        {"202402": date(2024, 2, 29), "202413": None, "000001": None, "2024": None},
    )


def test_formats_dates_as_yyyymmdd(spark):
    assert_column_results(
        spark,
        casts.day_text,
        {date(1, 2, 3): "00010203", date(2024, 12, 31): "20241231", None: None},
        "date",
    )


def test_integer_parsing_accepts_only_plain_digits(spark):
    malformed = dict.fromkeys(["1" * 10, "-1", " 1", "1.0", ""])
    assert_column_results(
        spark, casts.whole_number, {"007": 7, "999999999": 999_999_999} | malformed
    )


def test_decimal_parsing_uses_comma_separator_and_rounds_half_up(spark):
    cases = {
        "-1,5": Decimal("-1.5"),
        "1,0005": Decimal("1.001"),
        "-1,0005": Decimal("-1.001"),
        "1,00049": Decimal(1),
    }
    assert_column_results(
        spark,
        casts.comma_decimal,
        cases | dict.fromkeys(["1.5", "1,", ",5", "1e3", "1" * 15]),
    )


def test_zero_pad_does_not_truncate(spark):
    assert_column_results(
        spark,
        lambda value: text.zero_pad(value, 4),
        {"12": "0012", "12345": "12345", "": "0000", None: None},
    )


def test_normalizes_free_form_broker_keys(spark):
    cases = {
        "12-3": "0012-0003",
        "12_3": "0012-0003",
        "1_2-3-4": "01_2-03-4",
        "12": "0012-0000",
        "12345": "0000-0000",
        "12345-": "12345-0000",
        "": "0000-0000",
        None: None,
    }
    assert_column_results(spark, keys.parse_position, cases)


def test_writes_amounts_with_trailing_overpunch_sign(spark):
    cases = {
        Decimal("123.45"): "000000000000123450",
        Decimal("-123.451"): "00000000000012345q",
        None: "0" * 18,
    }
    assert_column_results(spark, write_amount, cases, "decimal(26,3)")


def test_read_amount_requires_whole_cents(spark):
    cases = {
        "000000000000123450": Decimal("123.45"),
        "00000000000012345p": Decimal("-123.45"),
    }
    assert_column_results(
        spark,
        fixed_width.read_amount,
        cases | dict.fromkeys(["00000000000012345q", "12345p", " " * 18, None]),
    )


def test_amounts_round_trip(spark):
    amounts = [Decimal(n).scaleb(-3) for n in [*range(-21, 21), 10**18 - 1, 1 - 10**18]]

    def round_trip(amount):
        return fixed_width.read_amount(write_amount(amount), whole_cents=False)

    assert_column_results(
        spark, round_trip, {amount: amount for amount in amounts}, "decimal(26,3)"
    )
