"""Safe casts between feed strings and typed values. Malformed input becomes null."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    last_day,
    lit,
    replace,
    substring,
    translate,
    when,
)

from brokerbook.functions.logic import ColumnOrName, to_column
from brokerbook.functions.text import matches

_EPOCH = date(1970, 1, 1)

_NON_LEAP_MONTH_DAY = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"

# Matches a valid yyyyMMdd calendar date in the years 0001-9999.
VALID_DATE_PATTERN = f"(?!0000)[0-9]{{4}}(?:{_NON_LEAP_MONTH_DAY})|(?:{_LEAP_YEAR})0229"


def null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return the string if it fully matches the pattern, otherwise null."""
    return when(matches(text, pattern), to_column(text))


def whole_number(text: ColumnOrName, max_digits: int = 9) -> Column:
    """Parse up to ``max_digits`` ASCII digits as the narrowest of int, bigint or decimal that cannot overflow."""
    data_type = (
        "int"
        if max_digits <= 9
        else "bigint" if max_digits <= 18 else f"decimal({max_digits},0)"
    )
    return null_unless_matches(text, f"[0-9]{{1,{max_digits}}}").try_cast(data_type)


def comma_decimal(text: ColumnOrName) -> Column:
    """Parse a signed number with a decimal comma, rounding half-up to three decimal places."""
    return translate(
        null_unless_matches(text, "-?[0-9]{1,14}(?:,[0-9]+)?"), ",", "."
    ).try_cast("decimal(18,3)")


def parse_validated_date(text: ColumnOrName) -> Column:
    """Parse a string that is already known to match :data:`VALID_DATE_PATTERN`.

    Date arithmetic avoids intermediate strings, is time zone independent and, unlike ``make_date``, never raises.
    """
    yyyymmdd = to_column(text).try_cast("int")
    year = (yyyymmdd / 10_000).try_cast("int")
    month = (yyyymmdd / 100).try_cast("int") % 100
    return date_add(
        add_months(lit(_EPOCH), (year - _EPOCH.year) * 12 + month - 1),
        yyyymmdd % 100 - 1,
    )


def day(text: ColumnOrName) -> Column:
    """Parse a yyyyMMdd string as a date, or return null if it is invalid."""
    return when(matches(text, VALID_DATE_PATTERN), parse_validated_date(text))


def month_end(text: ColumnOrName) -> Column:
    """Return the last day of a yyyyMM month, or null if it is invalid."""
    return last_day(day(concat(text, lit("01"))))


def day_text(value: ColumnOrName) -> Column:
    """Format a date as yyyyMMdd."""
    return replace(to_column(value).cast("string"), lit("-"))


def format_year_month(value: ColumnOrName) -> Column:
    """Format a date as yyyyMM."""
    return substring(day_text(value), 1, 6)
