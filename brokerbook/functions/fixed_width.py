"""Parse and format fixed-width fields. Amounts encode their sign in the last character (signed overpunch)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    substring,
    translate,
    when,
    zeroifnull,
)

from brokerbook.functions.casts import null_unless_matches
from brokerbook.functions.logic import ColumnOrName, to_column
from brokerbook.functions.text import null_to_empty

# In a negative amount, the last digit is replaced by the letter at the same index.
DIGITS = "0123456789"
NEGATIVE_DIGITS = "pqrstuvwxy"

AMOUNT_WIDTH = 18
AMOUNT_DECIMALS = 3


def parse_fixed_width(
    line: ColumnOrName, layout: Iterable[tuple[str, int]]
) -> dict[str, Column]:
    """Split a line into fields using a ``(name, width)`` layout. Truncated fields are null."""
    length = F.length(line)
    fields, offset = {}, 0
    for name, width in layout:
        fields[name] = when(
            length >= offset + width, substring(line, offset + 1, width)
        )
        offset += width
    return fields


def read_amount(field: Column, *, whole_cents: bool = True) -> Column:
    """Parse an 18-character amount with three implied decimals, or return null if it is malformed.

    Inbound files contain whole cents, so a last character other than ``0`` or ``p`` indicates a corrupt field.
    Pass ``whole_cents=False`` to read amounts that use the third decimal.
    """
    validated = null_unless_matches(
        field, "[0-9]{17}[0p]" if whole_cents else "[0-9]{17}[0-9p-y]"
    )
    last_char = substring(field, AMOUNT_WIDTH, 1)
    decimal_str = concat(
        when(last_char > "9", "-").otherwise(""),
        substring(validated, 1, 15),
        lit("."),
        substring(field, 16, 2),
        translate(last_char, NEGATIVE_DIGITS, DIGITS),
    )
    return decimal_str.try_cast("decimal(18,3)")


def write_text(text: ColumnOrName, width: int) -> Column:
    """Left-pad a string with zeros. The value must fit ``width``; null becomes all zeros."""
    return lpad(null_to_empty(text), width, "0")


def to_thousandths(amount: ColumnOrName) -> Column:
    """Scale an amount to the integer thousandths stored in a fixed-width record."""
    return (to_column(amount) * 10**AMOUNT_DECIMALS).try_cast("bigint")


def write_number(number: ColumnOrName, width: int = AMOUNT_WIDTH) -> Column:
    """Format a signed integer as a zero-padded field. The value must fit ``width``; null becomes all zeros."""
    abs_value = F.abs(zeroifnull(number))
    # Adding a leading 1 and then stripping it is much faster than lpad, which copies one zero at a time.
    digits = (abs_value + 10**width).cast("string")
    negative = concat(
        substring(digits, 2, width - 1),
        substring(lit(NEGATIVE_DIGITS), abs_value % 10 + 1, 1),
    )
    return when(to_column(number) < 0, negative).otherwise(substring(digits, 2, width))


def amount_overflows(amount: ColumnOrName, width: int = AMOUNT_WIDTH) -> Column:
    """Check whether an amount exceeds the field width."""
    return F.abs(amount) >= 10 ** (width - AMOUNT_DECIMALS)
