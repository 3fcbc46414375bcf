"""String padding, trimming and validation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    rlike,
    substring,
    trim,
)

from brokerbook.functions.logic import ColumnOrName


def zero_pad(text: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to at least ``width`` characters. Unlike ``lpad``, this never truncates."""
    return lpad(text, greatest(length(text), lit(width)), "0")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def trim_and_truncate(text: ColumnOrName, width: int) -> Column:
    """Trim spaces and truncate to ``width`` characters. Return null if the result is empty."""
    return empty_to_null(substring(trim(text), 1, width))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Avoids ``$``, which would allow a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def any_blank(fields: Iterable[ColumnOrName]) -> Column:
    """Check whether any field is null, empty or only spaces."""
    # array_contains returns null when there is no match and the array contains a null.
    return coalesce(array_contains(array(*map(trim, fields)), ""), lit(True))


def any_invalid_chars(fields: Iterable[ColumnOrName], allowed_chars: str) -> Column:
    """Check whether any field contains a character outside the regex class ``allowed_chars``. Nulls are ignored."""
    return ~matches(concat_ws("", *fields), f"[{allowed_chars}]*")
