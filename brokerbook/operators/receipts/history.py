"""Validate, parse and deduplicate receipt lines to extract the new movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, count, expr, when

from brokerbook.codes import INVALID_DATE, INVALID_NUMBER, MISSING_KEY, NOT_CONVERTIBLE
from brokerbook.functions.casts import VALID_DATE_PATTERN, parse_validated_date
from brokerbook.functions.logic import first_match
from brokerbook.functions.text import any_blank, any_invalid_chars, matches
from brokerbook.operators.keyed import distinct_lines, lookup
from brokerbook.sources.schemas import RECEIPT_FIELDS, names

REQUIRED_FIELDS = names("""
    data_date operation_code receipt_no movement_type movement_date receipt_type collected_amount
    status_code currency_code period_no risk_code risk_amount
""")
DATE_FIELDS = tuple(name for name in RECEIPT_FIELDS if name.endswith("_date"))
CODE_FIELDS = names("""
    receipt_no movement_type movement_no receipt_type status_code currency_code country_code period_no
    payment_form risk_code levy_code
""")
AMOUNT_FIELDS = ("total_amount", "collected_amount", "risk_amount")
DECIMAL_FIELDS = (*AMOUNT_FIELDS, "fx_rate")

# Each numeric field's data type and the regex that its raw value must match.
NUMERIC_FORMATS = {
    **dict.fromkeys(CODE_FIELDS, ("int", "[0-9]{1,9}")),
    **dict.fromkeys(AMOUNT_FIELDS, ("decimal(18,3)", "-?[0-9]{1,14}(?:[.,][0-9]+)?")),
    "fx_rate": ("decimal(13,7)", "[0-9]{1,5}(?:[.,][0-9]+)?"),
    "bond_code": ("decimal(30,0)", "[0-9]{1,30}"),
    "real_receipt_no": ("int", "-?[0-9]{1,9}"),
}

MOVEMENT_KEY = names(
    "operation_code bond_code receipt_no movement_no levy_code risk_code movement_type"
)


def judge_lines(lines: DataFrame) -> DataFrame:
    """Validate raw lines and parse their numbers and dates. ``rejected`` holds the raw fields of an invalid line.

    The functions below accept either raw lines or, to avoid validating twice, this function's materialized output.
    """
    if "rejected" in lines.columns:
        return lines
    parsed_columns = {name: _parse_number(name) for name in NUMERIC_FORMATS} | {
        name: parse_validated_date(_text(name)) for name in DATE_FIELDS
    }
    return lines.withColumns(
        parsed_columns | {"rejected": when(~_is_valid(), array(*RECEIPT_FIELDS))}
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with all their raw fields and the first failed check as ``reason``."""
    unsigned_fields = (*CODE_FIELDS, "bond_code", "fx_rate")
    signed_fields = (*AMOUNT_FIELDS, "real_receipt_no")
    checks = [
        (any_blank(REQUIRED_FIELDS), MISSING_KEY),
        (any_invalid_chars(DATE_FIELDS, "0-9"), INVALID_DATE),
        (
            any_invalid_chars(map(_text, unsigned_fields), "0-9.")
            | any_invalid_chars(map(_text, signed_fields), "0-9.-"),
            INVALID_NUMBER,
        ),
    ]
    raw_columns = (
        f"rejected[{index}] AS {name}" for index, name in enumerate(RECEIPT_FIELDS)
    )
    rejected = (
        judge_lines(lines)
        .where("rejected IS NOT NULL")
        .selectExpr("row_id", "batch", *raw_columns)
    )
    return rejected.withColumn("reason", first_match(checks, NOT_CONVERTIBLE))


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines with their numbers and dates parsed."""
    return _fields(judge_lines(lines).where("rejected IS NULL"))


def find_duplicate_keys(movements: DataFrame) -> DataFrame:
    """Return the few duplicated movement keys, including keys with nulls, with the ``first_batch`` containing each."""
    key_counts = movements.groupBy(*MOVEMENT_KEY).agg(
        F.min("batch").alias("first_batch"), count("*").alias("rows")
    )
    return key_counts.where("rows > 1").drop("rows")


def flag_already_seen(movements: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add ``already_seen``: whether the row's key occurs in a file whose name sorts earlier. Keys with nulls never match."""
    seen_condition = " AND ".join(
        [
            "(batch > first_batch) IS TRUE",
            *(f"{name} IS NOT NULL" for name in MOVEMENT_KEY),
        ]
    )
    flagged = lookup(
        movements, duplicate_keys, MOVEMENT_KEY, match_nulls=True
    ).withColumn("already_seen", expr(seen_condition))
    return flagged.drop("first_batch")


def get_unique_key_movements(valid_lines: DataFrame) -> DataFrame:
    """Select the history columns from lines already known to have unique keys, which need no deduplication."""
    return _fields(valid_lines)


def deduplicate_movements(valid_lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines within each file, counting occurrences in ``copies``."""
    return distinct_lines(valid_lines, RECEIPT_FIELDS).selectExpr(
        "row_id", "batch", *RECEIPT_FIELDS, "copies"
    )


def deduplicate_and_flag_lines(lines: DataFrame) -> DataFrame:
    """Return each file's distinct valid lines, parsed, with their ``copies`` count and ``already_seen`` flag."""
    valid_lines = parse_valid_lines(lines)
    return flag_already_seen(
        deduplicate_movements(valid_lines), find_duplicate_keys(valid_lines)
    )


def get_new_movements(lines: DataFrame) -> DataFrame:
    """Return the movement history: valid, deduplicated lines whose key was not seen in an earlier file."""
    return _fields(deduplicate_and_flag_lines(lines).where("NOT already_seen"))


def get_movements_with_duplicates(lines: DataFrame) -> DataFrame:
    """Return the history with within-file duplicates kept, avoiding the widest shuffle when they do not affect the result."""
    valid_lines = parse_valid_lines(lines)
    return _fields(
        flag_already_seen(valid_lines, find_duplicate_keys(valid_lines)).where(
            "NOT already_seen"
        )
    )


def _fields(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("row_id", "batch", *RECEIPT_FIELDS)


def _text(field: str) -> Column:
    """Normalize a field for parsing: empty becomes null, and decimals are left-trimmed with commas replaced by points."""
    return expr(
        f"replace(nullif(ltrim({field}), ''), ',', '.')"
        if field in DECIMAL_FIELDS
        else f"nullif({field}, '')"
    )


def _parse_number(field: str) -> Column:
    data_type, _ = NUMERIC_FORMATS[field]
    return _text(field).try_cast(data_type)


def _is_valid() -> Column:
    """Return whether a line passes every validation check.

    This runs on every line, so it uses one regex over the concatenated fields rather than one per field.
    No field's pattern allows the separator, so a value cannot be matched against another field's pattern.
    """
    field_patterns = dict.fromkeys(DATE_FIELDS, VALID_DATE_PATTERN) | {
        name: pattern for name, (_, pattern) in NUMERIC_FORMATS.items()
    }
    field_patterns = {
        name: f"(?:{pattern})" if name in REQUIRED_FIELDS else f"(?:{pattern})?+"
        for name, pattern in field_patterns.items()
    }
    line_pattern = ";".join(
        f" *{pattern}" if name in DECIMAL_FIELDS else pattern
        for name, pattern in field_patterns.items()
    )
    concatenated = concat_ws(
        ";", *(expr(f"coalesce({name}, '')") for name in field_patterns)
    )
    return matches(concatenated, line_pattern) & expr(
        "coalesce(trim(operation_code), '') != ''"
    )
