"""Lookups in the versioned classifiers: currencies, countries, companies and periods.

The classifiers are reference data that does not grow with the business, so they stay below Spark's
auto-broadcast threshold and each lookup becomes a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lit,
    nvl2,
    sequence,
    struct,
    trunc,
    when,
)

from brokerbook.codes import OPEN_END_DATE
from brokerbook.functions.logic import ColumnOrName
from brokerbook.functions.text import empty_to_null, null_to_empty
from brokerbook.operators.keyed import first_per_key, lookup

MONTHLY_CALENDAR = "Main Monthly Calendar"


def get_active_classifiers(classifiers: DataFrame, category: str) -> DataFrame:
    """Return the current version of each active classifier in a category."""
    return classifiers.where(
        f"category = '{category}' AND is_last = 1 AND remove_date = DATE '{OPEN_END_DATE}'"
    )


def lookup_classifier(
    rows: DataFrame,
    classifiers: DataFrame,
    category: str,
    on: dict[str, ColumnOrName],
    **output_cols: str,
) -> DataFrame:
    """Add columns from the active classifier that matches ``on``; they are null if there is no match.

    ``on`` maps classifier columns to join keys in ``rows``, and ``output_cols`` maps new names to classifier
    columns. Classifiers are deduplicated by keeping the lowest id per key, so the join never duplicates rows.
    """
    columns = [col(source).alias(name) for name, source in output_cols.items()]
    return lookup(
        rows,
        first_per_key(
            get_active_classifiers(classifiers, category),
            list(on),
            ["classifier_id"],
            columns,
        ),
        on,
    )


def with_currency(rows: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Add ``currency``, the ISO code for ``currency_code``, or '' if there is no match."""
    code = col("currency_code").cast("string")
    joined = lookup_classifier(
        rows,
        classifiers,
        "CURRENCY",
        {"code": code},
        currency="iso",
        _found="classifier_id",
    )
    return joined.withColumn("currency", nvl2("_found", "currency", lit(""))).drop(
        "_found"
    )


def complete_currency(rows: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Derive ``currency_code``, ``currency_name`` and ``currency_iso`` from the code, or else from ``currency``.

    An unknown currency keeps its input value and gets '' in the other columns. If both inputs are missing,
    all three are null.
    """
    code = empty_to_null("currency_code")
    iso = when(code.isNull(), empty_to_null("currency"))
    currencies = classifiers.withColumn("entry", struct("code", "label", "iso"))
    rows = lookup_classifier(
        rows, currencies, "CURRENCY", {"code": code}, _by_code="entry"
    )
    rows = lookup_classifier(
        rows, currencies, "CURRENCY", {"iso": iso}, _by_iso="entry"
    )

    fallback = struct(
        null_to_empty(code).alias("code"),
        lit("").alias("label"),
        null_to_empty(iso).alias("iso"),
    )
    entry = coalesce(
        "_by_code", "_by_iso", when(coalesce(code, iso).isNotNull(), fallback)
    )
    currency_cols = {
        "currency_code": entry["code"],
        "currency_name": entry["label"],
        "currency_iso": entry["iso"],
    }
    return rows.withColumns(currency_cols).drop("_by_code", "_by_iso")


def with_country(rows: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Add ``country_iso`` and ``country_name`` for ``country_code``."""
    on = {"code": empty_to_null(col("country_code").cast("string"))}
    return lookup_classifier(
        rows, classifiers, "COUNTRY", on, country_iso="iso", country_name="label"
    )


def with_ledger_entity(rows: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Add ``entity``, the legal entity used for postings of ``company_code`` in ``country_code``."""
    on = {name: empty_to_null(name) for name in ("company_code", "country_code")}
    return lookup_classifier(rows, classifiers, "COMPANY", on, entity="code")


def with_period(
    rows: DataFrame, classifiers: DataFrame, date_col: ColumnOrName
) -> DataFrame:
    """Add ``period_code`` and ``period_name`` of the monthly-calendar period within the month of ``date_col``.

    Each period is keyed by the months that contain it, which turns the range join into an equi-join.
    """
    first_month = trunc(date_sub("end_date", 1), "month")
    last_month = trunc("start_date", "month")
    periods = classifiers.where(
        (col("calendar") == MONTHLY_CALENDAR) & (first_month <= last_month)
    )
    periods_by_month = periods.withColumn(
        "month", explode(sequence(first_month, last_month, expr("INTERVAL 1 MONTH")))
    )
    on = {"month": trunc(date_col, "month")}
    return lookup_classifier(
        rows, periods_by_month, "PERIOD", on, period_code="code", period_name="label"
    )
