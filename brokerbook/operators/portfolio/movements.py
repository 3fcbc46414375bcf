"""Parse credit policy and surety bond movements. Malformed values become null instead of dropping the line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    rtrim,
    translate,
    when,
)

from brokerbook.codes import OPEN_END_DATE, PENDING, SPAIN
from brokerbook.functions.casts import comma_decimal, day, whole_number
from brokerbook.functions.keys import parse_position, position_name
from brokerbook.functions.text import zero_pad
from brokerbook.operators.classifiers import lookup_classifier
from brokerbook.operators.deliveries import (
    CREDIT_MOVEMENTS,
    SURETY_MOVEMENTS,
    Feed,
    filter_feed_lines,
)
from brokerbook.operators.keyed import distinct_lines
from brokerbook.operators.products import add_product_columns
from brokerbook.sources.schemas import POLICY_FIELDS, names

UNKNOWN_COUNTRY = "ERROR_PAIS"

# Country codes in this range are Spanish provinces.
PROVINCE_CODE_RANGE = (1, 52)

CREDIT_COLUMNS = names("""
    row_id batch modality policy_no product_id policy_year movement_type position_name broker_share
    effect_date expiry_date start_date end_date country_code premium holder_tax_id state
""")
SURETY_COLUMNS = names("""
    row_id batch modality policy_no product_id bond_no host_bond_no movement_type position_name
    effect_date expiry_date country_code premium holder_tax_id holder_name state
""")


def credit_movements(lines: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Deduplicate and parse the credit file lines, and normalize the broker's term dates.

    A term with no start date, or with no end date and a start after the policy's expiry, is reduced to a single
    day, which later marks its portfolio row as void.
    """
    parsed_dates = {
        f"{name}_day": day(f"{name}_date")
        for name in ("issue", "effect", "expiry", "start", "end")
    }
    df = _parse_common_fields(
        CREDIT_MOVEMENTS, lines, classifiers, submodality=None
    ).withColumns(parsed_dates)
    start_date = expr("""
        coalesce(CASE WHEN start_date IS NULL THEN end_day END,
                 CASE WHEN end_date IS NULL AND start_day > expiry_day THEN expiry_day END,
                 start_day, effect_day, issue_day)
    """)
    typed_columns = {
        "policy_year": whole_number("policy_year"),
        "position_name": position_name("broker", "subkey"),
        "broker_share": comma_decimal("broker_share"),
        "start_date": start_date,
        "end_date": coalesce("end_day", "expiry_day"),
        "effect_date": coalesce("effect_day", "issue_day"),
        "expiry_date": coalesce("expiry_day", lit(OPEN_END_DATE)),
    }
    return df.withColumns(typed_columns).selectExpr(*CREDIT_COLUMNS)


def surety_movements(lines: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Deduplicate and parse the surety file lines, and clean the broker keys and holder names."""
    typed_columns = {
        "bond_no": whole_number("bond_no", 30).cast("string"),
        "host_bond_no": whole_number("host_bond_no", 18).cast("string"),
        "position_name": parse_position("broker"),
        "effect_date": day("effect_date"),
        "expiry_date": coalesce(day("expiry_date"), lit(OPEN_END_DATE)),
        "holder_name": rtrim(translate("holder_name", '\t"', " ")),
    }
    df = _parse_common_fields(
        SURETY_MOVEMENTS, lines, classifiers, submodality="submodality"
    )
    return df.withColumns(typed_columns).selectExpr(*SURETY_COLUMNS)


def _parse_common_fields(
    feed: Feed, lines: DataFrame, classifiers: DataFrame, submodality: str | None
) -> DataFrame:
    """Parse the fields shared by both feeds, and add the product and ``state`` columns."""
    df = distinct_lines(filter_feed_lines(feed, lines), POLICY_FIELDS).withColumns(
        {
            "modality": _zero_pad_number("modality", 3),
            "policy_no": _zero_pad_number("policy_no", 8),
            "movement_type": whole_number("movement_type"),
            "country_code": whole_number("country_code"),
            "premium": comma_decimal("premium"),
        }
    )
    country_code = col("country_code")
    is_province = country_code.between(*PROVINCE_CODE_RANGE)
    df = df.withColumn(
        "country", when(is_province, SPAIN).otherwise(country_code.cast("string"))
    )
    df = add_product_columns(
        df,
        classifiers,
        modality="modality",
        policy="policy_no",
        country="country",
        submodality=submodality,
    )
    df = lookup_classifier(
        df, classifiers, "COUNTRY", {"code": "country"}, country_id="classifier_id"
    )
    is_known_country = is_province | isnotnull("country_id")
    return df.withColumn(
        "state", when(is_known_country, PENDING).otherwise(UNKNOWN_COUNTRY)
    )


def _zero_pad_number(field: str, width: int) -> Column:
    return zero_pad(whole_number(field).cast("string"), width)
