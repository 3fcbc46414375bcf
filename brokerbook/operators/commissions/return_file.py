"""Format and parse the 592-character fixed-width records of the commission return."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    expr,
    isnull,
    length,
    lit,
    when,
)

from brokerbook.codes import DIRECT_BROKER_CODE
from brokerbook.functions.casts import day_text, format_year_month
from brokerbook.functions.fixed_width import (
    AMOUNT_WIDTH,
    amount_overflows,
    parse_fixed_width,
    read_amount,
    to_thousandths,
    write_number,
    write_text,
)
from brokerbook.operators.commissions.facts import MEASURES, paid_commission_columns
from brokerbook.operators.numbering import number_rows
from brokerbook.sources.schemas import names

DIRECT_CHANNEL = "1"


class Field(NamedTuple):
    """A fixed-width field: a column name and its ``width`` in characters."""

    name: str
    width: int = AMOUNT_WIDTH


# The record layout, in order. Strings are written as literals; the zeros are filler for unused amount fields.
LAYOUT: tuple[Field | str, ...] = (
    "HECHO02",
    Field("compensation_month", 6),
    Field("policy_key", 19),
    Field("guarantee_code", 2),
    Field("risk_account", 1),
    Field("channel", 1),
    Field("broker", 4),
    Field("territory_code", 3),
    Field("issue_month", 6),
    "0" * 162,
    Field("issued_premium"),
    Field("issued_commission"),
    Field("collected_premium"),
    Field("collected_commission"),
    "0" * 36,
    Field("rate_times_ten", 5),
    Field("currency_code", 3),
    Field("movement_day", 8),
    Field("real_receipt_no", 6),
    Field("movement_no", 4),
    Field("movement_type", 3),
    Field("subkey", 4),
    Field("commission_type", 3),
    "0" * 36,
    Field("issued_premium_fx"),
    Field("issued_commission_fx"),
    Field("collected_premium_fx"),
    Field("collected_commission_fx"),
    "0" * 126,
    Field("currency_code", 3),
)
FIELD_WIDTHS = {part.name: part.width for part in LAYOUT if isinstance(part, Field)}
AMOUNT_FIELDS = (*MEASURES, "rate_times_ten")
SORT_FIELDS = names(
    "policy_key guarantee_code risk_account issue_month real_receipt_no movement_no movement_type"
)


def number_records(return_rows: DataFrame) -> DataFrame:
    """Add a sequential ``record_no`` within each period and return the rows in that order.

    Values are never truncated. A row with an overflowing value gets a null ``record_no``, and ``too_wide``
    lists the fields that overflow.
    """
    values = _field_values()
    overflow_fields = concat_ws(
        ", ",
        *(when(_exceeds_width(name, value), name) for name, value in values.items()),
    )
    sort_keys = {
        "sort_key": concat(
            *(write_text(name, FIELD_WIDTHS[name]) for name in SORT_FIELDS)
        ),
        "sort_broker": write_text("broker", FIELD_WIDTHS["broker"]),
    }
    rows = return_rows.withColumns(sort_keys | {"too_wide": overflow_fields})
    order_by = ["sort_key", desc("sort_broker"), "credit_id", "is_contra"]
    numbered_rows = number_rows(
        rows, ["period_code", "too_wide"], order_by, "record_no", keep_sorted=True
    )
    output_cols = {
        "record_no": expr("if(too_wide = '', record_no, NULL)"),
        "too_wide": expr("nullif(too_wide, '')"),
    }
    return numbered_rows.drop(*sort_keys).withColumns(output_cols)


def format_records(numbered_rows: DataFrame) -> DataFrame:
    """Return each row's key, ``record_no`` and formatted ``record``. The text is built last to avoid shuffling it."""
    values = {
        name: to_thousandths(value) if name in AMOUNT_FIELDS else value
        for name, value in _field_values().items()
    }
    record = concat(
        *(
            _format_field(part.name) if isinstance(part, Field) else lit(part)
            for part in LAYOUT
        )
    )
    return numbered_rows.withColumns(values).select(
        "credit_id",
        "is_contra",
        "period_code",
        "record_no",
        when(isnull("too_wide"), record).alias("record"),
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each ``record`` into columns: measures as signed amounts, other fields as padded strings."""
    layout = [
        part if isinstance(part, Field) else ("constant", len(part)) for part in LAYOUT
    ]
    fields = {
        name: text
        for name, text in parse_fixed_width("record", layout).items()
        if name in FIELD_WIDTHS
    }
    amounts = {name: read_amount(col(name), whole_cents=False) for name in MEASURES}
    return lines.withColumns(fields).withColumns(amounts)


def _format_field(name: str) -> Column:
    return (write_number if name in AMOUNT_FIELDS else write_text)(
        name, FIELD_WIDTHS[name]
    )


def _exceeds_width(name: str, value: Column) -> Column:
    return (
        amount_overflows(value, FIELD_WIDTHS[name])
        if name in AMOUNT_FIELDS
        else length(value) > FIELD_WIDTHS[name]
    )


def _field_values() -> dict[str, Column]:
    """Map each field name to the expression that computes it from a return row."""
    derived_cols = paid_commission_columns() | {
        "compensation_month": format_year_month("compensation_date"),
        "channel": when(col("broker") == DIRECT_BROKER_CODE, DIRECT_CHANNEL).otherwise(
            col("channel")
        ),
        "rate_times_ten": col("rate") * 10,
        "movement_day": day_text("movement_date"),
        "commission_type": col("commission_type").cast("string"),
    }
    return {name: col(name) for name in FIELD_WIDTHS} | derived_cols
