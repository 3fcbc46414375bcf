"""Build and parse business keys.

An operation code is a modality (3 characters) followed by a policy number (8). A position name
is ``broker-subkey``, such as ``0012-0003``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_replace,
    size,
    split,
    substring,
    when,
)

from brokerbook.codes import DIRECT_BROKER_CODE
from brokerbook.functions.casts import day_text
from brokerbook.functions.logic import ColumnOrName, to_column
from brokerbook.functions.text import zero_pad

MAIN_SUBKEY = "0000"


def extract_modality(operation: ColumnOrName) -> Column:
    """Extract the modality from an operation code or order ID."""
    return substring(operation, 1, 3)


def extract_policy_number(operation: ColumnOrName) -> Column:
    """Extract the policy number from an operation code or order ID."""
    return substring(operation, 4, 8)


def extract_operation_code(order: ColumnOrName) -> Column:
    """Extract the operation code prefix from an order ID."""
    return substring(order, 1, 11)


def order_id(operation: ColumnOrName, receipt_no: ColumnOrName) -> Column:
    """Build the order ID for a receipt's transactions: operation code plus six-digit receipt number."""
    return concat(
        extract_operation_code(operation),
        zero_pad(to_column(receipt_no).cast("string"), 6),
    )


def policy_year_key(order: ColumnOrName, policy_year_date: ColumnOrName) -> Column:
    """Build the policy year key for the commission return, which reports modality 098 as 091."""
    return concat(
        regexp_replace(extract_operation_code(order), "^098", "091"),
        day_text(policy_year_date),
    )


def position_name(broker: ColumnOrName, subkey: ColumnOrName) -> Column:
    """Build a position name from an unpadded broker code and subkey. A null subkey defaults to ``MAIN_SUBKEY``."""
    return concat(
        zero_pad(broker, 4), lit("-"), zero_pad(coalesce(subkey, lit(MAIN_SUBKEY)), 4)
    )


def parse_position(key: ColumnOrName) -> Column:
    """Normalize a free-form key such as ``12-3``, ``12_3`` or ``12`` to a position name.

    A key that has no separator and is too long to be a broker code maps to the direct channel.
    """
    key = to_column(key)
    parts = when(key.contains("-"), split(key, "-", 2)).otherwise(split(key, "_", 2))
    is_direct = (size(parts) == 1) & (length(key) > 4)
    return when(is_direct, f"{DIRECT_BROKER_CODE}-{MAIN_SUBKEY}").otherwise(
        position_name(get(parts, 0), get(parts, 1))
    )


def find_assignment(
    position: ColumnOrName, assignments: ColumnOrName = "assignments"
) -> Column:
    """Return a transaction's first assignment to the position, or null if there is none."""
    return get(
        F.filter(
            assignments,
            lambda assignment: assignment["position_name"] == to_column(position),
        ),
        0,
    )
