"""Parse and validate the delimited bulk policy files delivered by partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from brokerbook.codes import (
    INVALID_DATE,
    INVALID_FORMAT,
    MISSING_KEY,
    NOT_CONVERTIBLE,
    PENDING,
)
from brokerbook.functions.logic import first_match
from brokerbook.functions.text import any_blank, any_invalid_chars, matches
from brokerbook.operators.deliveries import (
    BULK_POLICIES,
    filter_feed_lines,
    split_lines,
)
from brokerbook.operators.keyed import lookup, without
from brokerbook.sources.schemas import BULK_FIELDS
from brokerbook.sources.scratch import materialize

ALREADY_LOADED = "YA_CARGADO"
VALIDATED_DATE_COLUMNS = ("expiry_date", "created_date", "contract_date")


def split_bulk_lines(lines: DataFrame) -> DataFrame:
    """Split bulk file lines into their 13 text fields and add a ``well_formed`` flag."""
    return split_lines(filter_feed_lines(BULK_POLICIES, lines), BULK_FIELDS)


def validate_bulk_lines(
    lines: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return every bulk line with its ``outcome``: a rejection reason, already loaded, or pending.

    Each file is loaded into the history only once, from its first delivery that contains a valid line.
    """
    is_convertible = matches("policy_no", "[0-9]{1,18}") & matches(
        "net_premium", r"-?[0-9]{1,12}(?:\.[0-9]+)?"
    )
    checks = [
        (~col("well_formed"), INVALID_FORMAT),
        (any_blank(BULK_FIELDS), MISSING_KEY),
        (any_invalid_chars(VALIDATED_DATE_COLUMNS, "0-9/-"), INVALID_DATE),
        (~is_convertible, NOT_CONVERTIBLE),
    ]
    rows = split_bulk_lines(lines).withColumn("reason", first_match(checks))
    first_valid_loads = (
        rows.where("reason IS NULL")
        .groupBy("batch")
        .agg(F.min("loaded_at").alias("first_valid"))
    )
    rows = lookup(
        rows, materialize(without(first_valid_loads, history, ["batch"])), ["batch"]
    )
    is_first_load = col("loaded_at") == col("first_valid")
    outcome = coalesce("reason", when(is_first_load, PENDING).otherwise(ALREADY_LOADED))
    return rows.select(
        "row_id",
        "batch",
        "loaded_at",
        "raw_line",
        outcome.alias("outcome"),
        *BULK_FIELDS,
    )


def get_accepted_policies(validated_lines: DataFrame) -> DataFrame:
    """Convert pending lines to history rows. Dates remain strings because partners use several formats."""
    accepted = validated_lines.where(col("outcome") == PENDING).drop("raw_line")
    return accepted.withColumns(
        {
            "policy_no": col("policy_no").try_cast("bigint"),
            "net_premium": col("net_premium").try_cast("decimal(15,2)"),
        }
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the raw lines that are not loaded into the history, with their ``outcome``."""
    return validated_lines.where(col("outcome") != PENDING).drop(*BULK_FIELDS)
