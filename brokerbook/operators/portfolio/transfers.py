"""Credit policies that were transferred from another policy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from brokerbook.codes import DOMESTIC_UNITS, OPEN_END_DATE
from brokerbook.functions.casts import whole_number
from brokerbook.functions.logic import decode
from brokerbook.functions.text import zero_pad
from brokerbook.operators.chains import resolve_chains
from brokerbook.operators.deliveries import CREDIT_MOVEMENTS, filter_feed_lines
from brokerbook.operators.keyed import last_per_key, lookup, without

# Statuses of the origin policy that mean its transfer is complete.
COMPLETED_STATUSES = ("FINALIZADO", "CONFIRMADO")

# Every registration is valid from this date.
REGISTRATION_START_DATE = date(2022, 1, 1)

ARRIVAL_ORDER = ("batch", "row_id")


def find_unregistered_transfers(lines: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Return one registration per transferred policy that has no TRANSFER classifier yet, active or inactive."""
    candidates = (
        _get_completed_transfers(lines)
        .where(
            "modality IS NOT NULL AND policy_no IS NOT NULL AND trim(transfer_date) != ''"
        )
        .withColumns(
            {"modality": zero_pad("modality", 3), "policy_no": zero_pad("policy_no", 8)}
        )
    )
    registered = classifiers.where("category = 'TRANSFER'")
    unregistered = without(
        candidates, registered, {"modality": "modality", "code": "policy_no"}
    )
    registration_columns = [
        "modality",
        decode("country_code", DOMESTIC_UNITS, default="").alias("business_unit"),
        col("batch").alias("source_batch"),
    ]
    latest = last_per_key(
        unregistered, ["policy_no"], ARRIVAL_ORDER, registration_columns
    )
    return latest.withColumns(
        {"valid_from": lit(REGISTRATION_START_DATE), "valid_to": lit(OPEN_END_DATE)}
    )


def resolve_transfer_chains(lines: DataFrame) -> DataFrame:
    """Return each transferred policy with its root policy, which is null if the chain contains a cycle."""
    transfers = _get_completed_transfers(lines).select(
        whole_number("policy_no").cast("bigint").alias("node"),
        whole_number("origin_policy_no").cast("bigint").alias("target"),
        *ARRIVAL_ORDER,
    )
    edges = last_per_key(transfers.dropna(), ["node"], ARRIVAL_ORDER, ["target"])
    return lookup(edges, resolve_chains(edges), ["node"]).selectExpr(
        "node AS policy_no",
        "target AS origin_policy_no",
        "chain_end AS root_policy_no",
        "hops AS transfer_count",
        "chain_end IS NULL AS looped",
    )


def _get_completed_transfers(lines: DataFrame) -> DataFrame:
    return filter_feed_lines(CREDIT_MOVEMENTS, lines).where(
        col("origin_status").isin(*COMPLETED_STATUSES)
    )
