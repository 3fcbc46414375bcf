"""Signed contributions of premium events to the issued and collected measures."""

from __future__ import annotations

from pyspark.sql import Column

from brokerbook.codes import COLLECTED, COLLECTION_CANCELLED, ISSUE_CANCELLED, ISSUED
from brokerbook.functions.logic import decode

# Maps each measure to its (booking, cancellation) event codes.
EVENT_CODES_BY_MEASURE = {
    "issued": (ISSUED, ISSUE_CANCELLED),
    "collected": (COLLECTED, COLLECTION_CANCELLED),
}


def signed_amount(measure: str, amount: Column) -> Column:
    """Sign the amount by ``event_code``: unchanged for the measure's booking, negated for its cancellation, else 0."""
    booking, cancellation = EVENT_CODES_BY_MEASURE[measure]
    return decode("event_code", {booking: amount, cancellation: -amount}, default=0)
