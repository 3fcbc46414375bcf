"""Write the commission return for each period."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, replace

from brokerbook.operators.commissions.facts import (
    add_contra_rows,
    allocate_premium_to_principal,
    build_signed_facts,
)
from brokerbook.operators.commissions.return_file import format_records, number_records
from brokerbook.operators.transactions import filter_by_period
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import COMPACT, Snapshot, Table, Warehouse

log = logging.getLogger(__name__)

RETURN_ROWS = Table(
    "return_rows", slice_by="period_code", folder_per_slice=True, options=COMPACT
)
RETURN_DIGESTS = Table("return_digests", slice_by="period_code")
RETURN_FILES = Table(
    "return_files", slice_by="output", folder_per_slice=True, file_format="text"
)

OUTPUT_PREFIX = "COMMISSION_RETURN."


def write_returns(
    warehouse: Warehouse,
    inputs: Tables,
    period: str | None = None,
    *,
    skip_unchanged: bool = False,
) -> list[str]:
    """Write or overwrite the commission return for one period or all periods, and return the periods written.

    Each period gets one output folder. Reading its part files in name order yields the records in order.
    ``skip_unchanged`` skips periods whose stored return was built from identical values.
    """
    with warehouse.transaction() as run:
        credits = filter_by_period(inputs.commission_credits, period)
        periods_future = run.in_background(
            credits.select("period_code").distinct().collect
        )
        facts = materialize(
            build_signed_facts(credits, inputs.premium_txns, inputs.brokers)
        )
        periods = (
            [period]
            if period
            else sorted(row.period_code for row in periods_future.result())
        )
        if skip_unchanged and run.has(RETURN_DIGESTS):
            stored_digests, current_digests = (
                dict(df.collect())
                for df in (run.read(RETURN_DIGESTS), _compute_digests(facts))
            )
            unchanged_periods = [
                code
                for code in run.slices(RETURN_DIGESTS)
                if stored_digests.get(code) == current_digests.get(code)
            ]
            periods = [code for code in periods if code not in unchanged_periods]
            if not periods:
                return []
            facts = facts.where(col("period_code").isin(periods))

        run.replace(RETURN_DIGESTS, _compute_digests(facts), periods)
        return_rows = number_records(
            add_contra_rows(allocate_premium_to_principal(facts, bypass=True))
        )
        run.replace(RETURN_ROWS, return_rows, periods)
        run.replace(
            RETURN_FILES,
            _build_file_lines(format_records(return_rows)),
            [OUTPUT_PREFIX + code for code in periods],
        )
        if oversized_count := find_oversized_records(run, periods).count():
            log.warning(
                "%d return records have a value that is too wide and were left out",
                oversized_count,
            )
    return periods


def find_oversized_records(
    snapshot: Snapshot, periods: list[str] | None = None
) -> DataFrame:
    """Find the rows excluded from their return file. ``too_wide`` lists the fields that exceed their width."""
    return (
        snapshot.read(RETURN_ROWS, periods)
        .where("too_wide IS NOT NULL")
        .drop("record_no")
    )


def _compute_digests(facts: DataFrame) -> DataFrame:
    """Compute an order-independent hash of each period's facts. ``xxhash64`` skips nulls, so null flags are hashed too."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in facts.columns)
    return facts.groupBy("period_code").agg(
        expr(f"bit_xor(xxhash64({hash_args})) AS digest")
    )


def _build_file_lines(records: DataFrame) -> DataFrame:
    lines = records.where("record_no IS NOT NULL").withColumn(
        "output", concat(lit(OUTPUT_PREFIX), "period_code")
    )
    # Replace embedded line breaks with spaces so that a record is not split across lines.
    sanitized_record = replace(
        replace("record", lit("\r"), lit(" ")), lit("\n"), lit(" ")
    )
    return lines.sortWithinPartitions("output", "record_no").select(
        sanitized_record.alias("record"), "output"
    )
