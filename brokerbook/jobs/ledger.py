"""Post commissions to the ledger and export the postings, both with exactly-once semantics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract

from brokerbook.codes import PENDING, SENT
from brokerbook.functions.logic import all_of
from brokerbook.operators.commissions.postings import (
    FILE_FIELDS,
    build_postings,
    null_column_names,
    with_file_fields,
)
from brokerbook.operators.transactions import filter_by_period
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import COMPACT, Snapshot, Table, Warehouse

# Use standard CSV quoting and preserve values verbatim.
CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

POSTINGS = Table("ledger_postings", slice_by="state", options=COMPACT)
SET_ASIDE = Table("incomplete_postings")
LEDGER_FILES = Table(
    "ledger_files",
    slice_by="output",
    folder_per_slice=True,
    file_format="csv",
    options=CSV_OPTIONS,
)


def post_and_export(
    warehouse: Warehouse,
    inputs: Tables,
    period: str | None = None,
    run_no: int | None = None,
) -> list[str]:
    """Post one calculation run, one period or all credits, export pending postings and return the new output names."""
    append_postings(warehouse, inputs, period, run_no)
    return export_pending(warehouse)


def append_postings(
    warehouse: Warehouse,
    inputs: Tables,
    period: str | None = None,
    run_no: int | None = None,
) -> None:
    """Append new postings to the ledger as pending. Incomplete postings are quarantined until they are complete."""
    filters = {"period_code": period, "run_no": run_no}
    in_scope = all_of(
        col(name) == value for name, value in filters.items() if value is not None
    )
    credits_df = filter_by_period(inputs.commission_credits, period)
    with warehouse.transaction() as tx:
        postings_df = build_postings(
            credits_df,
            inputs.premium_txns,
            inputs.brokers,
            inputs.classifiers,
            bypass=True,
        )
        postings_df = postings_df.where(in_scope)
        if tx.has(POSTINGS):
            postings_df = postings_df.join(
                tx.read(POSTINGS).where(in_scope), "credit_id", "left_anti"
            )
        new_df = materialize(postings_df.withColumn("missing", null_column_names()))
        complete_df = new_df.where("missing IS NULL").drop("missing")
        tx.append(POSTINGS, complete_df.withColumn("state", lit(PENDING)), [PENDING])

        incomplete_df = new_df.where("missing IS NOT NULL")
        tx.overwrite(
            SET_ASIDE,
            incomplete_df.union(tx.read_or(SET_ASIDE, incomplete_df).where(~in_scope)),
        )


def export_pending(warehouse: Warehouse) -> list[str]:
    """Write the pending postings as one timestamped CSV output per run and mark them as sent, in one commit."""
    timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    output_col = concat_ws("_", lit("LEDGER"), "period_code", "run_no", lit(timestamp))
    with warehouse.transaction() as tx:
        pending_df = tx.read(POSTINGS, [PENDING])
        tx.withdraw(POSTINGS, [PENDING])
        tx.append(POSTINGS, pending_df.withColumn("state", lit(SENT)), [SENT])

        lines_df = with_file_fields(pending_df).select(
            *FILE_FIELDS, output_col.alias("output")
        )
        output_names = sorted(
            row.output for row in lines_df.select("output").distinct().collect()
        )
        tx.append(LEDGER_FILES, lines_df.hint("rebalance", "output"), output_names)
    return output_names


def read_exported_lines(snapshot: Snapshot) -> DataFrame:
    """Read the exported CSV rows, with the period and run number parsed from each output's name."""
    name_pattern = r"\ALEDGER_(.*)_(-?[0-9]+)_[0-9T]+\z"
    lines_df = snapshot.read(LEDGER_FILES).select(
        regexp_extract("output", name_pattern, 1).alias("period_code"),
        regexp_extract("output", name_pattern, 2).cast("int").alias("run_no"),
        *FILE_FIELDS,
    )
    return lines_df.fillna("")
