"""Ingest delivered files across all feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from brokerbook.jobs import (
    bulk_policies,
    policyholders,
    portfolio,
    receipts,
    service_commissions,
)
from brokerbook.jobs.loader import RUN_LEDGER, SUCCESS, Loader, parallel_step
from brokerbook.operators import deliveries
from brokerbook.operators.keyed import last_per_key, lookup
from brokerbook.operators.rows import union_by_name
from brokerbook.session import side_by_side
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Snapshot, Warehouse

# Files that match no feed are not loaded, but are still recorded in the run ledger.
STRAY_FILE_LOADERS = tuple(
    Loader(f"{feed.source_table}_strays", feed, ()) for feed in deliveries.UNKNOWN_FEEDS
)

# Loader variants with an extra step for the full pipelines. They share their load progress with the base loaders.
POLICYHOLDER_LOADER = replace(
    policyholders.LOADER,
    steps=(policyholders.merge_holders, service_commissions.rename_holders),
)
BULK_LOADER = replace(
    bulk_policies.LOADER,
    steps=(parallel_step(bulk_policies.store_landing, bulk_policies.append_history),),
)

# Pipelines run in parallel; the loaders within a pipeline run sequentially.
HISTORY_PIPELINES = (
    (receipts.INGEST,),
    (portfolio.CREDIT_INGEST,),
    (portfolio.SURETY_INGEST,),
    (policyholders.LOADER,),
    (service_commissions.INGEST,),
    (bulk_policies.LOADER,),
    STRAY_FILE_LOADERS,
)
FULL_PIPELINES = (
    (receipts.LOADER,),
    (portfolio.CREDIT_LOADER,),
    (portfolio.SURETY_LOADER,),
    (POLICYHOLDER_LOADER, service_commissions.LOADER),
    (BULK_LOADER,),
    STRAY_FILE_LOADERS,
)

RESULT_TABLES = {
    deliveries.RECEIPTS: receipts.HISTORY,
    deliveries.CREDIT_MOVEMENTS: portfolio.CREDIT_LINE.history,
    deliveries.SURETY_MOVEMENTS: portfolio.SURETY_LINE.history,
    deliveries.SERVICE_COMMISSIONS: service_commissions.HISTORY,
    deliveries.BULK_POLICIES: bulk_policies.HISTORY,
    deliveries.POLICYHOLDERS: policyholders.POLICYHOLDERS_TABLE,
}


def take_in_files(
    warehouse: Warehouse, inputs: Tables, files_per_commit: int | None = None
) -> None:
    """Route each pending file by name and write its history and quarantine rows.

    Each feed commits independently. If one fails, the others finish before its error is raised. A feed's
    files load in one pass, or in chunks of ``files_per_commit``; in both cases, only bad files are marked as failed.
    """
    _run_pipelines(warehouse, inputs, HISTORY_PIPELINES, files_per_commit)


def load_all_files(
    warehouse: Warehouse,
    inputs: Tables,
    run_day: date,
    files_per_commit: int | None = None,
) -> None:
    """Ingest all pending files, stage orders and events, merge the portfolio and build settlements."""
    portfolio.back_up_portfolio(warehouse, inputs, run_day)
    _run_pipelines(warehouse, inputs, FULL_PIPELINES, files_per_commit)


def build_intake_report(snapshot: Snapshot) -> DataFrame:
    """Report each loaded file's feed, delivery count, line count and row count in the feed's target table."""
    file_key = ["source_table", "batch", "feed"]
    successful_loads_df = snapshot.read(RUN_LEDGER).where(col("status") == SUCCESS)
    file_stats_df = (
        last_per_key(
            successful_loads_df, [*file_key, "loaded_at"], ["revision"], ["line_count"]
        )
        .groupBy(*file_key)
        .agg(
            count("*").cast("int").alias("deliveries"),
            F.sum("line_count").alias("line_count"),
        )
    )
    target_rows_df = union_by_name(
        snapshot.read(table).select(lit(feed.name).alias("feed"), "batch")
        for feed, table in RESULT_TABLES.items()
        if snapshot.has(table)
    )
    row_counts_df = target_rows_df.groupBy("feed", "batch").agg(
        count("*").alias("stored_rows")
    )
    return lookup(file_stats_df, row_counts_df, ["feed", "batch"]).fillna(
        0, ["stored_rows"]
    )


def _run_pipelines(
    warehouse: Warehouse,
    inputs: Tables,
    pipelines: Sequence[Sequence[Loader]],
    files_per_commit: int | None,
) -> None:
    def run_pipeline(pipeline: Sequence[Loader]) -> None:
        for loader in pipeline:
            loader.load_in_lots(warehouse, inputs, files_per_commit)

    side_by_side(
        warehouse.spark, *(partial(run_pipeline, pipeline) for pipeline in pipelines)
    )
