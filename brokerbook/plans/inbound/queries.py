"""Queries on inbound files: the run ledger, bulk policies, policyholders, and the job log archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.jobs import bulk_policies, intake, policyholders, upkeep
from brokerbook.jobs.loader import RUN_LEDGER, register_deliveries, run_steps
from brokerbook.operators.deliveries import BULK_POLICIES
from brokerbook.operators.rows import union_by_name
from brokerbook.plans.common import RUN_DAY, run_job_to_snapshot
from brokerbook.sources.tables import Tables

ARCHIVE_DAY = date(2024, 1, 30)
ARCHIVED_DAYS = 7


def feed_run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's run ledger entry: feed, revision, line count and distinct record count."""
    ledger_df = run_job_to_snapshot(spark, folder, register_deliveries).read(RUN_LEDGER)
    return ledger_df.select(
        "source_table", "batch", "revision", "feed", "line_count", "record_count"
    )


def inbound_folder_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full loader for every delivered file and report each file's row count in its feed's table."""
    return intake.build_intake_report(
        run_job_to_snapshot(spark, folder, intake.load_all_files, RUN_DAY)
    )


def bulk_policy_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the untyped landing rows for the latest delivery of each bulk file."""
    return run_job_to_snapshot(
        spark, folder, run_steps, BULK_POLICIES, bulk_policies.store_landing
    ).read(bulk_policies.LANDING)


def bulk_policy_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all bulk deliveries and return each line's outcome, with typed values for accepted lines."""
    outcomes_df = bulk_policies.read_outcomes(
        run_job_to_snapshot(spark, folder, bulk_policies.load_bulk_files)
    )
    return outcomes_df.select(
        "row_id",
        "batch",
        "loaded_at",
        "outcome",
        "policy_no",
        "net_premium",
        "client_name",
        "expiry_date",
    )


def policyholder_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the policyholder table after merging all deliveries, with each policy's overwrite count."""
    return run_job_to_snapshot(
        spark, folder, policyholders.load_policyholder_files
    ).read(policyholders.POLICYHOLDERS_TABLE)


def policyholder_merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of lines read and skipped and of policies inserted and updated, per policyholder delivery."""
    return run_job_to_snapshot(
        spark, folder, policyholders.load_policyholder_files
    ).read(policyholders.MERGE_COUNTS)
