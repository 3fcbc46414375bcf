"""Queries on vendor records, from broker forms to the finance system's queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerbook.jobs.vendors import QUEUE, sync_vendor_queue
from brokerbook.operators import vendors
from brokerbook.plans.common import run_job_to_snapshot
from brokerbook.sources.schemas import names
from brokerbook.sources.tables import Tables


def vendor_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vendor's account group, payment method and payment terms per paying entity."""
    return vendors.add_payment_terms(
        *_load_cases_and_classifiers(spark, folder)
    ).select(*vendors.TERMS_COLUMNS)


def vendor_bank_details(spark: SparkSession, folder: str) -> DataFrame:
    """Split each vendor's IBAN into bank key and account number, and add the bank name."""
    return vendors.add_bank_details(*_load_cases_and_classifiers(spark, folder)).select(
        *vendors.BANK_COLUMNS
    )


def vendor_master(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cleaned vendor record for each form and finance setting."""
    return vendors.build_vendor_records(
        *_load_cases_and_classifiers(spark, folder)
    ).select(*vendors.MASTER_COLUMNS)


def vendor_queue_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all forms and return the vendor queue. Newer forms replace unsent rows."""
    columns = names("""
        case_id setting_id change_kind host_code entity tax_id vendor_name account_group pay_terms iban state
    """)
    return (
        run_job_to_snapshot(spark, folder, sync_vendor_queue)
        .read(QUEUE)
        .select(*columns)
    )


def _load_cases_and_classifiers(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, folder)
    return vendors.deduplicate_cases(tables.vendor_changes), tables.classifiers
