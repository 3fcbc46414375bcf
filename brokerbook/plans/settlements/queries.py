"""Queries on service commissions, from fixed-width lines to staged transactions and settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerbook.jobs import service_commissions as service
from brokerbook.jobs.loader import run_steps
from brokerbook.operators.deliveries import SERVICE_COMMISSIONS
from brokerbook.plans.common import run_job_to_snapshot
from brokerbook.sources.schemas import names
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables


def service_commission_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all service files and return the staged transactions with their broker assignments."""
    columns = names("""
        row_id batch order_id line_no subline event_type event_code amount commission currency compensation_date
        product_id business_unit position_name broker_share
    """)
    return service.STAGE.read(
        run_job_to_snapshot(spark, folder, service.load_service_files)
    ).select(*columns)


def service_commission_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed lines from the latest delivery of each service file."""
    return run_job_to_snapshot(
        spark, folder, run_steps, SERVICE_COMMISSIONS, service.store_history
    ).read(service.HISTORY)
