"""Shared helpers for the named queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Snapshot, Transaction, Warehouse

# Fixed run date for the named queries. The jobs themselves accept any date.
RUN_DAY = date(2024, 12, 16)


def run_job_to_snapshot(
    spark: SparkSession, folder: str, job: Callable, *args, **kwargs
) -> Snapshot:
    """Run a job on the folder's tables in a new scratch warehouse and return the resulting snapshot."""
    warehouse = Warehouse.scratch(spark)
    job(warehouse, Tables(spark, folder), *args, **kwargs)
    return warehouse.snapshot()


def run_change_to_snapshot(
    spark: SparkSession,
    folder: str,
    apply_change: Callable[[Transaction, Tables], None],
) -> Snapshot:
    """Like :func:`run_job_to_snapshot`, but for a single job step that must run inside a transaction."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        apply_change(transaction, Tables(spark, folder))
    return warehouse.snapshot()
