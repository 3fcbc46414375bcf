"""Maintenance jobs: daily table backups and job log archival."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from brokerbook.functions.logic import is_true
from brokerbook.jobs.log_intake import read_new_log_rows
from brokerbook.sources.tables import Tables
from brokerbook.sources.warehouse import Snapshot, Table, Warehouse

LIVE_LOG = Table("job_log")
LOG_HISTORY = Table("job_log_history")

RETENTION_UNITS = ("days", "months", "years")


@dataclass(frozen=True)
class Retention:
    """Retention period for backups."""

    amount: int
    unit: str

    def __post_init__(self):
        if self.unit not in RETENTION_UNITS:
            raise ValueError(
                f"unknown retention unit {self.unit!r}; choose from {RETENTION_UNITS}"
            )
        if self.amount < 0:
            raise ValueError("a retention cannot be negative")

    @classmethod
    def parse(cls, text: str) -> Retention:
        """Parse a retention period such as ``3 months``."""
        amount, unit = text.split()
        return cls(int(amount), unit)

    def oldest_kept(self, run_day: date) -> date:
        """Return the earliest backup date still retained as of ``run_day``."""
        if self.unit == "days":
            return run_day - timedelta(days=self.amount)
        months = self.amount * (12 if self.unit == "years" else 1)
        year, month = divmod(run_day.year * 12 + run_day.month - 1 - months, 12)
        return date(year, month + 1, min(run_day.day, monthrange(year, month + 1)[1]))


def get_backup_table(table_name: str) -> Table:
    """Return the backup table for ``table_name``, partitioned by snapshot date."""
    return Table(f"{table_name}_backups", slice_by="snapshot_date")


def back_up(
    warehouse: Warehouse,
    inputs: Tables,
    table_name: str,
    run_day: date,
    retention: Retention,
) -> list[date]:
    """Back up the table unless a backup exists for ``run_day``, and return the dates of expired backups."""
    source_df = inputs.read(table_name)
    backup_table = get_backup_table(table_name)
    with warehouse.transaction() as txn:
        days = [date.fromisoformat(day) for day in txn.slices(backup_table)]
        if run_day not in days:
            txn.append(
                backup_table,
                source_df.withColumn("snapshot_date", lit(run_day)),
                [run_day.isoformat()],
            )
    return [day for day in days if day < retention.oldest_kept(run_day)]


def read_backup(snapshot: Snapshot, table_name: str, as_of_date: date) -> DataFrame:
    """Read the latest backup taken on or before ``as_of_date``. Only that partition is scanned."""
    backup_table = get_backup_table(table_name)
    partitions = [
        partition
        for partition in snapshot.slices(backup_table)
        if partition <= as_of_date.isoformat()
    ]
    if not partitions:
        raise LookupError(
            f"there is no copy of {table_name!r} from {as_of_date} or earlier"
        )
    return snapshot.read(backup_table, partitions[-1:]).drop("snapshot_date")


def expire_backups(warehouse: Warehouse, table_name: str, days: list[date]) -> None:
    """Drop the given backup partitions, after which their directories are listed as unused."""
    with warehouse.transaction() as txn:
        txn.withdraw(get_backup_table(table_name), [day.isoformat() for day in days])


def archive_log(
    warehouse: Warehouse,
    inputs: Tables,
    run_day: date,
    days: int,
    *,
    recent: bool = True,
) -> None:
    """Move log rows from the last ``days`` days to the history table, or the older rows if ``recent=False``.

    New rows from the ``events`` input, including duplicates, are ingested into the live log first.
    """
    cutoff = lit(run_day - timedelta(days=days)).cast("timestamp_ntz")
    should_archive = col("ts") >= cutoff if recent else col("ts") < cutoff
    with warehouse.transaction() as txn:
        log_df = read_new_log_rows(txn, inputs, [LIVE_LOG, LOG_HISTORY])
        if txn.has(LIVE_LOG):
            log_df = txn.read(LIVE_LOG).union(log_df)
        txn.append(LOG_HISTORY, log_df.where(should_archive))
        txn.overwrite(LIVE_LOG, log_df.where(~is_true(should_archive)))
