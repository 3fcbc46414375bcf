"""Queries for the commission return file, ledger export, month-end close and commission reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, replace

from brokerbook.jobs import ledger, month_end, returns
from brokerbook.operators.commissions import facts, reports
from brokerbook.operators.commissions.postings import build_postings
from brokerbook.operators.commissions.return_file import format_records, parse_records
from brokerbook.operators.instalments import build_instalment_transactions
from brokerbook.plans.common import RUN_DAY, run_job_to_snapshot
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables


def commission_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signed issued and collected premium and commission for each commission credit."""
    return facts.build_signed_facts(*_get_credit_tables(Tables(spark, folder))).drop(
        "currency"
    )


def cobroker_group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of brokers sharing each premium movement and the range of their rates, channels and keys."""
    return facts.compute_cobroker_stats(commission_facts(spark, folder))


def principal_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commission with its premium, allocating shared premium only to the principal co-broker."""
    allocated = facts.allocate_premium_to_principal(
        materialize(commission_facts(spark, folder))
    )
    return allocated.select(
        "credit_id", "keeps_premium", *facts.PREMIUMS, *facts.COMMISSIONS
    )


def return_contra_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored commission return rows: each allocated commission and its contra entry on the direct channel."""
    return_rows = run_job_to_snapshot(spark, folder, returns.write_returns).read(
        returns.RETURN_ROWS
    )
    return return_rows.select(
        "credit_id", "is_contra", "period_code", *facts.BROKER_COLUMNS, *facts.MEASURES
    )


def broker_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum premium and commission by broker, month and currency, counting shared premium once."""
    return facts.compute_monthly_totals(*_get_credit_tables(Tables(spark, folder)))


def commission_return_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the return file for every period and list each row's fixed-width record and position in the file."""
    return format_records(
        run_job_to_snapshot(spark, folder, returns.write_returns).read(
            returns.RETURN_ROWS
        )
    )


def return_file_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each return file and compute its control totals. The premiums in a valid file sum to zero."""
    records = parse_records(
        run_job_to_snapshot(spark, folder, returns.write_returns).read(
            returns.RETURN_FILES
        )
    )
    period = replace("output", lit(returns.OUTPUT_PREFIX)).alias("period_code")
    sums = [F.sum(name).alias(name) for name in facts.MEASURES]
    return records.groupBy(period).agg(count("*").alias("record_count"), *sums)


def ledger_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Build one coded ledger posting per commission not already covered by an earlier run of its period."""
    inputs = Tables(spark, folder)
    return build_postings(*_get_credit_tables(inputs), inputs.classifiers)


def ledger_export(spark: SparkSession, folder: str) -> DataFrame:
    """Post and export every calculation run, and return the contents of the CSV outputs."""
    return ledger.read_exported_lines(
        run_job_to_snapshot(spark, folder, ledger.post_and_export)
    )


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close all periods and compute the control totals of their return files, ledger exports and invoices."""
    return month_end.compute_control_totals(
        run_job_to_snapshot(spark, folder, month_end.close_periods, RUN_DAY)
    )


def commission_close_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Close all periods and report whether each credit appears in the return file, the ledger and an invoice."""
    snapshot = run_job_to_snapshot(spark, folder, month_end.close_periods, RUN_DAY)
    return month_end.reconcile_credits(snapshot, Tables(spark, folder))


def assignment_credit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the assignments sent to the calculator with the credits received, per transaction and broker."""
    return reports.reconcile_assignments(*_get_credit_tables(Tables(spark, folder)))


def commission_rate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each commission's applied rate with the agreed rate."""
    inputs = Tables(spark, folder)
    return reports.audit_rates(*_get_credit_tables(inputs), inputs.classifiers)


def approx_commissioned_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct policies and orders that earned commission, per territory and period and overall."""
    return reports.estimate_commission_reach(*_get_credit_tables(Tables(spark, folder)))


def _get_credit_tables(inputs: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return inputs.commission_credits, inputs.premium_txns, inputs.brokers
