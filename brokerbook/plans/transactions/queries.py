"""Queries that clean, enrich, stage and publish transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.jobs import instalments, outbox
from brokerbook.operators import classifiers, transactions
from brokerbook.operators.brokers import with_broker_by_name
from brokerbook.operators.instalments import build_instalment_transactions
from brokerbook.operators.rows import union_by_name
from brokerbook.plans.common import RUN_DAY, run_change_to_snapshot, run_job_to_snapshot
from brokerbook.sources.schemas import names
from brokerbook.sources.tables import Tables

# Run dates for staging instalments into the instalment register; the last run is repeated.
STAGING_DAYS = (date(2024, 10, 31), date(2024, 12, 2), RUN_DAY, RUN_DAY)


def txn_keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate transactions that were staged more than once, keeping the latest record."""
    txns_df = Tables(spark, folder).premium_txns
    return transactions.deduplicate_transactions(
        txns_df.select("txn_id", *transactions.STAGE_KEY, "amount")
    )


def txn_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each transaction with its currency, country and ledger entity."""
    tables = Tables(spark, folder)
    txns_df = tables.premium_txns
    for enrich in (
        classifiers.complete_currency,
        classifiers.with_country,
        classifiers.with_ledger_entity,
    ):
        txns_df = enrich(txns_df, tables.classifiers)
    return txns_df.select(
        *names(
            "txn_id currency_code currency_name currency_iso country_iso country_name entity"
        )
    )


def assignment_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each broker assignment with the broker's IDs, channel, territory and business unit."""
    tables = Tables(spark, folder)
    assignments_df = transactions.explode_assignments(tables.premium_txns).drop(
        "special_rate"
    )
    broker_columns = ("position_id", "host_id", "channel", "territory", "business_unit")
    return with_broker_by_name(assignments_df, tables.brokers, *broker_columns)


def risk_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's guarantee and risk account, deriving missing values from its risk code."""
    filled_df = transactions.fill_risk_codes(Tables(spark, folder).premium_txns)
    return filled_df.select("txn_id", "guarantee_code", "risk_account")


def period_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's monthly period and that period's latest calculation run."""
    tables = Tables(spark, folder)
    with_period_df = classifiers.with_period(
        tables.premium_txns, tables.classifiers, "compensation_date"
    )
    periods_df = with_period_df.select("txn_id", "period_code", "period_name")
    return transactions.add_latest_run(periods_df, tables.commission_credits)


def calculation_run_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each calculation run with its credit count and its period's name, calendar and dates."""
    tables = Tables(spark, folder)
    return transactions.summarize_runs(tables.commission_credits, tables.classifiers)


def instalment_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the instalments that are due and return the resulting transactions and assignments."""
    columns = names("""
        order_id line_no subline event_type txn_amount instalment_amount currency compensation_date position_name
        business_unit
    """)
    return instalments.STAGE.read(
        run_job_to_snapshot(spark, folder, instalments.stage_instalments, RUN_DAY)
    ).select(*columns)
