"""Queries on policy movements and the portfolio they update."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brokerbook.codes import PENDING
from brokerbook.jobs import portfolio, upkeep
from brokerbook.jobs.loader import run_steps
from brokerbook.jobs.portfolio import CREDIT_LINE, SURETY_LINE, BusinessLine
from brokerbook.operators.portfolio.audit import (
    compute_portfolio_totals,
    find_unbalanced_shares,
)
from brokerbook.operators.portfolio.cover_gaps import find_cover_gaps
from brokerbook.operators.portfolio.rules import RATE_COLUMNS, RENEWAL
from brokerbook.operators.portfolio.special_rates import (
    RATE_SOURCE_KEY,
    add_inherited_rates,
)
from brokerbook.operators.portfolio.transfers import resolve_transfer_chains
from brokerbook.operators.rows import union_by_name
from brokerbook.plans.common import RUN_DAY, run_change_to_snapshot, run_job_to_snapshot
from brokerbook.sources.schemas import names
from brokerbook.sources.scratch import materialize
from brokerbook.sources.tables import Tables

CREDIT_COLUMNS = names("""
    policy_no product_id policy_year position_name share_pct effect_date expiry_date start_date end_date premium
    special_issue_rate special_renewal_rate holder_tax_id active
""")
SURETY_COLUMNS = names("""
    policy_no product_id bond_no host_bond_no position_name share_pct effect_date expiry_date start_date end_date
    special_issue_rate special_renewal_rate holder_tax_id holder_name active
""")

# Dates on which a backup is requested; the last date is requested twice.
BACKUP_DAYS = (date(2024, 9, 15), date(2024, 9, 16), RUN_DAY, RUN_DAY)


def credit_portfolio_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all credit files and return the resulting credit portfolio."""
    snapshot = run_job_to_snapshot(
        spark,
        folder,
        portfolio.load_policy_files,
        RUN_DAY,
        loaders=(portfolio.CREDIT_LOADER,),
    )
    return snapshot.read(CREDIT_LINE.portfolio).select(*CREDIT_COLUMNS)


def surety_portfolio_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all surety files and return the resulting surety portfolio."""
    snapshot = run_job_to_snapshot(
        spark,
        folder,
        portfolio.load_policy_files,
        RUN_DAY,
        loaders=(portfolio.SURETY_LOADER,),
    )
    return snapshot.read(SURETY_LINE.portfolio).select(*SURETY_COLUMNS)


def credit_movement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed credit movements before they are applied to the portfolio."""
    return _build_history(spark, folder, CREDIT_LINE)


def surety_movement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed surety movements before they are applied to the portfolio."""
    return _build_history(spark, folder, SURETY_LINE)


def special_rate_inheritance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the special rates each pending movement would inherit from the opening portfolio."""
    tables = Tables(spark, folder)
    movement_dfs = [
        line.type_movements(tables.policy_feed, tables.classifiers)
        for line in (CREDIT_LINE, SURETY_LINE)
    ]
    pending_df = union_by_name(
        df.where(col("state") == PENDING).select("row_id", *RATE_SOURCE_KEY)
        for df in movement_dfs
    )
    return add_inherited_rates(pending_df, tables.portfolio).select(
        "row_id", "has_donor", *RATE_COLUMNS
    )


def portfolio_share_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find credit policy years whose broker shares do not sum to 100 percent after applying all movements."""
    tables = Tables(spark, folder)
    movements_df = materialize(
        CREDIT_LINE.type_movements(tables.policy_feed, tables.classifiers)
    )
    return find_unbalanced_shares(CREDIT_LINE.merge(tables.portfolio, movements_df))


def portfolio_cover_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find insured date ranges where a policy or bond has no broker or its shares do not sum to 100 percent."""
    return find_cover_gaps(Tables(spark, folder).portfolio)


def transfer_policy_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transferred credit policies staged for registration."""
    snapshot = run_job_to_snapshot(
        spark, folder, run_steps, CREDIT_LINE.feed, portfolio.register_transfers
    )
    return snapshot.read(portfolio.TRANSFER_REGISTRATIONS).drop("batch")


def policy_transfer_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each transferred policy to its original policy and count the transfers between them."""
    return resolve_transfer_chains(Tables(spark, folder).policy_feed)


def _build_history(spark: SparkSession, folder: str, line: BusinessLine) -> DataFrame:
    return run_job_to_snapshot(
        spark, folder, run_steps, line.feed, line.store_history
    ).read(line.history)
