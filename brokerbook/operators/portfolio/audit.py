"""Data quality checks and aggregate totals for the portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from brokerbook.functions.logic import sum_or_zero
from brokerbook.operators.portfolio.rules import ACTIVE

FULL_SHARE_PCT = 100


def find_unbalanced_shares(portfolio: DataFrame) -> DataFrame:
    """Return the policy years whose active broker shares sum to more (OVER) or less (UNDER) than 100 percent."""
    policy_years = (
        portfolio.where(col("active") == ACTIVE)
        .groupBy("policy_no", "product_id", "policy_year")
        .agg(
            count("*").alias("row_count"),
            count_distinct("position_name").alias("broker_count"),
            sum_or_zero("share_pct").alias("share_total"),
        )
    )
    share_total = col("share_total")
    finding = when(share_total > FULL_SHARE_PCT, "OVER").otherwise("UNDER")
    return policy_years.where(share_total != FULL_SHARE_PCT).withColumn(
        "finding", finding
    )


def compute_portfolio_totals(portfolio: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count, distinct policy count and total premium, grouped by ``keys``."""
    return portfolio.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count_distinct("policy_no").alias("policy_count"),
        F.sum("premium").alias("premium_total"),
    )
