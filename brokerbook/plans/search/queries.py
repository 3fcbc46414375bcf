"""Saved searches. To run a custom search, pass it to the functions in :mod:`brokerbook.operators.search`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brokerbook.codes import CREDIT, SURETY
from brokerbook.operators.access import CENTRAL, MANAGER, SPAIN_ONLY, TERRITORY, User
from brokerbook.operators.search import (
    PlanSearch,
    PortfolioSearch,
    search_brokers,
    search_plans,
    search_portfolio,
)
from brokerbook.plans.common import RUN_DAY
from brokerbook.sources.tables import Tables

PORTFOLIO_SEARCHES = {
    "active": PortfolioSearch(
        business_lines=(CREDIT, SURETY), active_on=date(2024, 3, 15)
    ),
    "direct": PortfolioSearch(direct_channel=True),
    "policy": PortfolioSearch(policy_no="00000777", position_name="0001-0000"),
    "holder": PortfolioSearch(holder_tax_id="ZY00000777"),
    "north": PortfolioSearch(
        business_lines=(CREDIT,), user=User("DT NORTE", TERRITORY)
    ),
}
PLAN_SEARCHES = {
    "today": PlanSearch(day=RUN_DAY),
    "surety": PlanSearch(
        day=date(2024, 7, 1),
        business_line=SURETY,
        business_unit="Spain",
        territory="DT CENTRO",
    ),
    "manager": PlanSearch(day=RUN_DAY, manager="Velzu Tormel"),
}
BROKER_SEARCH_TEXTS = ("correduría", "-0001")
BROKER_SEARCH_USERS = {
    "central": User(CENTRAL, CENTRAL),
    "spain": User(CENTRAL, SPAIN_ONLY),
    "territory": User("DT CENTRO", TERRITORY),
    "manager": User("DT CENTRO", MANAGER, "Velzu Tormel"),
}


def portfolio_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return all result pages of the saved portfolio searches."""
    tables = Tables(spark, folder)
    return search_portfolio(
        tables.portfolio, tables.brokers, PORTFOLIO_SEARCHES, details=()
    )


def commission_plan_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return all result pages of the saved searches for commission rates in effect."""
    return search_plans(Tables(spark, folder).brokers, PLAN_SEARCHES)


def broker_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the brokers matching each saved search term for each user role."""
    return search_brokers(
        Tables(spark, folder).brokers, BROKER_SEARCH_TEXTS, BROKER_SEARCH_USERS
    )
