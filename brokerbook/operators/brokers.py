"""Enrich rows with broker attributes. The broker directory grows with the business, so it is not broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from brokerbook.functions.logic import ColumnOrName
from brokerbook.operators.keyed import first_per_key, lookup, lookup_stored


def broker_name() -> Column:
    """Return the broker's display name for documents. Firms have only a surname."""
    return expr("coalesce(first_name || ' ', '') || surname AS broker_name")


def deduplicate_brokers_by_name(
    brokers: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return one row per non-null ``position_name``, keeping the lowest ``position_id`` among duplicates."""
    named_brokers = brokers.where("position_name IS NOT NULL")
    return first_per_key(named_brokers, ["position_name"], ["position_id"], columns)


def with_broker_by_name(
    df: DataFrame, brokers: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Left-join broker columns on ``position_name``; they are null for unknown brokers."""
    return lookup(df, deduplicate_brokers_by_name(brokers, *columns), ["position_name"])


def with_broker_by_id(
    df: DataFrame, brokers: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Left-join broker columns on ``position_id``; they are null for unknown brokers."""
    return lookup_stored(df, brokers.select("position_id", *columns), ["position_id"])
