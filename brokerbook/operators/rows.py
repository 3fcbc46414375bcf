"""Helpers to union DataFrames and avoid re-evaluating expensive parsing expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so that expensive parsing runs only once.

    Spark pushes a filter below a projection by inlining the projected expressions, once per reference.
    It does not push a filter on a generator's output below that generator, so one is used to produce the columns.
    """
    generator = inline(array(struct(*columns.values()))).alias(*columns)
    return df.select(*(name for name in df.columns if name not in columns), generator)
