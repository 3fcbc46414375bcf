"""Prefix filtering that splits a group of similar sets, such as pages from one template, into small candidate groups.

Each set's values are ordered by ascending frequency within its group. The overlap of two sets is bounded by the
shorter of their suffixes starting at the first shared value, so that value must be in both prefixes (Xiao et al.,
2008). A page whose prefix holds only unique words has no match, however much boilerplate follows, and two clusters of
duplicates are separated by the values that occur in only one of them.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number

from brokerbook.llm.components import connected_components
from brokerbook.operators.keyed import broadcast_if_small, lookup
from brokerbook.sources.scratch import Materializer


def refine_groups_by_prefix(
    members: DataFrame, sets: DataFrame, threshold: Fraction, materializer: Materializer
) -> DataFrame:
    """Assign a finer ``group``, keeping together any two members of a group that meet the Jaccard ``threshold``.

    ``members`` must be materialized and have one ``group`` per ``node``. ``sets`` holds each node's distinct 64-bit
    values in ``payload``. Members that cannot match any other member of their group are dropped.
    """
    member_sets = materializer(
        sets.join(broadcast_if_small(members.select("node", "group")), "node")
    )
    prefixes = materializer(_prefixes(member_sets, threshold, materializer))
    # The smaller set of a matching pair has reach >= size, so a value with no such set cannot be the first shared value.
    aggregations = [
        F.min("node").alias("hub"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("largest"),
    ]
    hubs = prefixes.where("reach >= size").groupBy("value").agg(*aggregations)
    candidates = lookup(prefixes, hubs, ["value"], "inner").where(
        "reach >= smallest AND size <= largest"
    )
    groups = connected_components(candidates.select("node", "hub"), materializer).toDF(
        "node", "group"
    )
    return members.drop("group").join(groups, "node")


def _prefixes(
    sets: DataFrame, threshold: Fraction, materializer: Materializer
) -> DataFrame:
    """Return each ``value`` that can be a set's first shared value with a match, and that match's max size (``reach``)."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    occurrences = sets.selectExpr(
        "group", "node", "bigint(size(payload)) AS size", "explode(payload) AS value"
    )
    occurrences = occurrences.selectExpr(
        "node", "size", "value ^ xxhash64(group) AS value"
    )
    shared_values = materializer(
        occurrences.groupBy("value")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "value")
    with_counts = lookup(
        occurrences, broadcast_if_small(shared_values), ["value"], "inner"
    )
    prefix_values = with_counts.withColumn(
        "rest", row_number().over(frequency_window)
    ).where(f"rest * {denominator}L >= size * {numerator}")
    return prefix_values.selectExpr(
        "value",
        "node",
        "size",
        f"rest * {numerator + denominator}L div {numerator} - size AS reach",
    )
