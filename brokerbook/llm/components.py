"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Each step is an aggregation and a join, and adjacency lists are never collected. This handles skew: even a node
with a third of all edges is partially aggregated before the shuffle and split across tasks in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from brokerbook.llm.documents import compact_partitions
from brokerbook.operators.keyed import lookup
from brokerbook.sources.scratch import Materializer


def connected_components(pairs_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest node reachable from it.

    ``pairs_df`` has two node columns; edge direction, duplicates and self-loops are ignored. Edges are materialized
    after every iteration, so losing an executor costs at most one iteration.
    """
    endpoint_cols = [
        greatest(*pairs_df.columns).alias("node"),
        least(*pairs_df.columns).alias("parent"),
    ]
    edges_df = materialize(
        pairs_df.select(*endpoint_cols).where("node != parent").distinct()
    )
    # Neither step increases the edge count, so the initial count is an upper bound.
    max_edges = edges_df.count()
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            compact_partitions(_small_star(_large_star(edges_df)), max_edges)
        )
    members_df = edges_df.select("node", col("parent").alias("component"))
    return members_df.union(
        edges_df.select("parent").distinct().select("parent", "parent")
    )


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup(edges_df, _min_parents(edges_df), {"node": "parent"})
    return joined_df.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    joined_df = lookup(edges_df, _min_parents(edges_df), ["node"], match_nulls=True)
    node = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        node.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("degree")
    )
    return degrees_df.where("has_parent = 1 AND degree > 1").count() == 0
