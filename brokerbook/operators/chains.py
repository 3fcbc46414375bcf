"""Resolve chains of links of any length to their terminal nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from brokerbook.operators.keyed import lookup
from brokerbook.sources.scratch import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``target`` from every ``node`` to the first node with no outgoing edge.

    ``edges`` must have one row per node and no nulls. The result has ``node``, ``chain_end`` and ``hops``;
    the last two are null for a path that enters a cycle.

    Uses pointer jumping: each iteration joins unresolved paths to the paths starting at their targets, which
    doubles their length, so a chain of n edges takes about log2(n) iterations. At least one path resolves per
    iteration while acyclic paths remain, so an iteration without progress leaves only paths that enter cycles.
    """
    paths = materialize(
        edges.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    unresolved_count = paths.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        paths = materialize(paths.where("ended").union(_extend_paths(paths)))
        unresolved_count, previous_count = (
            paths.where("NOT ended").count(),
            unresolved_count,
        )
    is_resolved = col("ended")
    return paths.select(
        "node",
        when(is_resolved, col("target")).alias("chain_end"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    # Force a sort-merge join: the paths are many times larger in memory than on disk, so broadcasting them
    # in every iteration would exhaust driver memory.
    next_paths = paths.selectExpr("node", "struct(target, hops, ended) AS onward").hint(
        "merge"
    )
    return lookup(paths.where("NOT ended"), next_paths, {"node": "target"}).selectExpr(
        "node",
        "coalesce(onward.target, target) AS target",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.ended, true) AS ended",
    )
