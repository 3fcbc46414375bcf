"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods over 8,000 bytes, a limit the wide feed projections exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("brokerbook").config(
        map=STARTUP_DEFAULTS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the SQL defaults the jobs rely on, without overriding values already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def side_by_side(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results. All finish before the first error is raised."""
    with ThreadPoolExecutor(len(actions)) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
