"""Route delivered files to feeds by name, parse their lines and count their records.

The ``batch`` column holds the file name. A delivery is one load of a file, keyed by ``batch`` and ``loaded_at``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    size,
    split,
    zeroifnull,
)

from brokerbook.functions.logic import first_match, is_true
from brokerbook.operators.keyed import lookup
from brokerbook.operators.receipts.history import judge_lines
from brokerbook.operators.rows import with_columns_no_pushdown
from brokerbook.sources.scratch import materialize

DELIVERY_KEY = ("batch", "loaded_at")
FINGERPRINT_COLUMNS = ("fingerprint_1", "fingerprint_2")

# Repartition in blocks of this many consecutive lines, so that each task writes to few files.
REPARTITION_LINES = 50_000


@dataclass(frozen=True)
class Feed:
    """A type of input file, defined by its source table and a LIKE pattern for its file names.

    ``judge`` is an optional, expensive per-line transformation that runs once and is shared by several load steps.
    """

    name: str
    source_table: str
    file_pattern: str
    judge: Callable[[DataFrame], DataFrame] | None = None

    @property
    def latest_only(self) -> bool:
        """Whether the load steps expect one delivery per file, as they do for the two pre-parsed source tables."""
        return self.source_table != "inbound_lines"


RECEIPTS = Feed("receipts", "receipt_feed", "%", judge_lines)
CREDIT_MOVEMENTS = Feed("credit", "policy_feed", "%MVCAR%")
SURETY_MOVEMENTS = Feed("surety", "policy_feed", "%MVFID%")
SERVICE_COMMISSIONS = Feed("service", "inbound_lines", "%COMRM%")
BULK_POLICIES = Feed("bulk", "inbound_lines", "BULK%")
POLICYHOLDERS = Feed("holders", "inbound_lines", "HOLDER%")
UNKNOWN_FEEDS = (
    Feed("unknown", "policy_feed", "%"),
    Feed("unknown", "inbound_lines", "%"),
)

# Order matters: a file name that matches several patterns is routed to the first.
FEEDS = (
    RECEIPTS,
    CREDIT_MOVEMENTS,
    SURETY_MOVEMENTS,
    SERVICE_COMMISSIONS,
    BULK_POLICIES,
    POLICYHOLDERS,
    *UNKNOWN_FEEDS,
)
SOURCE_TABLES = tuple(dict.fromkeys(feed.source_table for feed in FEEDS))


def get_feed(source_table: str, file_name: str) -> Feed:
    """Return the first feed of the source table whose pattern matches the file name."""
    feeds = [feed for feed in FEEDS if feed.source_table == source_table]
    return next(
        feed
        for feed in feeds
        if fnmatchcase(file_name, feed.file_pattern.replace("%", "*"))
    )


def get_source_table(file_name: str) -> str:
    """Infer a file's source table from its name alone."""
    if "MVREC" in file_name:
        return RECEIPTS.source_table
    return (
        "inbound_lines"
        if get_feed("policy_feed", file_name) in UNKNOWN_FEEDS
        else "policy_feed"
    )


def feed_name(source_table: str) -> Column:
    """Return an expression for the feed name of each line in the source table."""
    feeds = [feed for feed in FEEDS if feed.source_table == source_table]
    return first_match(
        (col("batch").like(feed.file_pattern), feed.name) for feed in feeds
    )


def filter_feed_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return the source table lines that are routed to ``feed``."""
    for earlier_feed in FEEDS[: FEEDS.index(feed)]:
        if earlier_feed.source_table == feed.source_table:
            lines = lines.where(~col("batch").like(earlier_feed.file_pattern))
    return lines.where(col("batch").like(feed.file_pattern))


def filter_latest_deliveries(lines: DataFrame) -> DataFrame:
    """Keep each file's latest delivery. The delivery keys are materialized first to avoid shuffling the lines."""
    latest_deliveries = materialize(
        lines.groupBy("batch").agg(F.max("loaded_at").alias("loaded_at"))
    )
    return lookup(lines, latest_deliveries, DELIVERY_KEY, "left_semi")


def split_lines(
    lines: DataFrame, fields: Sequence[str], delimiter: str = ";"
) -> DataFrame:
    """Split ``raw_line`` into string ``fields``. Quoting is not supported, and empty fields become null.

    Also adds ``well_formed``, which is true if the line has exactly the expected number of fields.
    """
    split_df = lines.withColumn("_fields", split("raw_line", re.escape(delimiter)))
    field_cols = {
        name: expr(f"nullif(get(_fields, {index}), '')")
        for index, name in enumerate(fields)
    }
    return with_columns_no_pushdown(
        split_df, field_cols | {"well_formed": is_true(size("_fields") == len(fields))}
    ).drop("_fields")


def with_delivery_time(lines: DataFrame) -> DataFrame:
    """Add a null ``loaded_at`` if the column is missing, as in tables that keep one delivery per file."""
    if "loaded_at" in lines.columns:
        return lines
    return lines.withColumn("loaded_at", lit(None).cast("timestamp_ntz"))


def prepare_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    """Fingerprint the lines, apply ``feed.judge`` and materialize the result; a no-op if ``feed.judge`` is None."""
    if feed.judge is None:
        return lines
    # Input with fewer partitions than cores is small, and would leave cores idle in this and every later step.
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        lines = lines.repartition(
            parallelism, "batch", expr(f"row_id div {REPARTITION_LINES}")
        )
    return materialize(feed.judge(_with_fingerprint(lines)))


def count_records(lines: DataFrame) -> DataFrame:
    """Count the total lines (``line_count``) and distinct lines (``record_count``) of each delivery.

    Lines are compared by a 128-bit fingerprint, which cuts the shuffle to a tenth of their size.
    """
    records = (
        with_delivery_time(_with_fingerprint(lines))
        .groupBy(*DELIVERY_KEY, *FINGERPRINT_COLUMNS)
        .count()
    )
    return records.groupBy(*DELIVERY_KEY).agg(
        F.sum("count").alias("line_count"), count("*").alias("record_count")
    )


def assign_revisions(
    deliveries: DataFrame, previous_runs: DataFrame | None
) -> DataFrame:
    """Add ``revision``, numbering each file's deliveries in load order after its highest previous revision."""
    revision = row_number().over(Window.partitionBy("batch").orderBy("loaded_at"))
    if previous_runs is None:
        return deliveries.withColumn("revision", revision)
    max_revisions = previous_runs.groupBy("batch").agg(
        F.max("revision").alias("revision")
    )
    return lookup(deliveries, max_revisions, ["batch"]).withColumn(
        "revision", zeroifnull("revision") + revision
    )


def _with_fingerprint(lines: DataFrame) -> DataFrame:
    """Add a fingerprint of the raw fields, unless one was already computed before they were cast."""
    if FINGERPRINT_COLUMNS[0] in lines.columns:
        return lines
    fields = [name for name in lines.columns if name not in ("row_id", *DELIVERY_KEY)]
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in fields)
    return lines.selectExpr(
        "*",
        *(
            f"xxhash64({seed}, {hash_args}) AS {name}"
            for seed, name in enumerate(FINGERPRINT_COLUMNS)
        ),
    )
