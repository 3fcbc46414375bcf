"""Tests that each load records line counts by outcome, using metrics observed during its own writes."""

import pytest
from brokerbook.jobs.line_counts import DUPLICATE, LineCounts
from brokerbook.operators.receipts.reports import reconcile_files
from brokerbook.sources.literals import create_literal_df
from brokerbook.sources.scratch import materialize

DROP_COUNT_COLUMNS = ("batch", "line_count", "rejected", "repeated", "already_seen")


def test_reading_counts_does_not_trigger_spark_job(spark):
    counts = LineCounts([("a", None), ("b", None), ("empty", None)])
    df = create_literal_df(
        spark, [("a", 1), ("a", -1), ("b", 1), ("other", 1)], "batch string, n int"
    )
    materialize(counts.watch(df, written="n > 0", rejected="n < 0"))
    spark.sparkContext.setJobGroup("counting", "")
    try:
        assert counts.totals([2, 1, 0]) == [(1, 1, 0, 0), (0, 1, 0, 0), (0, 0, 0, 0)]
        counts.remaining_lines_are(DUPLICATE)
        assert counts.totals([5, 1, 0])[0] == (1, 1, 3, 0)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("counting") == []
