"""Test helpers for building small inputs, collecting results and injecting faults."""

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from brokerbook.sources.filesystem import FileSystem
from brokerbook.sources.literals import create_literal_df
from brokerbook.sources.schemas import SCHEMAS
from brokerbook.sources.tables import Tables

# Disable AQE partition coalescing so that even small inputs are spread over many tasks.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts. Missing columns are null; dates, timestamps and decimals may be strings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_literal_df(
        spark, [tuple(_convert(row, schema).values()) for row in rows], schema
    )


def make_tables(spark, **rows_by_table):
    """Build input tables from dicts. An omitted id column is auto-incremented from 1."""
    dfs = {}
    for name, rows in rows_by_table.items():
        first_column = SCHEMAS[name].split()[0]
        rows_with_ids = [
            ({first_column: n} if first_column.endswith("_id") else {}) | row
            for n, row in enumerate(rows, 1)
        ]
        dfs[name] = make_df(spark, SCHEMAS[name], rows_with_ids)
    return Tables(spark, **dfs)


def _convert(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        assert value.keys() <= set(data_type.names), value.keys() - set(data_type.names)
        return {
            field.name: _convert(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [_convert(element, data_type.elementType) for element in value]
    if isinstance(data_type, DecimalType):
        return Decimal(value)
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    return value


def to_multiset(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_by_key(df, key, *columns):
    """Collect a dict mapping each unique key to a column value, or to a tuple if several columns are given."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def collect_dicts(df):
    """Collect the rows as a list of dicts."""
    return [row.asDict() for row in df.collect()]


def open_database(data_dir):
    """Open an in-memory DuckDB database with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def assert_equals_sql(df, connection, sql):
    """Assert that the DataFrame has the same columns and rows as the SQL result, ignoring row order."""
    result = connection.execute(sql)
    assert df.columns == [column[0] for column in result.description]
    expected = Counter(result.fetchall())
    actual = to_multiset(df)
    assert (
        not expected - actual
    ), f"missing rows: {list(expected - actual)[:3]}, extra: {list(actual - expected)[:3]}"
    assert not actual - expected, f"extra rows: {list(actual - expected)[:3]}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark SQL configuration values."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_shuffles(spark):
    """Simulate losing every executor by dropping all shuffle output once in each Spark job that runs alone.

    There are more tasks than cores, so some tasks in a stage read the original output and others the recomputed output.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_jobs = set()
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def is_in_final_stage(job_id):
        stage = status_tracker.getStageInfo(
            max(status_tracker.getJobInfo(job_id).stageIds, default=-1)
        )
        return stage and stage.numActiveTasks + stage.numCompletedTasks > 0

    def drop_shuffle_output():
        while not stop_event.wait(0.02):
            job_ids = status_tracker.getActiveJobsIds()
            if (
                len(job_ids) == 1
                and job_ids[0] not in affected_jobs
                and is_in_final_stage(job_ids[0])
            ):
                affected_jobs.add(job_ids[0])
                map_output_tracker.removeOutputsOnExecutor("driver")

    conf = NO_COALESCE_CONF | {
        "spark.sql.shuffle.partitions": str(2 * sc.defaultParallelism)
    }
    with settings(spark, conf), ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_jobs, "no job ran long enough to lose anything"


class SimulatedCrash(BaseException):
    """Simulates the process being killed, bypassing ``except Exception`` handlers."""


# Number of commits allowed before a simulated crash, keyed by warehouse directory.
_REMAINING_COMMITS = {}
_ORIGINAL_PUBLISH = FileSystem.publish


def publish_unless_stopped(files, draft, path):
    """Replace ``FileSystem.publish`` in all tests, crashing once the warehouse reaches its commit limit."""
    if (root := path.partition("/_commits/")[0]) in _REMAINING_COMMITS:
        if not _REMAINING_COMMITS[root]:
            raise SimulatedCrash
        _REMAINING_COMMITS[root] -= 1
    _ORIGINAL_PUBLISH(files, draft, path)
