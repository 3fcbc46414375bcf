"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from brokerbook.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row group is the smallest unit a task can read. At the default 128 MB, one holds millions of feed lines.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.size": str(8 << 20)}

# Evaluates a DataFrame once and returns a DataFrame that reads the stored result.
Materializer = Callable[[DataFrame], DataFrame]

# Scratch folder name, unique to this process.
_SCRATCH_FOLDER_NAME = f"scratch-{uuid.uuid4().hex}"
# Thread-local Spark property that holds the folder of the current scratch scope.
_SCOPE_KEY = "brokerbook.scratch"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under the one that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, as its temporary folder is seen by every task.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="brokerbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder.

    Data written there is kept until the enclosing :func:`scratch_scope` exits or, without one, the application ends.
    """
    return f"{_get_scratch_parent(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back, truncating its lineage.

    Downstream reads benefit from column pruning, and Spark gets accurate size statistics for planning broadcast joins.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def work_area(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted on exit.

    Each step reads the previous step's stored result, so eager shuffle file cleanup is enabled unless already set.
    """
    cleanup_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if cleanup_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with _managed_scratch_folder(spark) as folder:
            yield lambda rows: _write_and_reload(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        if cleanup_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created by the block and its threads. They must not be read afterwards."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    with _managed_scratch_folder(spark) as folder:
        sc.setLocalProperty(_SCOPE_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, outer_scope)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage like :func:`materialize`, but preserve partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _get_scratch_parent(spark: SparkSession) -> str:
    parent = (
        spark.sparkContext.getLocalProperty(_SCOPE_KEY)
        or f"{get_shared_folder(spark)}/{_SCRATCH_FOLDER_NAME}"
    )
    FileSystem(spark, parent).make_temporary_folder(parent)
    return parent


def _managed_scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    parent = _get_scratch_parent(spark)
    return FileSystem(spark, parent).own_folder(parent)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
