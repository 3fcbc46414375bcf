"""Test warehouse storage, where a job's writes are atomic and written files are immutable."""

import re
from types import SimpleNamespace

import pytest

from brokerbook.session import side_by_side
from brokerbook.sources.filesystem import FileSystem
from brokerbook.sources.scratch import (
    materialize,
    scratch_scope,
    get_shared_folder,
    work_area,
)
from tests.support import make_df


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(
        spark,
        "batch string, n int",
        [{"batch": batch, "n": n} for batch, n in values.items()],
    )


def test_work_areas_and_scratch_scopes_clean_up_only_their_own_tables(spark, rows):
    with work_area(spark) as materialize_in_work_area:
        tables = [materialize(rows(a=1)), materialize_in_work_area(rows(a=1))]
        with scratch_scope(spark):
            side_by_side(spark, lambda: tables.append(materialize(rows(a=1))))
    files = [table.inputFiles()[0] for table in tables]
    assert [FileSystem(spark, file).exists(file) for file in files] == [
        True,
        False,
        False,
    ]


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
