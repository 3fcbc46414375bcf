"""Fixtures shared by all tests."""

import inspect
import os
import re
from concurrent.futures import Future
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from brokerbook.session import build_session
from brokerbook.sources.filesystem import FileSystem
from brokerbook.sources.scratch import get_shared_folder
from tests.damage import write_corrupted_copy
from tests.support import publish_unless_stopped

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Tests run a lot of code on small datasets, so limiting the JIT to the C1 compiler is fastest.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}
OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    get_shared_folder(session)
    with patch.object(FileSystem, "publish", publish_unless_stopped):
        yield session


@pytest.fixture(scope="session")
def data_dir():
    """Return the test data root, which has one folder of sample tables per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def damaged_dir(data_dir, tmp_path_factory):
    """Return a folder with a deliberately corrupted copy of the sample tables."""
    folder = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(data_dir / "sf0.01", folder)
    return folder


@pytest.fixture
def exchanges(monkeypatch, capsys):
    """Return a function that lists the input columns of each exchange of a given kind.

    Each call covers the query plans written or explained since the previous call.
    """
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain("formatted")
        original_init(writer, df)

    def get_exchange_columns(kind="Exchange"):
        inputs = re.findall(rf"\) {kind}\nInput .*", capsys.readouterr().out)
        return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    return get_exchange_columns


def _runs_concurrently(item):
    return item.get_closest_marker("side_by_side") and not item.get_closest_marker(
        "alone"
    )
