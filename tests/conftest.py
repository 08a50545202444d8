"""Shared SparkSession and warehouse fixtures."""

import os

import pytest

from clubmart import build_session
from clubmart.session import overridden
from tests.messy import write_messy_warehouse
from tests.support import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_messy_warehouse(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"), clubs=[], club_members=[])


@pytest.fixture
def shared(spark, tmp_path_factory):
    """Yield a checkpoint directory isolated to the current test."""
    checkpoint_dir = tmp_path_factory.mktemp("own_shared")
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": str(checkpoint_dir)}):
            yield checkpoint_dir


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes a warehouse from the given rows and returns its path."""
    return lambda **rows: write_warehouse(tmp_path_factory.mktemp("tables"), **rows)
