"""Corpus fixtures and Spark settings that spread small inputs over multiple tasks and batches."""

import pytest

from clubmart.session import overridden
from tests.llm.support import write_corpus
from tests.support import LARGE_DATA_SETTINGS

SMALL_BATCH_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
}


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with overridden(spark, LARGE_DATA_SETTINGS | SMALL_BATCH_SETTINGS):
        yield


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a factory that writes a corpus from the given rows and returns its path."""
    return lambda **rows: write_corpus(tmp_path_factory.mktemp("corpus"), **rows)
