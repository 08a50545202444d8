"""Step-level checkpoints that let a restarted job skip its completed steps."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clubmart.session import scratch_space, materialize_to_path
from clubmart.sources.files import Folder

_SOURCE_FILE = "source.txt"


class StepCheckpointStore:
    """A directory with one table per step and a marker file pointing to each fully written table.

    The directory is tied to one ``source``, whose content must not change between attempts; any
    other source is rejected. A failed attempt leaves no marker, so its files are never read.
    """

    def __init__(self, spark: SparkSession, work_dir: str, source: str):
        self._spark = spark
        self._folder = Folder(spark, work_dir)
        source = Folder(spark, source).locate()
        if not self._folder.exists(_SOURCE_FILE):
            self._folder.create_text(_SOURCE_FILE, source)
        if (stored_source := self._folder.read_text(_SOURCE_FILE)) != source:
            raise ValueError(
                f"{work_dir} holds the results for {stored_source}, not for {source}."
            )

    def result(self, step_name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the step's checkpointed result, calling ``build`` to create it if missing."""
        marker_file = f"{step_name}.finished"
        if not self._folder.exists(marker_file):
            table_dir = f"{step_name}-{uuid.uuid4().hex}"
            with scratch_space(self._spark):
                materialize_to_path(build(), self._folder.locate(table_dir))
            self._folder.create_text(marker_file, table_dir)
        return self._spark.read.parquet(
            self._folder.locate(self._folder.read_text(marker_file))
        )
