"""Spark session configuration, checkpointing and shared scratch space."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clubmart.sources.files import Folder

logger = logging.getLogger(__name__)

JOB_SETTINGS = {
    # The warehouse stores UTC timestamps without a time zone.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one lets filters on timestamps skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Defaults, applied only if not already set on the session.
TUNING_SETTINGS = {
    # Shuffled rows are narrow, so each megabyte holds many rows. Spark's defaults would assign
    # about 20 million rows of a hot key to one task.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Prefer shuffled hash join to sort-merge when every build-side partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    # Let AQE resize the partitions of cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The mart's monthly partitions are too few to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Python workers hold several copies of a batch, outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_FOLDER_PREFIX = "clubmart-"

# Holds the active scratch directory. Local properties are thread-local, so jobs that share a
# session do not write to each other's scratch space.
_SCRATCH_PROPERTY = "clubmart.scratchSpace"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("clubmart")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` and ``TUNING_SETTINGS`` to a running session."""
    for name, value in JOB_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in TUNING_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix=_FOLDER_PREFIX)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if given, otherwise a unique path under the checkpoint directory."""
    if not work_dir:
        work_dir = _generate_unique_path(get_checkpoint_dir(spark))
        logger.warning(
            "No work_dir was given; this job keeps its tables in %s", work_dir
        )
    return work_dir


def _generate_unique_path(parent: str) -> str:
    return f"{parent}/{_FOLDER_PREFIX}{uuid.uuid4().hex}"


def _generate_temp_table_path(spark: SparkSession) -> str:
    scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    return _generate_unique_path(scratch_dir or get_checkpoint_dir(spark))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the tables created by ``written`` in a ``with`` block on exit, even after an error.

    Results that depend on those tables must be saved elsewhere before exit. Blocks may be nested.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    with Folder(spark, get_checkpoint_dir(spark)).temporary(
        _FOLDER_PREFIX
    ) as scratch_dir:
        sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_PROPERTY, previous_dir)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table so the optimizer knows its actual size.

    ``checkpoint_dataframe`` keeps the original plan's size estimate, which is far too high after a
    selective filter and grows without bound in iterative joins. Spark removes the write's shuffle
    files as soon as it finishes, since they are never reused.
    """
    return materialize_to_path(rows, _generate_temp_table_path(rows.sparkSession))


def written_alone(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize ``build()`` like ``written``, then delete its intermediate tables."""
    path = _generate_temp_table_path(spark)
    with scratch_space(spark):
        return materialize_to_path(build(), path)


def materialize_to_path(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` like ``written``, but to a new ``path`` that survives scratch cleanup."""
    spark = rows.sparkSession
    with overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
