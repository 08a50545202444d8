"""Helpers for reading file feeds, running incremental queries and replaying history as a feed.

Each streaming job takes a warehouse in which some tables are streams, plus its own working
directory. It processes all available data and then stops. The next run resumes from the checkpoint
after either a clean stop or a crash, so table freshness depends only on the schedule.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clubmart.session import overridden, resolve_work_dir
from clubmart.sources.files import Folder
from clubmart.sources.schemas import SCHEMAS
from clubmart.sources.warehouse import Warehouse

Result = TypeVar("Result")

# Late rows are never dropped, so state is never evicted. Use RocksDB so it need not fit in memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted disk, the default checkpoint file manager spawns several processes per file.
MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

DEFAULT_DELIVERIES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

FEED_OPTIONS = {
    # By default, the file source skips files that are over a week older than the newest one.
    "maxFileAge": "36500d",
    # Split a backlog into several micro-batches so that a failure reprocesses only one.
    "maxBytesPerTrigger": 32 << 30,
}


def read_feed(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Stream the Parquet files under ``path``, regardless of age, using the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(recursiveFileLookup=True, **FEED_OPTIONS).parquet(path)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Run a streaming query until it has processed all available data.

    The first run permanently fixes the number of state partitions: the session's shuffle partition
    count, or one per core if that is unset. Size it for the expected data volume.
    """
    num_partitions = spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism)
    )
    settings = STATE_SETTINGS | {_SHUFFLE_PARTITIONS_KEY: num_partitions}
    if Folder(spark, checkpoint_path).locate().startswith("file:"):
        settings |= MOUNTED_DISK_SETTINGS
    with overridden(spark, settings):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_path
        )
    query.awaitTermination()


def stage_stream(stream_df: DataFrame, path: str) -> DataFrame:
    """Write a stateless stream to Parquet exactly once, then read it back as a stream.

    Spark splits skewed join keys only in stateless queries. Stream-static joins therefore run
    here as a separate query, upstream of the stateful one.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.format("parquet").option("path", f"{path}/rows")
    run_available_now(spark, writer, f"{path}/checkpoint")
    return (
        spark.readStream.schema(stream_df.schema)
        .options(**FEED_OPTIONS)
        .parquet(f"{path}/rows")
    )


def replay_history(
    warehouse: Warehouse,
    job: Callable[[Warehouse, str], Result],
    tables: Sequence[str],
    work_dir: str | None = None,
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> Result:
    """Backfill a streaming job's tables from the warehouse's history and return its last result.

    ``tables`` are delivered to ``<work_dir>/feeds/<table>`` in ingestion order, and the job is
    restarted after each delivery. Live files can then be added to the same directories.
    """
    spark = warehouse.spark
    root = Folder(spark, resolve_work_dir(spark, work_dir))
    for table in tables:
        root.make(f"feeds/{table}")
        if not root.exists(f"history/{table}"):
            _split_history(
                warehouse.table(table), root, f"history/{table}", num_deliveries
            )
    streams = {
        table: read_feed(spark, table, root.locate(f"feeds/{table}"))
        for table in tables
    }
    for delivery_index in range(num_deliveries):
        for table in tables:
            pending_dir = f"history/{table}/delivery={delivery_index}"
            if root.exists(pending_dir):
                root.move(pending_dir, f"feeds/{table}/history-{delivery_index}")
        result = job(warehouse.with_tables(**streams), root.locate())
    return result


def _split_history(
    df: DataFrame, root: Folder, output_dir: str, num_deliveries: int
) -> None:
    """Write ``df`` as numbered partitions of roughly equal size, split by ``loaded_at`` range."""
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    load_times_df = df.selectExpr("unix_seconds(loaded_at) AS second")
    cutoffs = load_times_df.approxQuantile("second", probabilities, 0.01)
    delivery_sql = " + ".join(
        ["0", *(f"int(unix_seconds(loaded_at) > {cutoff:.0f})" for cutoff in cutoffs)]
    )
    staging_dir = f"{output_dir}-{uuid.uuid4().hex}"
    deliveries_df = df.selectExpr("*", f"{delivery_sql} AS delivery")
    deliveries_df.write.parquet(root.locate(staging_dir), partitionBy="delivery")
    root.move(staging_dir, output_dir)
