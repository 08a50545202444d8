"""Streaming ingestion of the activity feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.schemas import SCHEMAS
from clubmart.sources.tables import VersionedTable
from clubmart.sources.warehouse import Dirs, Warehouse
from clubmart.streaming.feeds import run_available_now, replay_history

FACT_SCHEMA = """
    event_key bigint, customer_key bigint, current_status_key int, first_loaded_at timestamp"""

_NON_NULL_KEYS_FILTER = "event_key IS NOT NULL AND customer_key IS NOT NULL"


class IngestedActivities(NamedTuple):
    """The deduplicated facts, and the raw rows quarantined for having a null key."""

    facts: VersionedTable
    quarantine: VersionedTable


def land_activities(warehouse: Warehouse, path: str) -> IngestedActivities:
    """Ingest an ``activities`` stream whose batches arrive in ``loaded_at`` order.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, so an aggregation keeps
    the earliest instead. A fact is new exactly when all its records so far came in the same batch.
    """
    spark = warehouse.spark
    activities_df = warehouse.table("activities")
    facts = VersionedTable(spark, f"{path}/activities", FACT_SCHEMA)
    quarantine = VersionedTable(spark, f"{path}/quarantine", SCHEMAS["activities"])
    new_facts_df = (
        activities_df.filter(_NON_NULL_KEYS_FILTER)
        .selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy("event_key", "customer_key", "current_status_key")
        .agg(
            expr("min(loaded_at) AS first_loaded_at"),
            expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .filter("is_new")
    )
    null_key_df = activities_df.filter(f"NOT ({_NON_NULL_KEYS_FILTER})")
    run_available_now(
        spark,
        null_key_df.writeStream.foreachBatch(quarantine.append),
        f"{path}/keyless_checkpoint",
    )
    writer = new_facts_df.writeStream.outputMode("update").foreachBatch(facts.append)
    run_available_now(spark, writer, f"{path}/checkpoint")
    return IngestedActivities(facts, quarantine)


def stream_activity_landing(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream activities into a deduplicated table, quarantining rows with null keys.

    Returns one row per event, member and status, with the time it was first loaded.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    return replay_history(
        warehouse, land_activities, ["activities"], work_dir
    ).facts.read()
