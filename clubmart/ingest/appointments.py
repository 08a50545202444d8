"""Maintain the current state of appointments by upserting incoming event versions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.ingest.landing import split_by_arrival
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import cached, resolve_work_dir, written
from clubmart.sources.tables import KeyedTable, VersionedTable
from clubmart.sources.warehouse import Dirs, Warehouse

_VERSION_SCHEMA = """
    event_id bigint, event_key bigint, event_type_key int, start_time_key bigint,
    location_key bigint, deleted_at timestamp"""

_LATEST_VERSION = """
    max(struct(loaded_at, event_key, event_type_key, start_time_key, location_key, deleted_at))"""


class AppointmentStore:
    """Store the latest version of each appointment and an append-only ledger of all versions.

    Current rows are recomputed from the ledger rather than from their previous state. Batches can
    therefore overlap, be replayed or arrive out of order, and interrupted merges are safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = VersionedTable(
            spark, f"{path}/versions", f"{_VERSION_SCHEMA}, loaded_at timestamp"
        )
        self._current = KeyedTable(
            spark,
            f"{path}/current",
            f"{_VERSION_SCHEMA}, versions bigint, first_loaded_at timestamp",
            key=["event_id"],
        )

    def merge(self, events_df: DataFrame) -> None:
        """Upsert appointments from ``events_df``, which must be unique on ``event_key``.

        The batch's IDs are materialized first so Spark knows their size. For a small batch, it can
        then use a broadcast join to find existing versions without shuffling the ledger.
        """
        events_df = events_df.filter("event_id IS NOT NULL").to(self._ledger.schema)
        batch_ids_df = written(events_df.select("event_id").distinct())
        with cached(
            self._ledger.read().join(batch_ids_df, "event_id", "left_semi")
        ) as existing_df:
            self._ledger.append(events_df.join(existing_df, "event_key", "left_anti"))
            self._current.upsert(
                existing_df.unionByName(self._ledger.last_written())
                .groupBy("event_id")
                .agg(
                    expr(f"{_LATEST_VERSION} AS latest"),
                    expr("count(*) AS versions"),
                    expr("min(loaded_at) AS first_loaded_at"),
                )
                .selectExpr("event_id", "latest.*", "versions", "first_loaded_at")
            )

    def current(self) -> DataFrame:
        """Return the latest version of every appointment, including soft-deleted ones."""
        return self._current.current()


def event_version_upsert(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
    batch_boundaries: Sequence[date] = (date(2023, 7, 1),),
) -> DataFrame:
    """Upsert event versions in batches so that a rescheduled appointment appears only once.

    Keeps the latest version by ``loaded_at``, breaking ties by the highest ``event_key``.
    ``batch_boundaries`` lists the load dates on which new batches start.
    """
    events_df = Warehouse(spark, data_dir, rules).table("club_events")
    store = AppointmentStore(spark, f"{resolve_work_dir(spark, work_dir)}/appointments")
    for batch_df in split_by_arrival(events_df, batch_boundaries):
        store.merge(batch_df)
    return store.current()
