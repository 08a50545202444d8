"""The mart's storage layer: versioned table, logs and catalog registration."""

import hashlib
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clubmart.functions.text import literal
from clubmart.plans.errors import KeyViolationError, LoadFailedError
from clubmart.plans.runlog import RunLog, format_error
from clubmart.session import resolve_work_dir
from clubmart.sources.schemas import MEASURE_COLUMNS, build_mart_schema
from clubmart.sources.tables import MonthPartitionedTable, TableVersion
from clubmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

VIEW_COLUMNS = ("club_number", "first_day", "last_day", *MEASURE_COLUMNS)


class MartStore:
    """Storage for the mart and its logs under one root directory.

    If ``table_name`` is set, the mart is registered in the catalog under that name, and the
    reporting view under ``<table_name>_report``. The name is persisted with the mart, so every
    later publish updates both, even from jobs that only have the directory path.
    """

    def __init__(self, spark: SparkSession, root: str, table_name: str | None = None):
        self._spark = spark
        self.root = root
        self.table_name = table_name
        self.view_name = table_name and f"{table_name}_report"
        self.mart = MonthPartitionedTable(
            spark,
            f"{root}/stored_mart",
            build_mart_schema(),
            "first_day",
            sort_by=["location_key"],
        )
        self.log = RunLog(spark, root)

    def stage(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        base: TableVersion,
        replacing: str | None = None,
    ) -> TableVersion:
        """Stage an unpublished version on top of ``base`` and validate the written keys.

        ``df`` overwrites all month partitions, or only those matching the ``replacing`` predicate.
        """
        staged = self.mart.stage(df, base, replacing)
        new_partitions = TableVersion(
            folders=[name for name in staged.folders if name not in base.folders]
        )
        clubs = warehouse.table("clubs").selectExpr("location_key", "true AS is_known")
        duplicate_count, orphan_count = (
            self.mart.read(new_partitions)
            .join(clubs, "location_key", "left")
            .selectExpr(
                "count(*) - count(DISTINCT mart_key)",
                "count(location_key) - count(is_known)",
            )
            .first()
        )
        if duplicate_count or orphan_count:
            raise KeyViolationError(
                f"{duplicate_count} rows repeat a mart_key and {orphan_count} rows name an unknown club"
            )
        return staged

    def publish(self, version: TableVersion) -> None:
        """Publish a staged version to all readers, including those using the catalog.

        The catalog is updated first, so the previous version stays current if that update fails.
        """
        table_names = sorted(
            {*version.bookmarks.get("table_names", ()), self.table_name} - {None}
        )
        version = replace(
            version, bookmarks=version.bookmarks | {"table_names": table_names}
        )
        updated_tables = []
        try:
            for name in table_names:
                self._expose(name, version)
                updated_tables.append(name)
            self.mart.publish(version)
        except Exception:
            for name in updated_tables:
                self._expose(name, self.mart.version())
            raise

    def restart_from(self, df: DataFrame) -> None:
        """Overwrite the entire mart with ``df`` and reset the incremental refresh watermark."""
        self.publish(self.mart.stage(df, loaded_through=None))

    def deploy(self) -> None:
        """Drop and recreate the catalog table and its view, leaving the mart empty."""
        if not self.table_name:
            raise ValueError("Deploying needs a table name.")
        self._spark.sql(f"DROP VIEW IF EXISTS {self.view_name}")
        self._spark.sql(f"DROP TABLE IF EXISTS {self.table_name}")
        self.restart_from(self.mart.read(TableVersion()))

    @contextmanager
    def logged_run(self, job: str, run_key: int | None = None) -> Iterator[int]:
        """Open a run in the log, yield its key, and close it on success or failure.

        ``run_key`` defaults to the next available key.

        Raises:
            LoadFailedError: The block failed. The cause is chained and written to the error log.
        """
        run_key = self.log.open_run(run_key)
        try:
            yield run_key
        except Exception as error:
            self.log.add_error(run_key, job, error)
            self.log.close_run(run_key, self.mart.read().count(), error)
            raise LoadFailedError(
                f"Run {run_key} failed. {format_error(error)}"
            ) from error
        self.log.close_run(run_key, self.mart.read().count())

    def _expose(self, name: str, version: TableVersion) -> None:
        """Point a catalog table at a version. The cutover is a single statement and runs last."""
        location = literal(self.mart.pattern(version))
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({build_mart_schema('int DEFAULT 0')})"
            f" USING parquet LOCATION {location}"
        )
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name}_report"
            f" AS SELECT {', '.join(VIEW_COLUMNS)} FROM {name}"
        )
        self._spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")


def get_or_create_store(warehouse: Warehouse, work_dir: str | None) -> MartStore:
    """Return the store in ``work_dir``, seeding a new one from the warehouse's mart and run log."""
    store = MartStore(warehouse.spark, resolve_work_dir(warehouse.spark, work_dir))
    store.mart.start_from(warehouse.locations("stored_mart"))
    store.log.runs.start_from(warehouse.locations("load_runs"))
    return store


def create_store_from_warehouse(
    warehouse: Warehouse, work_dir: str | None, table_name: str | None
) -> MartStore:
    """Create a store with a copy of the warehouse's mart.

    ``table_name`` defaults to a name derived from the directory path.
    """
    root = resolve_work_dir(warehouse.spark, work_dir)
    table_name = (
        table_name or f"club_month_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    )
    store = MartStore(warehouse.spark, root, table_name)
    store.restart_from(warehouse.table("stored_mart"))
    return store


def get_current_run_key(warehouse: Warehouse) -> int:
    """Return the key of the warehouse's latest logged run, which the scheduler opened for today.

    Warns if that run started after ``Rules.run_date``, as happens when a caller forgets to set it.
    """
    latest_run_exprs = (
        "coalesce(max(log_key), 1)",
        "date(max_by(start_time, log_key))",
    )
    run_key, start_date = (
        warehouse.table("load_runs").selectExpr(*latest_run_exprs).first()
    )
    if start_date and start_date > (run_date := warehouse.rules.run_date):
        logger.warning(
            "Run %s began on %s, but Rules.run_date is %s",
            run_key,
            start_date,
            run_date,
        )
    return run_key
