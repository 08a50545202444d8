"""Access to a job's source tables and business rules."""

import copy
import dataclasses
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from clubmart.functions.text import literal
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import configure_session
from clubmart.sources.files import Folder
from clubmart.sources.schemas import SCHEMAS
from clubmart.sources.tables import VersionedTable, is_published

# A directory of tables, or a list of directories to search in order.
Dirs = str | list[str]

# Tables that record each row's ingestion time in loaded_at.
FEED_TABLES = (
    "club_events",
    "activities",
    "agreements",
    "relationships",
    "invoice_details",
)

# Lookup tables that do not grow with business volume. Only these get a broadcast hint, and only
# while they stay within the size limit; otherwise Spark picks the join strategy from statistics.
LOOKUP_TABLES = ("calendar_days", "agreement_types", "agreement_statuses")
MAX_LOOKUP_BYTES = 8 << 20


class Warehouse:
    """Reads tables with their declared schemas from one or more directories, searched in order.

    A table is either a ``<name>.parquet`` file or directory, or the published table ``<name>``.
    Listing a mart's directory before the sources makes every report read the latest mart load.

    Each table's files are listed once, so all steps of a job see the same input. Creating a
    warehouse applies the settings from ``session.configure_session``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
    ):
        self.spark = configure_session(spark)
        self.rules = rules
        paths = data_dir if isinstance(data_dir, list | tuple) else [data_dir]
        self._folders = [Folder(spark, str(path)) for path in paths]
        self._opened: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}

    def locations(self, name: str) -> list[str]:
        """Return a table's data paths."""
        for folder in self._folders:
            if is_published(folder, name):
                return VersionedTable(
                    self.spark, folder.locate(name), SCHEMAS[name]
                ).locations()
            if folder.exists(f"{name}.parquet"):
                return [folder.locate(f"{name}.parquet")]
        searched_paths = ", ".join(folder.locate() for folder in self._folders)
        raise FileNotFoundError(f"No table {name} in {searched_paths}")

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(Folder(self.spark, path).size() for path in self.locations(name))

    def table(self, name: str) -> DataFrame:
        """Return a table as a DataFrame."""
        if name in self._replaced:
            return self._replaced[name]
        if name not in self._opened:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(*self.locations(name))
            should_broadcast = (
                name in LOOKUP_TABLES and self.size(name) <= MAX_LOOKUP_BYTES
            )
            self._opened[name] = broadcast(df) if should_broadcast else df
        return self._opened[name]

    def with_tables(self, **tables: DataFrame) -> "Warehouse":
        """Return a copy with the given tables overridden, e.g. by streams or catalog tables."""
        clone = copy.copy(self)
        clone._replaced = self._replaced | tables
        return clone

    def with_rules(self, **overrides: object) -> "Warehouse":
        """Return a copy with the given rules overridden."""
        clone = copy.copy(self)
        clone.rules = dataclasses.replace(self.rules, **overrides)
        return clone

    def as_known_on(self, day: date) -> "Warehouse":
        """Return a point-in-time view as of ``day``, excluding rows that were loaded later."""
        cutoff_condition = f"loaded_at < {literal(day + timedelta(days=1))}"
        snapshots = {
            name: self.table(name).filter(cutoff_condition) for name in FEED_TABLES
        }
        return self.with_tables(**snapshots).with_rules(run_date=day)
