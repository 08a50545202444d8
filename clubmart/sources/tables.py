"""Versioned Parquet tables with atomic commits.

Spark cannot safely overwrite a Parquet directory while it is being read, and a failed job leaves a
partially written table. Each write therefore goes to a new directory and becomes visible only when
a small version file references it. This module never deletes data; see
``VersionedTable.superseded``.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit
from pyspark.sql.types import StructType

from clubmart.functions.text import is_in
from clubmart.sources.files import Folder

# Compact the appended directories into one once this many have accumulated.
MAX_APPENDS = 100

# Directories use partition-style names so that Spark can read several as one table.
_WRITTEN = "folder=written-"
_MERGED = "folder=merged-"

_MONTH_PARTITION_PREFIX = "month="

_VERSION_FILE_TEMPLATE = "_versions/{}.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified the table after this job read it."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data directories and the bookmarks committed with them."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    bookmarks: dict[str, int | str | list[str] | None] = field(default_factory=dict)


class VersionedTable:
    """A table with a declared schema that supports atomic overwrites and appends.

    ``partition_by`` enables partition pruning, and ``sort_by`` enables data skipping within files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._partition_by = partition_by
        self._sort_by = sort_by
        self.schema = StructType.fromDDL(schema)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default. Version 0 is the empty table."""
        if number is None:
            number = self._root.last_number(_VERSION_FILE_TEMPLATE)
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(self._root.read_text(_VERSION_FILE_TEMPLATE.format(number)))
        )

    def locations(self, version: TableVersion | None = None) -> list[str]:
        """Return the paths of a version's data directories."""
        return [self._root.locate(name) for name in (version or self.version()).folders]

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the given or latest version. Later writes do not affect the result."""
        paths = self.locations(version)
        if not paths:
            return self._spark.createDataFrame([], self.schema).filter("false")
        reader = self._spark.read.schema(self.schema)
        if not self._partition_by:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self._root.locate())
            .parquet(*paths)
            .to(self.schema)
        )

    def last_written(self) -> DataFrame:
        """Return the rows from the most recent write."""
        return self.read(TableVersion(folders=self.version().folders[-1:]))

    def stage(
        self, df: DataFrame, base: TableVersion | None = None, **bookmarks: object
    ) -> TableVersion:
        """Write ``df`` as the next version after ``base`` without publishing it."""
        base = base or self.version()
        return TableVersion(
            base.number + 1, [self._write(df)], base.bookmarks | bookmarks
        )

    def publish(self, version: TableVersion) -> None:
        """Commit a staged version, making it visible to readers."""
        version_json = json.dumps(asdict(version))
        try:
            self._root.create_text(
                _VERSION_FILE_TEMPLATE.format(version.number), version_json
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._root.locate()} was changed meanwhile"
            ) from error

    def replace(self, df: DataFrame, **bookmarks: object) -> None:
        """Overwrite the table with ``df``."""
        self.publish(self.stage(df, **bookmarks))

    def append(
        self, df: DataFrame, batch_id: int | None = None, **bookmarks: object
    ) -> None:
        """Append ``df``, skipping the write if its streaming ``batch_id`` is already committed."""
        base = self.version()
        if batch_id is not None:
            if batch_id <= base.bookmarks.get("batch", -1):
                # A stream commits its state only if the batch is computed.
                df.write.format("noop").mode("append").save()
                return
            bookmarks["batch"] = batch_id
        appended_dirs = [name for name in base.folders if name.startswith(_WRITTEN)]
        retained_dirs = (
            base.folders
            if len(appended_dirs) < MAX_APPENDS
            else self._merge(base, appended_dirs)
        )
        data_dirs = [*retained_dirs, self._write(df)]
        self.publish(
            TableVersion(base.number + 1, data_dirs, base.bookmarks | bookmarks)
        )

    def start_from(self, paths: list[str]) -> None:
        """Initialize a new table from existing Parquet files without copying or modifying them."""
        if self.version().number == 0:
            self.publish(TableVersion(1, paths))

    def superseded(self, keep_versions: int = 2) -> list[str]:
        """Return the managed directories used only by older versions, for retention cleanup."""
        history = [
            self.version(number) for number in range(self.version().number, 0, -1)
        ]
        active_dirs = {
            name
            for version in history[: max(keep_versions, 1)]
            for name in version.folders
        }
        unused_dirs = {
            name for version in history for name in version.folders
        } - active_dirs
        return [
            self._root.locate(name)
            for name in sorted(unused_dirs)
            if _is_managed_dir(name)
        ]

    def _merge(self, version: TableVersion, appended_dirs: list[str]) -> list[str]:
        """Compact only ``appended_dirs``, so that no row is rewritten more than once."""
        compacted_dir = self._write(
            self.read(TableVersion(folders=appended_dirs)), _MERGED
        )
        return [
            *(name for name in version.folders if name not in appended_dirs),
            compacted_dir,
        ]

    def _write(self, df: DataFrame, prefix: str = _WRITTEN) -> str:
        name = prefix + uuid.uuid4().hex
        if self._sort_by:
            df = df.sortWithinPartitions(*self._sort_by)
        df.to(self.schema).write.parquet(
            self._root.locate(name), partitionBy=self._partition_by
        )
        return name


class MonthPartitionedTable(VersionedTable):
    """A versioned table with one directory per month, so months can be overwritten independently.

    Rows with a null ``month`` column form their own partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        month: str,
        sort_by: Sequence[str],
    ):
        super().__init__(spark, path, schema, sort_by=sort_by)
        self._month = month

    def stage(
        self,
        df: DataFrame,
        base: TableVersion | None = None,
        replacing: str | None = None,
        **bookmarks: object,
    ) -> TableVersion:
        """Stage ``df`` to overwrite all months, or only those matching the ``replacing`` predicate.

        Imported files that span several months are split by month on the first partial overwrite.
        """
        base, retained_dirs = base or self.version(), []
        if replacing:
            retain_condition = f"({replacing}) IS NOT TRUE"
            unpartitioned_dirs = [
                name for name in base.folders if not _is_month_partition(name)
            ]
            df = df.unionByName(
                self.read(TableVersion(folders=unpartitioned_dirs)).filter(
                    retain_condition
                )
            )
            retained_dirs = self._folders_where(base, retain_condition)

        name = _WRITTEN + uuid.uuid4().hex
        output_df = df.to(self.schema).withColumn("month", col(self._month))
        output_df = output_df.hint("rebalance", "month").sortWithinPartitions(
            "month", *self._sort_by
        )
        output_df.write.parquet(self._root.locate(name), partitionBy="month")
        new_dirs = [
            f"{name}/{child}"
            for child in self._root.children(name)
            if child.startswith(_MONTH_PARTITION_PREFIX)
        ]
        return TableVersion(
            base.number + 1,
            retained_dirs + new_dirs or [name],
            base.bookmarks | bookmarks,
        )

    def is_split(self) -> bool:
        """Return whether every directory in the latest version is a month partition."""
        return all(map(_is_month_partition, self.version().folders))

    def pattern(self, version: TableVersion) -> str:
        """Return one glob matching all of a version's directories, as a catalog table requires."""
        if len(version.folders) == 1:
            return self._root.locate(version.folders[0])
        months_by_prefix = defaultdict(list)
        for name in version.folders:
            prefix, _, month = name.rpartition("=")
            months_by_prefix[prefix].append(month)
        globs = (
            prefix + "={" + ",".join(months) + "}"
            for prefix, months in months_by_prefix.items()
        )
        return self._root.locate("{" + ",".join(globs) + "}")

    def _folders_where(self, version: TableVersion, condition: str) -> list[str]:
        dir_names = lit(list(filter(_is_month_partition, version.folders))).cast(
            "array<string>"
        )
        month = expr("try_cast(substring_index(name, '=', -1) AS DATE)")
        partitions_df = self._spark.range(0, 1, numPartitions=1).select(
            explode(dir_names).alias("name")
        )
        matched_df = partitions_df.withColumn(self._month, month).filter(condition)
        return [row.name for row in matched_df.collect()]


class KeyedTable(VersionedTable):
    """A merge-on-read table with one current row per key.

    An upsert appends only the changed rows, so its cost scales with the change rather than the
    table. ``read`` returns the change log, and ``current`` returns the latest row for each key.

    ``layout`` lists non-null key columns with bounded cardinality, such as months or buckets.
    Files are sorted by these columns, so lookups can skip data that has no matching values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        layout: Sequence[str] = (),
    ):
        log_schema = f"{schema}, revision bigint, is_deleted boolean"
        super().__init__(spark, path, log_schema, sort_by=layout)
        self._key = list(key)

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, delete_where: str = "false"
    ) -> None:
        """Upsert ``df`` (one row per key), marking rows that match ``delete_where`` as deleted."""
        revision = self.version().number + 1
        metadata_exprs = (
            f"{revision}L AS revision",
            f"({delete_where}) IS TRUE AS is_deleted",
        )
        self.append(df.selectExpr("*", *metadata_exprs), batch_id)

    def current(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``matching``."""
        changes_df = self.read() if matching is None else self.changes(matching)
        return self._latest(changes_df).drop("revision", "is_deleted")

    def changes(self, matching: DataFrame) -> DataFrame:
        """Return the change log entries for the keys in ``matching``.

        ``matching`` is evaluated several times, so it should be cached or materialized. That also
        tells Spark when the keys are small enough to broadcast, which avoids shuffling the table.
        """
        changes_df = self.read()
        for name in set(self._sort_by) & set(matching.columns):
            values = matching.selectExpr(f"collect_set({name})").first()[0]
            changes_df = changes_df.filter(is_in(name, values))
        return changes_df.join(matching, matching.columns, "left_semi")

    def _merge(self, version: TableVersion, appended_dirs: list[str]) -> list[str]:
        """Compact the entire change log, dropping superseded and deleted rows."""
        return [self._write(self._latest(self.read(version)), _MERGED)]

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self._key]
        return (
            changes_df.groupBy(*self._key)
            .agg(
                *(expr(f"max_by({name}, revision) AS {name}") for name in value_columns)
            )
            .filter("NOT is_deleted")
            .selectExpr(*self.schema.names)
        )


def is_published(folder: Folder, name: str) -> bool:
    """Return whether ``name`` in ``folder`` is a table with at least one published version."""
    return folder.exists(f"{name}/{_VERSION_FILE_TEMPLATE.format(1)}")


def _is_managed_dir(name: str) -> bool:
    return name.startswith((_WRITTEN, _MERGED))


def _is_month_partition(name: str) -> bool:
    return _is_managed_dir(name) and _MONTH_PARTITION_PREFIX in name
