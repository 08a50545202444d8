"""Landing tables with a quarantine partition, and batching of feeds by load time."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clubmart.functions.text import literal
from clubmart.sources.tables import VersionedTable


def split_by_arrival(df: DataFrame, boundaries: Sequence[date]) -> Iterator[DataFrame]:
    """Yield batches in ``loaded_at`` order, starting a new batch at each date in ``boundaries``."""
    for boundary in sorted(boundaries):
        yield df.filter(f"loaded_at < {literal(boundary)}")
        df = df.filter(f"loaded_at >= {literal(boundary)}")
    yield df


class Landing:
    """Landing table for one feed, partitioned into ``zone=landed`` and ``zone=quarantine``.

    Valid and invalid rows are written in a single pass and committed atomically, so the two
    partitions are always consistent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, is_sound: str):
        self._table = VersionedTable(
            spark, path, f"{schema}, zone string", partition_by="zone"
        )
        self._zone = f"if({is_sound}, 'landed', 'quarantine') AS zone"

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._table.replace(df.selectExpr("*", self._zone))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._table.append(df.selectExpr("*", self._zone))

    def all_rows(self) -> DataFrame:
        """Return both valid and quarantined rows."""
        return self._table.read().drop("zone")

    def landed(self) -> DataFrame:
        """Return the valid rows."""
        return self._table.read().filter("zone = 'landed'").drop("zone")

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows."""
        return self._table.read().filter("zone = 'quarantine'").drop("zone")
