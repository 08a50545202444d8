"""The monthly reporting cycle, with a snapshot of the reporting view after each stage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clubmart.plans.load import monthly_mart_load
from clubmart.plans.refresh import mart_incremental_refresh
from clubmart.plans.restatement import mart_restatement
from clubmart.plans.store import create_store_from_warehouse
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import written
from clubmart.sources.warehouse import Dirs, Warehouse


def mart_reporting_cycle(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Publish, refresh, load and restate a mart, snapshotting its reporting view after each stage.

    Returns one row per ``stage`` and view row. The view is created only in the first stage; later
    jobs receive just the mart's directory, not the view. A rejected load leaves the mart unchanged.
    """
    store = create_store_from_warehouse(
        Warehouse(spark, data_dir, rules), work_dir, table_name
    )

    def snapshot_view(stage: int) -> DataFrame:
        return written(spark.sql(f"SELECT {stage} AS stage, * FROM {store.view_name}"))

    snapshots = [snapshot_view(1)]
    for job in (mart_incremental_refresh, monthly_mart_load, mart_restatement):
        job(spark, data_dir, rules, store.root)
        snapshots.append(snapshot_view(len(snapshots) + 1))
    return reduce(DataFrame.union, snapshots)
