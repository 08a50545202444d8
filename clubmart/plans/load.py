"""The monthly load, including recovery from interrupted and missed runs."""

import logging
import warnings
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.plans.errors import LoadFailedError, LoadRejectedWarning, MartError
from clubmart.plans.rows import (
    build_blank_settled_month,
    fresh_measures,
    get_stored_months,
    refreshed,
)
from clubmart.plans.runlog import format_error
from clubmart.plans.store import MartStore, get_or_create_store, get_current_run_key
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import resolve_work_dir
from clubmart.sources.tables import TableVersion
from clubmart.sources.warehouse import Dirs, Warehouse

logger = logging.getLogger(__name__)

JOB_NAME = "monthly_mart_load"

# Default runs replayed by a catch-up load, as a mapping of run key to run date.
MISSED_RUNS = {1: date(2023, 12, 10), 2: date(2024, 2, 9), 3: date(2024, 2, 15)}

_CONTROL_TOTALS = (
    "scheduled",
    "scheduled_ppv",
    "total_agreements",
    "total_agreements_ppv",
)


def stage_load(warehouse: Warehouse, store: MartStore, run_key: int) -> TableVersion:
    """Stage a new mart version without publishing it.

    The latest settled month is reset to blank rows, then measures are refreshed for every month.
    """
    base_version = store.mart.version()
    existing_df = store.mart.read(base_version)
    blank_df, is_settled_month = build_blank_settled_month(
        warehouse, existing_df, run_key
    )
    mart_df = existing_df.filter(f"({is_settled_month}) IS NOT TRUE").unionByName(
        blank_df
    )
    with fresh_measures(
        warehouse, check_dates=True, months=get_stored_months(warehouse, mart_df)
    ) as measures_df:
        return store.stage(warehouse, refreshed(mart_df, measures_df), base_version)


def run_load(
    warehouse: Warehouse, store: MartStore, run_key: int, run_date: date
) -> None:
    """Load the mart atomically as of ``run_date`` and log the outcome under ``run_key``.

    A load interrupted at any point is safe to rerun.

    Raises:
        LoadFailedError: Nothing was published. The cause is chained and written to the error log.
    """
    with store.logged_run(JOB_NAME, run_key):
        store.publish(
            stage_load(warehouse.with_rules(run_date=run_date), store, run_key)
        )


def try_load(
    warehouse: Warehouse, store: MartStore, run_key: int, run_date: date
) -> bool:
    """Call ``run_load``, but warn and return ``False`` if the data fails validation."""
    try:
        run_load(warehouse, store, run_key, run_date)
    except LoadFailedError as error:
        if not isinstance(error.__cause__, MartError):
            raise
        warnings.warn(str(error), LoadRejectedWarning, stacklevel=2)
        return False
    return True


def catch_up(
    warehouse: Warehouse, store: MartStore, runs: Mapping[int, date]
) -> list[int]:
    """Replay ``runs`` (run key to run date) in date order, each using the data as of its run date.

    After an interruption, this resumes after the last completed run so that older data never
    overwrites newer data. Returns the keys of the runs whose data was rejected.
    """
    pending_keys = []
    for run_key in sorted(runs, key=lambda key: (runs[key], key), reverse=True):
        if store.log.is_completed(run_key):
            break
        pending_keys.insert(0, run_key)
    return [
        run_key
        for run_key in pending_keys
        if not try_load(
            warehouse.as_known_on(runs[run_key]), store, run_key, runs[run_key]
        )
    ]


def _build_loaded_store(warehouse: Warehouse, work_dir: str | None) -> MartStore:
    store = get_or_create_store(warehouse, work_dir)
    try_load(warehouse, store, get_current_run_key(warehouse), warehouse.rules.run_date)
    return store


def monthly_mart_load(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the current load against the stored mart and return the published mart.

    The current run is the latest one in the warehouse's log. Rejected data is logged, triggers a
    warning and leaves the stored mart unchanged; use ``run_load`` to raise an error instead.
    """
    return _build_loaded_store(Warehouse(spark, data_dir, rules), work_dir).mart.read()


def load_run_audit(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the current load and return the run log, including this run's outcome."""
    return _build_loaded_store(
        Warehouse(spark, data_dir, rules), work_dir
    ).log.runs.read()


def mart_catch_up_loads(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
    runs: Mapping[int, date] = MISSED_RUNS,
) -> DataFrame:
    """Replay missed loads in order, so that late-arriving rows update already published months.

    Starts from an empty mart unless one exists in ``work_dir``. ``created_by`` and
    ``created_date`` identify the run that inserted each row.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    store = MartStore(spark, resolve_work_dir(spark, work_dir))
    catch_up(warehouse, store, runs)
    return store.mart.read().drop("mart_key")


def mart_load_restart(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Return monthly control totals after an interrupted, a restarted and a repeated load.

    To exercise recovery, the first attempt stops between staging and publishing. Each attempt
    reopens the store, as a new process would, with no cleanup in between.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    root = get_or_create_store(warehouse, work_dir).root
    run_key = get_current_run_key(warehouse)
    snapshots = []
    for attempt in (1, 2, 3):
        store = MartStore(spark, root)
        if attempt == 1:
            _stage_and_stop(warehouse, store, run_key)
        else:
            try_load(warehouse, store, run_key, rules.run_date)
        snapshots.append(store.mart.read().selectExpr(f"{attempt} AS attempt", "*"))
    total_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in _CONTROL_TOTALS
    )
    return (
        reduce(DataFrame.unionByName, snapshots)
        .groupBy("attempt", "first_day")
        .agg(expr("count(*) AS mart_rows"), *total_exprs)
    )


def _stage_and_stop(warehouse: Warehouse, store: MartStore, run_key: int) -> None:
    try:
        stage_load(warehouse, store, run_key)
    except MartError as error:
        logger.warning(
            "The attempt ended before its planned stop. %s", format_error(error)
        )
