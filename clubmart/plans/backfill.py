"""Backfill jobs for months that the monthly load never inserts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.text import literal
from clubmart.measures.periods import settled_months, spine
from clubmart.operators.joins import join_lookup
from clubmart.plans.rows import CLUB_MONTH, build_blank_rows, fresh_measures, refreshed
from clubmart.plans.store import MartStore, get_or_create_store
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import resolve_work_dir
from clubmart.sources.warehouse import Dirs, Warehouse


def backfill(
    warehouse: Warehouse,
    store: MartStore,
    run_date: date,
    first_month: date | None = None,
    last_month: date | None = None,
    run_key: int | None = None,
) -> None:
    """Rebuild the settled months in a range from source data and publish them atomically.

    Files for months outside the range are not rewritten. Without a range, the whole mart is
    rebuilt. The run is logged under ``run_key``, which defaults to the next available key.
    """
    warehouse = warehouse.with_rules(run_date=run_date)
    start = (first_month or date.min).replace(day=1)
    end = last_month or date.max
    in_range = f"first_day BETWEEN {literal(start)} AND {literal(end)}"
    with store.logged_run("mart_backfill", run_key) as key, fresh_measures(
        warehouse
    ) as measures_df:
        base_version = store.mart.version()
        spine_df = spine(warehouse, first_month, last_month)
        backfill_df = refreshed(
            build_blank_rows(spine_df, key, run_date, store.mart.read(base_version)),
            measures_df,
        )
        replace_where = in_range if first_month or last_month else None
        store.publish(store.stage(warehouse, backfill_df, base_version, replace_where))


def fill_gaps(
    warehouse: Warehouse, store: MartStore, run_key: int | None = None
) -> None:
    """Insert each club's missing settled months after its first stored month, and log the run.

    This covers gaps between stored months and later months in which the club is reported. No
    months are added before the first stored one, as there is no evidence the club existed then.
    """
    with store.logged_run("mart_gap_fill", run_key) as key, fresh_measures(
        warehouse
    ) as measures_df:
        base_version = store.mart.version()
        existing_df = store.mart.read(base_version)
        blank_df = build_blank_rows(
            _find_gaps(warehouse, existing_df),
            key,
            warehouse.rules.run_date,
            existing_df,
        )
        store.publish(
            store.stage(
                warehouse,
                existing_df.unionByName(refreshed(blank_df, measures_df)),
                base_version,
            )
        )


def _find_gaps(warehouse: Warehouse, existing_df: DataFrame) -> DataFrame:
    last_reported_df = (
        spine(warehouse)
        .groupBy("location_key")
        .agg(expr("max(first_day) AS last_reported"))
    )
    last_expected_month = "greatest(array_max(months), last_reported)"
    expected_months = (
        f"sequence(array_min(months), {last_expected_month}, INTERVAL 1 MONTH)"
    )
    return (
        existing_df.dropna(subset=CLUB_MONTH)
        .groupBy("location_key")
        .agg(expr("collect_set(first_day) AS months"))
        .join(last_reported_df, "location_key", "left")
        .join(warehouse.table("clubs"), "location_key")
        .selectExpr(
            "location_key",
            "location_id AS club_number",
            f"explode(array_except({expected_months}, months)) AS first_day",
        )
        .join(settled_months(warehouse), "first_day")
    )


def mart_backfill(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the mart from scratch for every settled month, as an initial load or full rebuild.

    Measures without source rows are 0. Unlike the monthly load, this treats invalid start and end
    date keys as null instead of failing.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    store = MartStore(spark, resolve_work_dir(spark, work_dir))
    backfill(warehouse, store, rules.run_date)
    return store.mart.read().drop("mart_key", "created_date", "created_by")


def mart_gap_fill(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill the club-months that are absent from the stored mart because of missed loads.

    Returns the whole mart, with existing rows unchanged and new rows computed from source data.
    Unsettled months and months before a club's first stored month are not added.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    store = get_or_create_store(warehouse, work_dir)
    fill_gaps(warehouse, store)
    return store.mart.read()


def mart_month_reload(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
    month: date | None = None,
    run_key: int | None = None,
) -> DataFrame:
    """Rebuild one past month from source data without rewriting other months.

    ``month`` defaults to two months before the run date. Returns the whole mart with a
    ``rewritten`` flag, derived from file metadata, marking rows whose file is new or modified.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    store = get_or_create_store(warehouse, work_dir)
    if not store.mart.is_split():
        store.publish(store.mart.stage(store.mart.read()))
    file_expr = "struct(_metadata.file_path, _metadata.file_modification_time) AS file"
    previous_files_df = (
        store.mart.read().selectExpr(file_expr, "false AS rewritten").distinct()
    )

    month = month or rules.months_ago(2)
    backfill(warehouse, store, rules.run_date, month, month, run_key)
    mart_df = join_lookup(
        store.mart.read().selectExpr("*", file_expr), previous_files_df, ["file"]
    )
    return mart_df.drop("file").fillna({"rewritten": True})
