"""Load steps as standalone jobs: period replacement, measure refresh and incremental refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.text import is_in, literal
from clubmart.measures.consultations import (
    count_consultations,
    dated_consultations,
    visits,
)
from clubmart.operators.joins import join_lookup, bloom_prefilter
from clubmart.plans.rows import (
    CLUB_MONTH,
    build_blank_settled_month,
    pivot_by_club_month,
    fresh_measures,
    refreshed,
    select_with_overrides,
)
from clubmart.plans.store import MartStore, get_or_create_store, get_current_run_key
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import written
from clubmart.sources.schemas import MEASURE_COLUMNS
from clubmart.sources.warehouse import Dirs, Warehouse

CONSULTATION_COLUMNS = ("scheduled", "showed", "scheduled_ppv", "showed_ppv")


def replace_settled_month(warehouse: Warehouse, store: MartStore, run_key: int) -> None:
    """Overwrite the latest settled month with blank rows, without rewriting other months."""
    base_version = store.mart.version()
    blank_df, is_settled_month = build_blank_settled_month(
        warehouse, store.mart.read(base_version), run_key
    )
    store.publish(
        store.stage(warehouse, blank_df, base_version, replacing=is_settled_month)
    )


def refresh_measures(warehouse: Warehouse, store: MartStore) -> None:
    """Merge recomputed measures into the existing mart rows and publish the result."""
    base_version = store.mart.version()
    with fresh_measures(warehouse) as measures_df:
        store.publish(
            store.mart.stage(
                refreshed(store.mart.read(base_version), measures_df), base_version
            )
        )


def refresh_new_arrivals(
    warehouse: Warehouse, store: MartStore, first_since: date
) -> DataFrame:
    """Recount consultations for club-months with new source rows, and return those club-months.

    The watermark (latest arrival time) is committed atomically with the mart. Each call resumes
    from it, and the first call starts from ``first_since``. Rows exactly at the watermark are
    reprocessed, which is idempotent because counts are overwritten rather than incremented. Only
    the affected months are rewritten.
    """
    base_version = store.mart.version()
    watermark = base_version.bookmarks.get("loaded_through") or first_since.isoformat()
    counts_df = written(
        _recount_affected_club_months(warehouse, f"timestamp({literal(watermark)})")
    )
    is_affected = is_in(
        "first_day", counts_df.selectExpr("collect_set(first_day)").first()[0]
    )
    mart_df = store.mart.read(base_version).filter(is_affected)
    overrides = {
        name: f"if(touched, coalesce(fresh_{name}, 0), {name})"
        for name in CONSULTATION_COLUMNS
    }
    merged_df = select_with_overrides(
        join_lookup(mart_df, counts_df, CLUB_MONTH), mart_df.columns, overrides
    )
    new_watermark = _latest_arrival(warehouse, watermark)
    store.publish(
        store.mart.stage(
            merged_df, base_version, replacing=is_affected, loaded_through=new_watermark
        )
    )
    return counts_df.select(*CLUB_MONTH, "touched")


def _recount_affected_club_months(
    warehouse: Warehouse, watermark_expr: str
) -> DataFrame:
    """Recompute full counts for club-months that have a visit with a new activity or event.

    Filters on ``loaded_at`` first restrict events to the potentially affected club-months.
    Activities for other events are prefiltered during the scan, before any shuffle.
    """
    events_df = dated_consultations(warehouse)
    activities_df = warehouse.table("activities")
    rebooked_df = activities_df.filter(f"loaded_at >= {watermark_expr}").selectExpr(
        "event_key", "true AS rebooked"
    )
    candidates_df = events_df.join(rebooked_df.distinct(), "event_key", "left").filter(
        f"rebooked OR event_loaded_at >= {watermark_expr}"
    )
    scoped_events_df = written(
        join_lookup(
            events_df, candidates_df.select(*CLUB_MONTH).distinct(), CLUB_MONTH, "semi"
        )
    )
    scoped_warehouse = warehouse.with_tables(
        activities=bloom_prefilter(activities_df, scoped_events_df, "event_key")
    )
    is_new = expr(f"greatest(loaded_at, event_loaded_at) >= {watermark_expr}")
    counts_df = count_consultations(
        visits(scoped_warehouse, scoped_events_df).withColumn("is_new", is_new),
        ["is_new"],
    )
    is_affected = expr("bool_or(is_new) OVER (PARTITION BY location_key, first_day)")
    affected_df = counts_df.withColumn("touched", is_affected).filter("touched")
    return pivot_by_club_month(affected_df, CONSULTATION_COLUMNS).selectExpr(
        "*", "true AS touched"
    )


def _latest_arrival(warehouse: Warehouse, watermark: str) -> str:
    arrival_dfs = [
        warehouse.table(name).select("loaded_at")
        for name in ("activities", "club_events")
    ]
    recent_df = (
        arrival_dfs[0]
        .union(arrival_dfs[1])
        .filter(f"loaded_at >= timestamp({literal(watermark)})")
    )
    return recent_df.selectExpr("string(max(loaded_at))").first()[0] or watermark


def mart_period_replace(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Replace the latest settled month with zero-valued rows, leaving other months unchanged.

    This is the first step of a load. Returns the whole mart; rerunning it adds no rows.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    store = get_or_create_store(warehouse, work_dir)
    replace_settled_month(warehouse, store, get_current_run_key(warehouse))
    return store.mart.read()


def mart_measure_refresh(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Merge recomputed measures into the stored mart; those without source rows keep their values.

    This is the second step of a load. No rows are added or removed, and all totals are recomputed.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    store = get_or_create_store(warehouse, work_dir)
    refresh_measures(warehouse, store)
    return store.mart.read().selectExpr("mart_key", *CLUB_MONTH, *MEASURE_COLUMNS)


def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Recount consultations for the club-months affected by rows that arrived this month.

    Returns one row per stored row; those not flagged ``touched`` keep their values. If
    ``work_dir`` is reused, only rows that arrived since the previous refresh count as new.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    store = get_or_create_store(warehouse, work_dir)
    affected_df = refresh_new_arrivals(warehouse, store, rules.run_date.replace(day=1))
    return join_lookup(store.mart.read(), affected_df, CLUB_MONTH).selectExpr(
        "mart_key", *CLUB_MONTH, "touched IS NOT NULL AS touched", *CONSULTATION_COLUMNS
    )
