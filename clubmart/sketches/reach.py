"""Distinct member estimates across periods and regions, where the mart's counts are non-additive.

HyperLogLog sketches are built once at the finest grain and merged for coarser grains, so the
activities are read and shuffled only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import month_index
from clubmart.measures.consultations import dated_consultations
from clubmart.measures.periods import join_calendar
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse

# 2**14 buckets: a standard error of about 0.8%, in at most 16 KB per sketch.
SKETCH_PRECISION = 14


def _build_member_sketches(
    warehouse: Warehouse, events_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Build an HLL ``sketch`` per group of the members who attended the given events."""
    return (
        warehouse.table("activities")
        .filter(
            f"current_status_key = {warehouse.rules.showed_status} AND customer_key IS NOT NULL"
        )
        .join(events_df, "event_key")
        .groupBy(*group_cols)
        .agg(expr(f"hll_sketch_agg(customer_key, {SKETCH_PRECISION}) AS sketch"))
    )


def approx_consulted_members(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct members who attended a consultation, by country and month, with subtotals.

    ``rollup_level`` is 'country_month', 'country', 'month' or 'all'.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    consultations_df = (
        dated_consultations(warehouse)
        .filter("deleted_at IS NULL")
        .join(warehouse.table("clubs"), "location_key")
    )
    rollup_level_sql = "array('country_month', 'country', 'month', 'all')[int(grouping_id())] AS rollup_level"
    return (
        _build_member_sketches(warehouse, consultations_df, "country", "first_day")
        .cube("country", "first_day")
        .agg(
            expr(rollup_level_sql),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS members"),
        )
        .select("rollup_level", "country", "first_day", "members")
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct attendees of any event per club and month, over a rolling 12 months."""
    warehouse = Warehouse(spark, data_dir, rules)
    club_events_df = warehouse.table("club_events").filter("location_key IS NOT NULL")
    events_df = join_calendar(warehouse, club_events_df, "start_time_key")
    rolling_window = f"PARTITION BY location_key ORDER BY {month_index('first_day')} RANGE 11 PRECEDING"
    return _build_member_sketches(
        warehouse, events_df, "location_key", "first_day"
    ).selectExpr(
        "location_key",
        "first_day",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({rolling_window})) AS members_12m",
    )
