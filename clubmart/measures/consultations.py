"""Fitness consultation bookings, attendance and their monthly counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.text import literal
from clubmart.measures.members import counted_members
from clubmart.measures.periods import join_calendar
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse

# Aggregation grain shared by all measures.
MEASURE_GRAIN = ("segment", "location_key", "first_day")

# Sentinel deletion date for events that were never deleted.
NEVER_DELETED = "DATE '2999-12-31'"


def consultations(warehouse: Warehouse) -> DataFrame:
    """Return fitness consultation events, including soft-deleted ones."""
    return (
        warehouse.table("club_events")
        .filter(f"event_type_key = {warehouse.rules.consultation_type}")
        .selectExpr("* EXCEPT (notes, loaded_at)", "loaded_at AS event_loaded_at")
    )


def dated_consultations(warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Join consultations to the calendar to add their ``day`` and month.

    Use ``how="left"`` to keep rows with no calendar match. A consultation is ``live`` unless it was
    deleted before the start of the last day of its month.
    """
    dated_df = join_calendar(
        warehouse, consultations(warehouse), "start_time_key", how=how
    )
    return dated_df.selectExpr(
        "*", "deleted_at IS NULL OR deleted_at >= last_day(day) AS live"
    )


def bookings(warehouse: Warehouse) -> DataFrame:
    """Return activities with a non-null ``showed`` flag indicating attendance."""
    return warehouse.table("activities").selectExpr(
        "*", f"current_status_key <=> {warehouse.rules.showed_status} AS showed"
    )


def club_bookings(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    """Return all bookings for the given events at known clubs, including duplicates.

    No member filter is needed before joining to sales, which are already limited to
    ``counted_members``.
    """
    clubs_df = warehouse.table("clubs").select("location_key", "location_id")
    return bookings(warehouse).join(
        events_df.join(clubs_df, "location_key"), "event_key"
    )


def all_bookings(warehouse: Warehouse) -> DataFrame:
    """Return ``club_bookings`` for all consultations; ``day`` is null without a calendar match."""
    return club_bookings(warehouse, dated_consultations(warehouse, "left"))


def visits(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    """Filter ``club_bookings`` to eligible members and add their segment."""
    return club_bookings(warehouse, events_df).join(
        counted_members(warehouse), "customer_key"
    )


def all_visits(warehouse: Warehouse) -> DataFrame:
    """Return visits for all consultations; ``day`` is null without a calendar match."""
    return visits(warehouse, dated_consultations(warehouse, "left"))


def in_reporting_period(rules: Rules) -> str:
    """Build a SQL predicate that checks whether ``first_day`` is in the mart's reporting period."""
    return f"first_day >= {literal(rules.history_start)}"


def count_consultations(
    visits_df: DataFrame, flag_cols: Sequence[str] = ()
) -> DataFrame:
    """Count live appointments ``scheduled`` and attended (``showed``) per segment, club and month.

    Pre-aggregating to one row per appointment lets both distinct counts share a shuffle.
    Each boolean column in ``flag_cols`` is carried through, and is true if any visit has it set.
    """
    flag_aggs = [expr(f"bool_or({name}) AS {name}") for name in flag_cols]
    return (
        visits_df.groupBy(*MEASURE_GRAIN, "event_id")
        .agg(
            expr("bool_or(live) AS stands"),
            expr("bool_or(live AND showed) AS held"),
            *flag_aggs,
        )
        .groupBy(*MEASURE_GRAIN)
        .agg(
            expr("count_if(stands AND event_id IS NOT NULL) AS scheduled"),
            expr("count_if(held AND event_id IS NOT NULL) AS showed"),
            *flag_aggs,
        )
    )


def consultation_attendance(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return consultation bookings with their member, club and status.

    There is one row per event, eligible member and status. Deleted events and invalid date keys
    are retained so that the measures can be traced back to these rows.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    return (
        visits(warehouse, consultations(warehouse))
        .selectExpr(
            "event_key",
            "customer_key",
            "current_status_key",
            "segment",
            "location_key",
            "location_id",
            "start_time_key",
            f"coalesce(to_date(deleted_at), {NEVER_DELETED}) AS deleted_on",
        )
        .distinct()
    )


def consultations_scheduled_showed(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count scheduled and attended consultations per member segment, club and month.

    Both measures count distinct appointments rather than event versions or members. All known
    clubs are included, even unreported ones, as are bookings in future months.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    return count_consultations(all_visits(warehouse).filter(in_reporting_period(rules)))
