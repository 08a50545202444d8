"""Audits of why source rows are excluded from the mart. Each row gets the first matching reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.text import literal
from clubmart.measures.consultations import (
    consultations,
    dated_consultations,
    in_reporting_period,
)
from clubmart.measures.members import counted_members
from clubmart.measures.periods import join_calendar
from clubmart.measures.sales import selling_clubs, training_statuses, training_types
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse


def sale_exclusion_reasons(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the count and value of relationships that each rule excludes from sales.

    Returns one row per club and reason, including 'counted', so the totals reconcile to all
    relationships.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    agreements = (
        join_calendar(
            warehouse,
            warehouse.table("agreements"),
            "sale_date_key",
            "sale_date",
            "left",
        )
        .join(training_types(warehouse), "agreement_type_key", "left")
        .join(training_statuses(warehouse), "current_status_key", "left")
        .selectExpr(
            "agreement_key",
            "type_name IS NOT NULL AS has_type",
            "status_name IS NOT NULL AS has_status",
            "sale_date",
        )
    )
    reason_expr = f"""
        CASE WHEN has_type IS NULL THEN 'no_agreement'
             WHEN relationship_value IS NULL OR relationship_value <= 0 THEN 'no_value'
             WHEN NOT has_type THEN 'other_type'
             WHEN NOT has_status THEN 'other_status'
             WHEN sale_date IS NULL THEN 'bad_sale_date'
             WHEN sale_date > {literal(rules.run_date)} THEN 'future_sale'
             WHEN country IS NULL THEN 'other_club'
             WHEN segment IS NULL THEN 'other_member'
             ELSE 'counted' END AS reason"""
    return (
        warehouse.table("relationships")
        .join(agreements, "agreement_key", "left")
        .join(selling_clubs(warehouse), "location_key", "left")
        .join(counted_members(warehouse), "customer_key", "left")
        .selectExpr("location_key", reason_expr, "relationship_value")
        .groupBy("location_key", "reason")
        .agg(
            expr("count(*) AS row_count"),
            expr("coalesce(sum(relationship_value), 0) AS total_value"),
        )
    )


def consultation_exclusion_reasons(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize why consultations in the booking system are excluded from the scheduled count.

    Returns one row per club and reason, including 'counted', so the totals reconcile to all
    consultations.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    booked_events = (
        warehouse.table("activities")
        .join(consultations(warehouse).select("event_key"), "event_key")
        .join(counted_members(warehouse), "customer_key", "left")
        .groupBy("event_key")
        .agg(expr("bool_or(segment IS NOT NULL) AS has_member"))
    )
    clubs = warehouse.table("clubs").selectExpr("location_key", "true AS has_club")
    reason_expr = f"""
        CASE WHEN has_club IS NULL THEN 'no_club'
             WHEN day IS NULL THEN 'bad_date'
             WHEN NOT ({in_reporting_period(rules)}) THEN 'too_early'
             WHEN has_member IS NULL THEN 'no_activity'
             WHEN NOT has_member THEN 'no_counted_member'
             WHEN NOT live THEN 'deleted'
             WHEN event_id IS NULL THEN 'no_id'
             ELSE 'counted' END AS reason"""
    return (
        dated_consultations(warehouse, "left")
        .join(clubs, "location_key", "left")
        .join(booked_events, "event_key", "left")
        .selectExpr("location_key", reason_expr, "event_id")
        .groupBy("location_key", "reason")
        .agg(
            expr("count(*) AS event_rows"),
            expr("count(DISTINCT event_id) AS event_ids"),
        )
    )
