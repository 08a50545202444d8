"""Drill-through detail table for tracing mart figures back to their source records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import truncate_to_month
from clubmart.measures.attribution import (
    attended_on,
    booked_on_different_day,
    visit_profiles,
)
from clubmart.measures.consultations import MEASURE_GRAIN, all_bookings, all_visits
from clubmart.measures.periods import spine
from clubmart.measures.renewals import flag_renewals
from clubmart.measures.sales import distinct_sales
from clubmart.plans.rows import CLUB_MONTH
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import resolve_work_dir, written
from clubmart.sources.tables import VersionedTable
from clubmart.sources.warehouse import Dirs, Warehouse

DETAIL_SCHEMA = """
    segment string, location_key bigint, first_day date, measure_name string, event_id bigint,
    customer_key bigint, agreement_id bigint"""


def mart_drill_through(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Write and return every appointment, agreement and member counted in a reported club-month.

    The grain is segment, club, month, measure and item, so row counts reconcile with the mart.
    IDs that do not apply to an item are null. Rerunning in the same ``work_dir`` overwrites the
    table.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    sales_df = written(distinct_sales(warehouse))
    attributed_df = written(_attributed_agreement_details(warehouse, sales_df))
    members_df = attributed_df.filter(
        "measure_name = 'new_from_fc' AND segment = 'std'"
    ).selectExpr(*MEASURE_GRAIN, "'members_from_fc' AS measure_name", "customer_key")
    renewals_df = (
        flag_renewals(sales_df, rules)
        .filter("is_renewal AND agreement_id IS NOT NULL")
        .selectExpr(*MEASURE_GRAIN, "'renewed' AS measure_name", "agreement_id")
    )
    details_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            _appointment_details(warehouse),
            attributed_df,
            members_df.distinct(),
            renewals_df.distinct(),
        ),
    )
    path = f"{resolve_work_dir(spark, work_dir)}/mart_detail"
    detail_table = VersionedTable(spark, path, DETAIL_SCHEMA, sort_by=CLUB_MONTH)
    detail_table.replace(details_df.join(spine(warehouse), list(CLUB_MONTH), "semi"))
    return detail_table.read()


def _appointment_details(warehouse: Warehouse) -> DataFrame:
    measures = "if(held, array('scheduled', 'showed'), array('scheduled'))"
    return (
        all_visits(warehouse)
        .filter("live AND event_id IS NOT NULL")
        .groupBy(*MEASURE_GRAIN, "event_id")
        .agg(expr("bool_or(showed) AS held"))
        .selectExpr(*MEASURE_GRAIN, f"explode({measures}) AS measure_name", "event_id")
    )


def _attributed_agreement_details(
    warehouse: Warehouse, sales_df: DataFrame
) -> DataFrame:
    join_keys = ["customer_key", "location_id"]
    profiles_df = visit_profiles(all_bookings(warehouse), [*join_keys, "location_key"])
    measures = f"""array_compact(array(
        if({attended_on("sale_days")}, 'new_from_fc', NULL),
        if({booked_on_different_day("sale_days")}, 'new_not_from_fc', NULL)))"""
    sale_month = expr(f"{truncate_to_month('sale_date')} AS first_day")
    return (
        sales_df.groupBy(*join_keys, "segment", sale_month, "agreement_id")
        .agg(expr("collect_set(sale_date) AS sale_days"))
        .join(profiles_df, join_keys)
        .selectExpr(
            *MEASURE_GRAIN,
            f"explode({measures}) AS measure_name",
            "customer_key",
            "agreement_id",
        )
    )
