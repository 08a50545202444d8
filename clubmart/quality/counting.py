"""Audits that quantify how edge cases in the counting rules affect the mart's measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import truncate_to_month
from clubmart.functions.text import matches_any_name
from clubmart.measures.attribution import (
    attended_on,
    booked_on_different_day,
    visit_profiles,
)
from clubmart.measures.consultations import (
    MEASURE_GRAIN,
    all_bookings,
    all_visits,
    in_reporting_period,
)
from clubmart.measures.payments import invoices
from clubmart.measures.renewals import flag_renewals, is_renewal, sale_histories
from clubmart.measures.sales import distinct_sales, sales
from clubmart.operators.joins import join_lookup
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse


def attribution_overlap(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each member and agreement, flag which of the total's three measures count it.

    ``times_counted`` is 2 or 3 where the total overcounts a sale, and 0 where it omits one.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    join_keys = ["customer_key", "location_id"]
    sales_df = flag_renewals(distinct_sales(warehouse), rules).filter(
        "agreement_id IS NOT NULL"
    )
    return (
        join_lookup(
            sales_df, visit_profiles(all_bookings(warehouse), join_keys), join_keys
        )
        .groupBy("customer_key", "agreement_id")
        .agg(
            expr(f"count_if({attended_on('array(sale_date)')}) > 0 AS from_fc"),
            expr(
                f"count_if({booked_on_different_day('array(sale_date)')}) > 0 AS not_from_fc"
            ),
            expr("bool_or(is_renewal) AS is_renewal"),
        )
        .selectExpr(
            "*", "int(from_fc) + int(not_from_fc) + int(is_renewal) AS times_counted"
        )
    )


def consultation_double_counts(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find appointments counted as scheduled more than once when mart rows are summed.

    This happens when an appointment moves to another month or club while its old version stays
    live, or is booked by members of both segments. The overcount is ``times_counted - 1``.
    Club-months missing from the stored mart (e.g. unreported clubs, unsettled months) are excluded.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    join_keys = ["location_key", "first_day"]
    stored_club_months = warehouse.table("stored_mart").select(*join_keys).distinct()
    return (
        join_lookup(all_visits(warehouse), stored_club_months, join_keys, "semi")
        .filter(f"live AND event_id IS NOT NULL AND {in_reporting_period(rules)}")
        .select("event_id", *MEASURE_GRAIN)
        .distinct()
        .groupBy("event_id")
        .agg(
            expr("count(*) AS times_counted"),
            expr("min(first_day) AS first_month"),
            expr("max(first_day) AS last_month"),
            expr("min(location_key) != max(location_key) AS several_clubs"),
            expr(
                "bool_or(segment = 'std') AND bool_or(segment = 'ppv') AS both_segments"
            ),
        )
        .filter("times_counted > 1")
    )


def self_renewal_audit(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the mart's renewal count with a strict count that excludes self-renewals.

    An agreement that is amended or sold at two clubs has several rows in a member's history. The
    strict count compares each of them with the latest preceding row for a different agreement.
    """
    return (
        sale_histories(distinct_sales(Warehouse(spark, data_dir, rules)), strict=True)
        .rows.withColumn("first_day", expr(truncate_to_month("sale_date")))
        .groupBy(*MEASURE_GRAIN, "agreement_id")
        .agg(
            expr(f"bool_or({is_renewal(rules, 'adjacent_expires_at')}) AS is_renewal"),
            expr(f"bool_or({is_renewal(rules)}) AS is_strict"),
        )
        .groupBy(*MEASURE_GRAIN)
        .agg(
            expr("count(agreement_id) AS sold"),
            expr("count(if(is_renewal, agreement_id, NULL)) AS renewed"),
            expr("count(if(is_strict, agreement_id, NULL)) AS strictly_renewed"),
        )
    )


def collation_impact(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count sold and cancelled agreements per club under exact and case-insensitive matching.

    Exact matches are a subset of loose matches, so one loose pass with a flag yields both counts.
    """
    loose_warehouse = Warehouse(spark, data_dir, rules).with_rules(loose_text=True)
    is_exact_match = " AND ".join(
        (
            matches_any_name("country", *rules.sales_countries),
            matches_any_name("type_name", rules.training_type),
            matches_any_name("status_name", rules.training_type),
        )
    )
    sold_agreements = (
        sales(loose_warehouse)
        .groupBy("location_key", "agreement_id")
        .agg(expr(f"bool_or({is_exact_match}) AS exact_sale"))
    )
    cancelled_agreements = (
        invoices(loose_warehouse)
        .filter("is_cancellation")
        .groupBy("agreement_id")
        .agg(
            expr(
                f"bool_or({matches_any_name('invoice_type', rules.cancellation_type)}) AS exact_invoice"
            )
        )
    )
    return (
        join_lookup(sold_agreements, cancelled_agreements, ["agreement_id"])
        .groupBy("location_key")
        .agg(
            expr("count(if(exact_sale, agreement_id, NULL)) AS exact_sold"),
            expr("count(agreement_id) AS loose_sold"),
            expr("count_if(exact_sale AND exact_invoice) AS exact_cancelled"),
            expr("count(exact_invoice) AS loose_cancelled"),
        )
    )
