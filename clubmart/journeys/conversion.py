"""Consultation-to-sale conversion analysis beyond the mart's same-day attribution rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.text import literal
from clubmart.measures.attribution import sale_patterns
from clubmart.measures.consultations import (
    MEASURE_GRAIN,
    club_bookings,
    dated_consultations,
    visits,
)
from clubmart.measures.sales import sales
from clubmart.operators.joins import flag_followed_within, asof_join, tiled_join
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse


def held_consultations(warehouse: Warehouse) -> DataFrame:
    """Return non-deleted consultations dated on or before the run date."""
    is_held = f"deleted_at IS NULL AND day <= {literal(warehouse.rules.run_date)}"
    return dated_consultations(warehouse).filter(is_held)


def held_visits(warehouse: Warehouse) -> DataFrame:
    """Return eligible members' visits for ``held_consultations``."""
    return visits(warehouse, held_consultations(warehouse))


def with_purchase_flag(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add ``bought``: whether the member has a sale in the conversion window from ``day``."""
    conversion_days = warehouse.rules.conversion_days
    return flag_followed_within(
        df,
        sales(warehouse),
        "customer_key",
        "day",
        "sale_date",
        conversion_days,
        flag="bought",
    )


def consultation_funnel(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count members who booked, attended and then bought training, by segment, club and month.

    Each funnel stage counts distinct members. A purchase at any club counts if it falls within the
    conversion window of an attended consultation.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    bookings_df = held_visits(warehouse).select(
        *MEASURE_GRAIN, "customer_key", "day", "showed"
    )
    return (
        with_purchase_flag(warehouse, bookings_df)
        .groupBy(*MEASURE_GRAIN, "customer_key")
        .agg(
            expr("bool_or(showed) AS came"),
            expr("bool_or(showed AND bought) AS converted"),
        )
        .groupBy(*MEASURE_GRAIN)
        .agg(
            expr("count(*) AS booked"),
            expr("count_if(came) AS attended"),
            expr("count_if(converted) AS bought"),
        )
        .selectExpr(
            "*",
            "attended / booked AS show_rate",
            "try_divide(bought, attended) AS close_rate",
        )
    )


def last_touch_attribution(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Attribute each sale to the member's latest attended consultation in the conversion window.

    Returns one row per member, agreement and sale date, with nulls where no consultation qualifies.
    Ties between same-day consultations are broken by the highest ``event_key``.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    sale_key = ("customer_key", "agreement_id", "sale_date")
    sales_df = (
        sales(warehouse).filter("agreement_id IS NOT NULL").select(*sale_key).distinct()
    )
    touchpoints_df = (
        club_bookings(warehouse, held_consultations(warehouse))
        .filter("showed")
        .groupBy("customer_key", "day")
        .agg(
            expr("max_by(location_key, event_key) AS location_key"),
            expr("max(event_key) AS event_key"),
        )
    )
    attributed_df = asof_join(
        sales_df,
        touchpoints_df,
        "customer_key",
        "sale_date",
        "day",
        rules.conversion_days,
    )
    return attributed_df.selectExpr(
        *sale_key,
        "event_key",
        "location_key",
        "datediff(sale_date, day) AS days_to_sale",
    )


def cross_club_sales(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count sales whose club key differs from that of a consultation attended on the same day.

    The mart attributes these sales only where ``same_number`` is true. Agreements are
    pre-aggregated, so the join pairs clubs instead of fanning out to every visit-sale pair.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    attended_df = (
        club_bookings(warehouse, dated_consultations(warehouse))
        .filter("showed")
        .selectExpr(
            "customer_key",
            "day",
            "location_key AS consulting_club",
            "location_id AS host",
        )
        .distinct()
    )
    sales_df = sale_patterns(
        sales(warehouse), ["customer_key", "location_key", "location_id"]
    )
    sales_df = sales_df.selectExpr(
        "*", "location_key AS selling_club", "explode(sale_days) AS day"
    )
    club_pair_cols = ("consulting_club", "selling_club", "same_number")
    # Agreements with one sale date match a club at most once and can be summed directly. Those
    # with several can match on each date, so group them separately to avoid double counting.
    return (
        tiled_join(attended_df, sales_df, ["customer_key", "day"])
        .filter("consulting_club != selling_club")
        .selectExpr(
            "*",
            "coalesce(host = location_id, false) AS same_number",
            "if(size(sale_days) > 1, struct(customer_key, sale_days), NULL) AS moved",
        )
        .groupBy(*club_pair_cols, "moved")
        .agg(expr("sum(agreements) AS added"), expr("max(agreements) AS once"))
        .groupBy(*club_pair_cols)
        .agg(expr("sum(if(moved IS NULL, added, once)) AS agreements"))
        .select("consulting_club", "selling_club", "agreements", "same_number")
    )


def unconverted_consultations(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    lookback_days: int = 90,
) -> DataFrame:
    """List members to follow up who recently attended a consultation and have not purchased since.

    Returns one row per member with their latest attended consultation. ``bought_before`` flags
    members who previously bought training.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    last_sales_df = (
        sales(warehouse)
        .groupBy("customer_key")
        .agg(expr("max(sale_date) AS last_sale"))
    )
    return (
        held_visits(warehouse)
        .filter(f"showed AND day >= {literal(rules.days_ago(lookback_days))}")
        .groupBy("customer_key", "segment")
        .agg(expr("max(struct(day, event_key, location_key)) AS visit"))
        .join(last_sales_df, "customer_key", "left")
        .filter("last_sale IS NULL OR last_sale < visit.day")
        .selectExpr(
            "customer_key",
            "segment",
            "visit.event_key",
            "visit.location_key",
            "visit.day AS consulted_on",
            f"datediff({literal(rules.run_date)}, visit.day) AS days_waiting",
            "last_sale IS NOT NULL AS bought_before",
        )
    )
