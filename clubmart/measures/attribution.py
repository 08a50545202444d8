"""Attribute training sales to consultations with the same member and club number.

The business rules are defined on visit-sale pairs, but the walk-in account is a hot key on both
sides. To avoid a join explosion, visits are pre-aggregated into sets of days, whose size is bounded
by the calendar, and sales are compared against those sets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import truncate_to_month
from clubmart.measures.consultations import (
    MEASURE_GRAIN,
    all_bookings,
    club_bookings,
    consultations,
)
from clubmart.measures.renewals import count_renewals, flag_renewals
from clubmart.measures.sales import distinct_sales, sales
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import checkpoint_dataframe
from clubmart.sources.warehouse import Dirs, Warehouse

# Measures summed into total_agreements. An agreement can count towards more than one.
AGREEMENT_MEASURES = ("new_from_fc", "new_not_from_fc", "renewed")


def visit_profiles(visits_df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Aggregate visits into sets of booked and attended days at the given ``grain``.

    ``always_apart`` is true if every possible sale date differs from at least one booking, i.e.
    the group has multiple booked days or a booking whose date is missing from the calendar.
    """
    return (
        visits_df.filter("location_id IS NOT NULL AND start_time_key IS NOT NULL")
        .groupBy(*grain)
        .agg(
            expr("collect_set(day) AS visit_days"),
            expr("collect_set(if(showed AND live, day, NULL)) AS attended_days"),
            expr("bool_or(day IS NULL) OR min(day) < max(day) AS always_apart"),
        )
    )


def attended_on(sale_days: str) -> str:
    """Build a visit profile predicate for a live, attended consultation on any of ``sale_days``."""
    return f"arrays_overlap(attended_days, {sale_days})"


def booked_on_different_day(sale_days: str) -> str:
    """Build a visit profile predicate for a booked day that differs from at least one sale day."""
    return f"(always_apart OR visit_days != {sale_days})"


def sale_patterns(sales_df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Count distinct ``agreements`` by ``grain`` and set of ``sale_days``.

    An agreement has multiple sale days only if an amendment changed its sale date.
    """
    return (
        sales_df.groupBy(*grain, "agreement_id")
        .agg(expr("sort_array(collect_set(sale_date)) AS sale_days"))
        .groupBy(*grain, "sale_days")
        .agg(expr("count(*) AS agreements"))
    )


def count_new_agreements(visits_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Compute the three attribution measures per segment, consultation club and sale month.

    A measure is null if no visit-sale pair satisfies its date condition. Null is distinct from 0:
    a missed consultation on the sale date produces a 0 that overwrites the mart's value.

    Each month's visit days are stored as a bitmask, which Spark aggregates without sorting. A sale
    joins to one such row per club and month, regardless of how many visits the member has.
    """
    join_keys = ["customer_key", "location_id"]
    visit_bit = "(1L << day(day))"
    sale_bit = "(1L << day(sale_date))"
    monthly_visits_df = (
        visits_df.filter("start_time_key IS NOT NULL")
        .groupBy(
            *join_keys,
            "location_key",
            expr(f"{truncate_to_month('day')} AS visit_month"),
        )
        .agg(
            expr(f"bit_or({visit_bit}) AS visit_days"),
            expr(f"bit_or(if(showed AND live, {visit_bit}, 0)) AS attended_days"),
        )
    )
    sale_days_df = sales_df.selectExpr(
        *join_keys,
        "segment",
        "agreement_id",
        f"{truncate_to_month('sale_date')} AS first_day",
        f"{sale_bit} AS sale_day",
    )
    has_same_day_visit = "visit_month = first_day AND (visit_days & sale_day) != 0"
    has_other_day_visit = (
        "(visit_month = first_day AND visit_days = sale_day) IS NOT TRUE"
    )
    return (
        sale_days_df.join(monthly_visits_df, join_keys)
        .groupBy(*MEASURE_GRAIN, *join_keys, "agreement_id")
        .agg(
            expr(
                f"max(if({has_same_day_visit}, int((attended_days & sale_day) != 0), NULL)) AS same_day"
            ),
            expr(f"max(if({has_other_day_visit}, 1, NULL)) AS other_day"),
        )
        .groupBy(*MEASURE_GRAIN, *join_keys)
        .agg(expr("sum(same_day) AS same_day"), expr("sum(other_day) AS other_day"))
        .groupBy(*MEASURE_GRAIN)
        .agg(
            expr("sum(same_day) AS new_from_fc"),
            expr("sum(CAST(same_day > 0 AS INT)) AS members_from_fc"),
            expr("sum(other_day) AS new_not_from_fc"),
        )
    )


def agreements_from_consultation(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count agreements sold and members converted on an attended consultation's day and club.

    Returns one row per segment, consultation club and month. Clubs are joined on their public
    number, which several club records can share. Missed or deleted consultations produce zeros.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    counts_df = count_new_agreements(all_bookings(warehouse), sales(warehouse))
    return counts_df.filter("new_from_fc IS NOT NULL").drop("new_not_from_fc")


def agreements_not_from_consultation(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count agreements sold to members with a consultation at the same club on a different day.

    Returns one row per segment, consultation club and sale month. The consultation may be before
    or after the sale, missed or deleted. Members with no consultation are excluded.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    join_keys = ["customer_key", "location_id"]
    member_month_keys = [*join_keys, "segment", "first_day"]
    # Some visit day differs from some sale day unless both sets contain the same single day.
    single_day_expr = "if(min({0}) = max({0}), min({0}), NULL)".format
    bookings_df = (
        club_bookings(
            warehouse, consultations(warehouse).filter("start_time_key IS NOT NULL")
        )
        .groupBy(*join_keys, "location_key")
        .agg(expr(f"{single_day_expr('start_time_key')} AS only_visit_day"))
    )
    return (
        sales(warehouse)
        .groupBy(*member_month_keys, "agreement_id")
        .agg(expr(f"{single_day_expr('sale_date_key')} AS only_sale_day"))
        .groupBy(*member_month_keys, "only_sale_day")
        .agg(expr("count(*) AS agreements"))
        .join(bookings_df, join_keys)
        .filter("(only_visit_day = only_sale_day) IS NOT TRUE")
        .groupBy(*MEASURE_GRAIN)
        .agg(expr("sum(agreements) AS new_not_from_fc"))
    )


def total_training_agreements(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the three agreement measures and their total for all clubs, even unreported ones.

    Returns one row per segment, club and month. An agreement counts once in each measure it
    qualifies for.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    sales_df = checkpoint_dataframe(distinct_sales(warehouse))
    return (
        count_new_agreements(all_bookings(warehouse), sales_df)
        .unionByName(
            count_renewals(flag_renewals(sales_df, rules)), allowMissingColumns=True
        )
        .groupBy(*MEASURE_GRAIN)
        .agg(
            *(
                expr(f"coalesce(max({name}), 0) AS {name}")
                for name in AGREEMENT_MEASURES
            )
        )
        .selectExpr("*", f"{' + '.join(AGREEMENT_MEASURES)} AS total_agreements")
    )
