"""Coverage periods during which members have an active training agreement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import index_to_month, last_full_month, month_index
from clubmart.functions.text import literal
from clubmart.measures.sales import sales_with_terms
from clubmart.operators.joins import join_lookup
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import checkpoint_dataframe
from clubmart.sources.warehouse import Dirs, Warehouse

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _get_coverage_periods(warehouse: Warehouse) -> DataFrame:
    """Return sales that cover at least one day, from ``start_date`` through ``expires_on``."""
    periods_df = sales_with_terms(warehouse).withColumn(
        "expires_on", expr("to_date(expires_at)")
    )
    return periods_df.filter("start_date <= expires_on")


def active_training_members(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count active training members and agreements at each settled month end, per segment and club.

    The periods of each member and agreement are first trimmed to remove overlaps. This makes the
    counts additive, so only the aggregates need to be exploded into months.
    """
    cutoff = literal(rules.settled_through)
    start = f"greatest(start_date, {literal(rules.history_start)})"
    end = last_full_month(f"least(expires_on, {cutoff})")
    partition_cols = ("segment", "location_key", "is_member", "holder")
    last_covered_month = f"""
        max(last_month) OVER (PARTITION BY {", ".join(partition_cols)} ORDER BY since {_PRECEDING_ROWS_FRAME})"""
    return (
        _get_coverage_periods(Warehouse(spark, data_dir, rules))
        .selectExpr(
            "*", f"{month_index(start)} AS since", f"{month_index(end)} AS until"
        )
        .selectExpr(
            "*",
            "stack(2, true, customer_key, false, agreement_id) AS (is_member, holder)",
        )
        .filter("holder IS NOT NULL")
        .groupBy(*partition_cols, "since")
        .agg(expr("max(until) AS last_month"))
        .withColumn("first_month", expr(f"greatest(since, {last_covered_month} + 1)"))
        .filter("first_month <= last_month")
        .groupBy("segment", "location_key", "first_month", "last_month")
        .agg(
            expr("count_if(is_member) AS members"),
            expr("count_if(NOT is_member) AS agreements"),
        )
        .selectExpr("*", "explode(sequence(first_month, last_month)) AS month_number")
        .withColumn("last_day", expr(f"last_day({index_to_month('month_number')})"))
        .groupBy("segment", "location_key", "last_day")
        .agg(
            expr("sum(members) AS active_members"),
            expr("sum(agreements) AS active_agreements"),
        )
    )


def coverage_spells(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge each member's training periods into continuous spells, with the gap before each.

    The gaps-and-islands step runs on one row per member and start date, so window partition size
    is bounded by the number of dates regardless of how many agreements a member has.
    """
    key_cols = ["customer_key", "start_date"]
    periods_df = _get_coverage_periods(Warehouse(spark, data_dir, rules))
    periods_df = checkpoint_dataframe(
        periods_df.select(*key_cols, "expires_on", "agreement_id")
    )
    member_window = "PARTITION BY customer_key ORDER BY start_date"
    spell_starts_df = (
        periods_df.groupBy(*key_cols)
        .agg(expr("max(expires_on) AS until"))
        .selectExpr(
            *key_cols,
            f"datediff(start_date, max(until) OVER ({member_window} {_PRECEDING_ROWS_FRAME})) - 1 AS uncovered",
        )
        .selectExpr(
            "*",
            f"max(if(uncovered <= 0, NULL, start_date)) OVER ({member_window}) AS spell_start",
        )
    )
    return (
        join_lookup(periods_df, spell_starts_df, key_cols, "inner")
        .groupBy("customer_key", "spell_start")
        .agg(
            expr("max(expires_on) AS spell_end"),
            expr("count(DISTINCT agreement_id) AS agreements"),
            expr("max(if(uncovered > 0, uncovered, NULL)) AS lapse_days"),
        )
    )
