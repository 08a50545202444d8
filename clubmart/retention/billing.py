"""Invoice-based retention metrics for training members."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, product

from clubmart.functions.dates import (
    SECONDS_PER_DAY,
    index_to_month,
    month_index,
    truncate_to_month,
)
from clubmart.functions.text import literal
from clubmart.measures.payments import cancellations, invoices
from clubmart.measures.periods import join_calendar
from clubmart.measures.sales import training_types
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse


def payment_cohort_retention(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of agreements paying in each full month, by first-payment month cohort.

    Returns one row per cohort and month offset, including months with no payments.
    """
    current_month = truncate_to_month(literal(rules.run_date))
    return (
        invoices(Warehouse(spark, data_dir, rules))
        .filter(f"is_payment AND responded_at >= {literal(rules.billing_start)}")
        .filter(f"responded_at < {current_month}")
        .groupBy("agreement_id")
        .agg(expr(f"collect_set({month_index('responded_at')}) AS paid_months"))
        .selectExpr(
            "array_min(paid_months) AS cohort", "explode(paid_months) AS paid_month"
        )
        .groupBy("cohort", "paid_month")
        .agg(expr("count(*) AS agreements"))
        .groupBy("cohort")
        .agg(
            expr(
                "map_from_entries(collect_list((paid_month - cohort, agreements))) AS by_age"
            )
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, {month_index(current_month)} - 1 - cohort)) AS months_since",
        )
        .selectExpr(
            f"{index_to_month('cohort')} AS cohort_month",
            "months_since",
            "by_age[0] AS cohort_size",
            "coalesce(by_age[months_since], 0) AS paying",
        )
        .selectExpr("*", "paying / cohort_size AS retention")
    )


def payment_recovery(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    recovery_days: int = 30,
) -> DataFrame:
    """Classify each declined payment's outcome within ``recovery_days``: paid, cancelled or open.

    Invoices are aggregated to one row per agreement and second, then partitioned into time buckets
    of one recovery period. Payments and cancellations are also replicated to the previous bucket.
    The bucket length therefore bounds the window partition, even for the house agreement (a hot key).
    """
    recovery_seconds = recovery_days * SECONDS_PER_DAY
    bucket_sql = f"floor(unix_seconds(responded_at) / {recovery_seconds})"
    next_resolution_sql = """
        last(if(resolves, struct(responded_at AS moment, cancels), NULL), true) OVER (
            PARTITION BY agreement_id, band ORDER BY responded_at DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    in_recovery_period = (
        f"unix_seconds(later.moment) - unix_seconds(responded_at) <= {recovery_seconds}"
    )
    return (
        invoices(Warehouse(spark, data_dir, rules))
        .filter(
            "responded_at IS NOT NULL AND (is_decline OR is_payment OR is_cancellation)"
        )
        .groupBy("agreement_id", "responded_at")
        .agg(
            expr("bool_or(is_decline) AS declined"),
            expr("bool_or(is_payment OR is_cancellation) AS resolves"),
            expr("bool_or(is_cancellation) AS cancels"),
        )
        .selectExpr("*", "explode(if(resolves, array(0, 1), array(0))) AS bands_back")
        .selectExpr("*", f"{bucket_sql} - bands_back AS band")
        .selectExpr("*", f"{next_resolution_sql} AS later")
        .filter("declined AND bands_back = 0")
        .selectExpr(
            "agreement_id",
            "responded_at AS declined_at",
            f"if({in_recovery_period}, later.moment, NULL) AS resolved_at",
            f"if({in_recovery_period}, if(later.cancels, 'cancelled', 'paid'), 'open') AS outcome",
        )
    )


def cancellation_survival(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute Kaplan-Meier curves: the share of training agreements not cancelled, by age in days.

    Agreements that are still active are right-censored at their current age. The curves are
    computed after aggregating to one row per renewal type and age.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    run_date = literal(rules.run_date)
    term_cols = ("agreement_type_key", "start_date_key", "renew_type")
    latest_df = (
        warehouse.table("agreements")
        .filter("agreement_id IS NOT NULL")
        .groupBy("agreement_id")
        .agg(*(expr(f"max_by({name}, agreement_key) AS {name}") for name in term_cols))
        .join(training_types(warehouse), "agreement_type_key")
    )
    age_window = Window.partitionBy("renew_type").orderBy("age_days")
    return (
        join_calendar(warehouse, latest_df, "start_date_key", "start_date")
        .filter(f"start_date <= {run_date}")
        .join(cancellations(warehouse), "agreement_id", "left")
        .selectExpr(
            "renew_type",
            f"to_date(cancelled_at) <= {run_date} AS is_cancelled",
            f"greatest(datediff(least(to_date(cancelled_at), {run_date}), start_date), 0) AS age_days",
        )
        .groupBy("renew_type", "age_days")
        .agg(
            expr("count(*) AS agreements"), expr("count_if(is_cancelled) AS cancelled")
        )
        .selectExpr(
            "renew_type",
            "age_days",
            "sum(agreements) OVER (PARTITION BY renew_type ORDER BY age_days DESC) AS at_risk",
            "cancelled",
        )
        .filter("cancelled > 0")
        .withColumn(
            "survival", product(expr("1 - cancelled / at_risk")).over(age_window)
        )
    )
