"""Revenue recognition and unpaid billing cycles for training agreements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import last_full_month, truncate_to_month
from clubmart.functions.text import literal
from clubmart.measures.payments import invoices, with_terms
from clubmart.measures.periods import join_calendar
from clubmart.measures.sales import sales_with_terms, training_types
from clubmart.operators.joins import join_lookup
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import written
from clubmart.sources.warehouse import Dirs, Warehouse


def get_latest_agreements(warehouse: Warehouse) -> DataFrame:
    """Return each agreement's latest version by key, treating null IDs as separate agreements."""
    agreements_df = warehouse.table("agreements")
    value_cols = [name for name in agreements_df.columns if name != "agreement_id"]
    return (
        agreements_df.groupBy(
            "agreement_id", expr("if(agreement_id IS NULL, agreement_key, NULL)")
        )
        .agg(*(expr(f"max_by({name}, agreement_key) AS {name}") for name in value_cols))
        .select(*agreements_df.columns)
    )


def training_revenue_schedule(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute sold, earned and deferred training revenue per club and settled month.

    Each club's schedule starts at its first sale. Revenue is recognized straight-line by day from
    start through expiration, rounded down to cents, but never before the month of sale. Sales
    without a valid term are recognized immediately. Only the latest version of each agreement is
    used, and redelivered relationship rows are deduplicated.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    last_month = last_full_month(literal(rules.settled_through))
    has_term = "start_date <= to_date(expires_at)"
    sales_df = (
        sales_with_terms(
            warehouse.with_tables(agreements=get_latest_agreements(warehouse))
        )
        .filter(f"first_day <= {last_month}")
        .selectExpr(
            "agreement_key",
            "customer_key",
            "location_key",
            "bigint(relationship_value * 100) AS cents",
            "first_day AS sale_month",
            f"if({has_term}, start_date, sale_date) AS term_start",
            f"if({has_term}, to_date(expires_at), sale_date) AS term_end",
        )
        .distinct()
    )

    def earned_before_sql(cutoff: str) -> str:
        term_days = "(datediff(term_end, term_start) + 1)"
        return f"cents * least(greatest(datediff({cutoff}, term_start), 0), {term_days}) DIV {term_days}"

    schedule_end = (
        f"least(greatest({truncate_to_month('term_end')}, sale_month), {last_month})"
    )
    earned_sql = f"""{earned_before_sql("add_months(first_day, 1)")}
                 - if(first_day = sale_month, 0, {earned_before_sql("first_day")})"""
    monthly_df = (
        sales_df.selectExpr(
            "*",
            f"explode({_month_sequence_sql('sale_month', schedule_end)}) AS first_day",
        )
        .groupBy("location_key", "first_day")
        .agg(
            expr("sum(if(first_day = sale_month, cents, 0)) sold"),
            expr(f"sum({earned_sql}) earned"),
        )
    )

    # Forward-fill each club's deferred balance through months with no activity.
    club_window = "PARTITION BY location_key ORDER BY first_day"
    amount_exprs = {
        "sold": "if(quiet_for = 0, sold, 0)",
        "earned": "if(quiet_for = 0, earned, 0)",
        "deferred": "deferred",
    }
    return (
        monthly_df.selectExpr(
            "*",
            f"sum(sold - earned) OVER ({club_window}) AS deferred",
            f"coalesce(add_months(lead(first_day) OVER ({club_window}), -1), {last_month}) AS until",
        )
        .selectExpr(
            "*",
            f"posexplode({_month_sequence_sql('first_day', 'until')}) AS (quiet_for, month)",
        )
        .selectExpr(
            "location_key",
            "month AS first_day",
            *(
                f"CAST({cents} * 0.01 AS DECIMAL(22, 2)) {name}"
                for name, cents in amount_exprs.items()
            ),
        )
    )


def _month_sequence_sql(start: str, end: str) -> str:
    return f"sequence({start}, {end}, INTERVAL 1 MONTH)"


def unpaid_billing_cycles(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the unpaid billing cycles of training agreements, with payment attempt counts.

    Cycles run consecutively from the start of an agreement's latest version. A cycle is due if it
    began before the expiration date and ended before the run date. Payments never carry over.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    agreements_df = get_latest_agreements(warehouse).join(
        training_types(warehouse), "agreement_type_key"
    )
    cycles_started = "ceil(datediff(expires_at, day) / billing_cycle)"
    cycles_ended = f"floor(datediff({literal(rules.run_date)}, day) / billing_cycle)"
    schedules_df = written(
        with_terms(warehouse, join_calendar(warehouse, agreements_df, "start_date_key"))
        .filter(
            "agreement_id IS NOT NULL AND billing_cycle > 0 AND expires_at IS NOT NULL"
        )
        .selectExpr(
            "agreement_id",
            "day",
            "billing_cycle",
            f"int(least({cycles_started}, {cycles_ended})) AS due",
        )
    )
    cycle_number = "int(floor(datediff(responded_at, day) / billing_cycle)) + 1"
    invoiced_cycles_df = (
        join_lookup(invoices(warehouse), schedules_df, ["agreement_id"], "inner")
        .withColumn("cycle_number", expr(cycle_number))
        .filter("cycle_number BETWEEN 1 AND due")
        .groupBy("agreement_id", "cycle_number")
        .agg(
            expr("bool_or(is_payment) AS is_paid"),
            expr("count(DISTINCT responded_at) attempts"),
        )
    )
    return (
        schedules_df.filter("due > 0")
        .selectExpr("*", "explode(sequence(1, due)) AS cycle_number")
        .join(invoiced_cycles_df, ["agreement_id", "cycle_number"], "left")
        .filter("is_paid IS NOT TRUE")
        .selectExpr(
            "agreement_id",
            "cycle_number",
            "date_add(day, (cycle_number - 1) * billing_cycle) AS cycle_start",
            "date_add(day, cycle_number * billing_cycle - 1) AS cycle_end",
            "coalesce(attempts, 0) AS attempts",
        )
    )
