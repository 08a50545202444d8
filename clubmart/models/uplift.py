"""Estimate incremental training sales from consultations by exact matching on covariates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.text import literal
from clubmart.measures.members import counted_members
from clubmart.measures.periods import join_calendar
from clubmart.measures.sales import sales, selling_clubs
from clubmart.operators.joins import join_lookup
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import written
from clubmart.sources.warehouse import Dirs, Warehouse

# Half the width of a 95% confidence interval, in standard errors.
_Z_SCORE_95 = 1.96


def comparison_cases(warehouse: Warehouse) -> DataFrame:
    """Return treated and control visits to selling clubs by members with no prior training sale.

    A member is treated (``consulted``) once, at their first attended consultation. Before that,
    their first visit of each month is a control, unless that consultation follows within the
    conversion window. Visits whose conversion window is still open are excluded.
    """
    rules = warehouse.rules
    events = warehouse.table("club_events").filter("deleted_at IS NULL")
    first_sales = (
        sales(warehouse)
        .groupBy("customer_key")
        .agg(expr("min(sale_date) AS first_sale"))
    )
    visit_struct = "struct(day, location_key)"
    is_consultation = f"event_type_key = {rules.consultation_type}"
    is_conversion = f"(datediff(first_sale, day) <= {rules.conversion_days})"
    cutoff_date = rules.days_ago(rules.conversion_days)
    return (
        warehouse.table("activities")
        .filter(f"current_status_key = {rules.showed_status}")
        .join(join_calendar(warehouse, events, "start_time_key"), "event_key")
        .groupBy("customer_key", "first_day")
        .agg(
            expr(f"min({visit_struct}) AS attendance"),
            expr(f"min(if({is_consultation}, {visit_struct}, NULL)) AS consultation"),
        )
        .selectExpr(
            "*",
            "min(consultation.day) OVER (PARTITION BY customer_key) AS consulted_on",
        )
        .selectExpr("*", "(consultation.day = consulted_on) IS TRUE AS consulted")
        .withColumn("occasion", expr("if(consulted, consultation, attendance)"))
        .select("customer_key", "consulted", "consulted_on", "occasion.*")
        .filter(
            f"consulted OR (datediff(consulted_on, day) > {rules.conversion_days}) IS NOT FALSE"
        )
        .join(counted_members(warehouse), "customer_key")
        .join(first_sales, "customer_key", "left")
        .filter(f"day <= least(first_sale, {literal(cutoff_date)})")
        .join(selling_clubs(warehouse), "location_key", "left_semi")
        .withColumn("bought", expr(f"{is_conversion} IS TRUE"))
    )


def consultation_uplift(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the uplift in first training purchases from a first consultation, per segment.

    Consulted members are matched to controls on member type, club and year. ``matched`` counts the
    ``consulted`` members that have controls; ``uplift`` is their purchase rate minus the control
    rate, and ``extra_buyers`` is that difference as a member count.

    The estimate is biased upwards: members self-select into consultations, so unobserved interest
    is a confounder, and control selection looks ahead to exclude members about to be consulted.
    A member can be a control in many months, so standard errors are clustered by member.
    """
    strata_cols = ["segment", "current_type_key", "location_key", "year"]
    warehouse = Warehouse(spark, data_dir, rules)
    samples = comparison_cases(warehouse).withColumn("year", expr("year(day)"))
    samples = written(
        samples.select(*strata_cols, "customer_key", "consulted", "bought")
    )
    strata_stats = samples.groupBy(*strata_cols).agg(
        expr("avg(if(consulted, NULL, int(bought))) AS expected"),
        expr("try_divide(count_if(consulted), count_if(NOT consulted)) AS peer_weight"),
    )
    # A member's influence on the estimate is the sum of weighted residuals over their visits.
    member_stats = (
        join_lookup(samples, strata_stats, strata_cols, "inner")
        .groupBy("segment", "customer_key")
        .agg(
            expr("count_if(consulted) AS consulted"),
            expr("count_if(consulted AND expected IS NOT NULL) AS matched"),
            expr("count_if(consulted AND expected IS NOT NULL AND bought) AS buyers"),
            expr("sum(if(consulted, expected, NULL)) AS expected_buyers"),
            expr(
                "sum((int(bought) - expected) * if(consulted, 1, -peer_weight)) AS residual"
            ),
        )
    )
    sum_cols = ("consulted", "matched", "buyers", "expected_buyers")
    variance = """greatest(squares - 2 * uplift * products + uplift * uplift * matched, 0)
                  / pow(nullif(matched, 0), 2)"""
    return (
        member_stats.groupBy("segment")
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in sum_cols),
            expr("sum(residual * residual) AS squares"),
            expr("sum(residual * matched) AS products"),
        )
        .selectExpr(
            "*",
            "buyers - expected_buyers AS extra_buyers",
            "try_divide(buyers, matched) AS purchase_rate",
            "try_divide(expected_buyers, matched) AS peer_rate",
        )
        .selectExpr(
            "*", "purchase_rate - peer_rate AS uplift", f"sqrt({variance}) AS error"
        )
        .selectExpr(
            "* EXCEPT (squares, products, error)",
            f"uplift - {_Z_SCORE_95} * error AS uplift_low",
            f"uplift + {_Z_SCORE_95} * error AS uplift_high",
        )
    )
