"""Multi-touch attribution across all event types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.text import literal
from clubmart.measures.members import counted_members
from clubmart.measures.periods import join_calendar
from clubmart.measures.sales import sales
from clubmart.operators.joins import join_lookup
from clubmart.operators.markov import absorption_probabilities
from clubmart.operators.sequences import Sequences
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse


def journey_steps(warehouse: Warehouse) -> DataFrame:
    """Return the distinct events each eligible member attended up to their first training sale."""
    rules = warehouse.rules
    events_df = warehouse.table("club_events").filter("event_type_key IS NOT NULL")
    first_sales_df = (
        sales(warehouse)
        .groupBy("customer_key")
        .agg(expr("min(sale_date) AS first_sale"))
    )
    members_df = counted_members(warehouse).join(first_sales_df, "customer_key", "left")
    attended_df = (
        warehouse.table("activities")
        .filter(
            f"current_status_key = {rules.showed_status} AND customer_key IS NOT NULL"
        )
        .join(join_calendar(warehouse, events_df, "start_time_key"), "event_key")
    )
    return (
        join_lookup(attended_df, members_df, ["customer_key"], "inner")
        .filter(f"day <= coalesce(first_sale, {literal(rules.run_date)})")
        .selectExpr(
            "customer_key",
            "day",
            "event_key",
            "event_type_key",
            "first_sale IS NOT NULL AS bought",
        )
        .distinct()
    )


def journey_purchase_probability(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the probability that a journey from each event type ends in a training sale.

    All member journeys are pooled into a Markov chain whose states are event types.
    """
    # Order each journey in reverse so that the lagged value is the chronologically next event.
    reverse_ranked_df = journey_steps(Warehouse(spark, data_dir, rules)).selectExpr(
        "*", "~unix_date(day) AS day_rank", "~event_key AS event_rank"
    )
    transitions_df = (
        Sequences.of(reverse_ranked_df, "customer_key", ["day_rank", "event_rank"])
        .scan({"next_state": "event_type_key"})
        .rows.selectExpr("event_type_key AS state", "next_state", "bought AS succeeds")
        .groupBy("state", "next_state", "succeeds")
        .agg(expr("count(*) AS steps"))
    )
    return absorption_probabilities(transitions_df).selectExpr(
        "state AS event_type_key",
        "steps AS step_count",
        "probability AS purchase_probability",
    )
