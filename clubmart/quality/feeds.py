"""Source feed checks for orphaned foreign keys and late-arriving data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.measures.periods import is_late_arrival, join_calendar
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "activities.event_key": "club_events.event_key",
    "activities.customer_key": "club_members.customer_key",
    "relationships.customer_key": "club_members.customer_key",
    "club_events.location_key": "clubs.location_key",
    "relationships.location_key": "clubs.location_key",
    "relationships.agreement_key": "agreements.agreement_key",
    "invoice_details.agreement_id": "agreements.agreement_id",
    "agreements.agreement_type_key": "agreement_types.agreement_type_key",
    "agreements.current_status_key": "agreement_statuses.agreement_status_key",
}


def _get_foreign_key_values(warehouse: Warehouse) -> DataFrame:
    """Return child and parent key values tagged by foreign key index, scanning each table once."""
    stack_args_by_table: dict[str, list[str]] = {}
    for fk_index, (child, parent) in enumerate(FOREIGN_KEYS.items()):
        for qualified_name, is_child in ((child, "true"), (parent, "false")):
            table, column = qualified_name.split(".")
            stack_args_by_table.setdefault(table, []).append(
                f"{fk_index}, {column}, {is_child}"
            )
    key_dfs = (
        warehouse.table(table).selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link_number, key, refers)"
        )
        for table, stack_args in stack_args_by_table.items()
    )
    return reduce(DataFrame.union, key_dfs)


def source_orphan_keys(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each foreign key, count the null and orphaned rows that an inner join would drop.

    Child and parent keys share one aggregation, which pre-aggregates hot keys before the shuffle.
    """
    key_stats = (
        _get_foreign_key_values(Warehouse(spark, data_dir, rules))
        .groupBy("link_number", "key")
        .agg(expr("count_if(refers) AS uses"), expr("bool_and(refers) AS is_unknown"))
    )
    zero_counts = spark.range(0, len(FOREIGN_KEYS), numPartitions=1).selectExpr(
        "int(id) AS link_number", "0L AS uses"
    )
    fk_names = ", ".join(f"'{name}'" for name in FOREIGN_KEYS)
    return (
        key_stats.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("link_number")
        .agg(
            expr("sum(uses) AS total_rows"),
            expr("sum(if(key IS NULL, uses, 0)) AS null_rows"),
            expr("sum(if(key IS NOT NULL AND is_unknown, uses, 0)) AS orphan_rows"),
            expr("count_if(key IS NOT NULL AND is_unknown) AS orphan_keys"),
        )
        .selectExpr(f"array({fk_names})[link_number] AS link", "* EXCEPT (link_number)")
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Profile each feed's arrival delays and count rows that miss their month's initial load.

    The exact 99th percentile is computed from a histogram with one bucket per day of delay.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    events = warehouse.table("club_events").withColumnRenamed(
        "start_time_key", "day_key"
    )
    event_days = events.select("event_key", "day_key")
    feeds = {
        "club_events": events,
        "activities": warehouse.table("activities").join(event_days, "event_key"),
        "agreements": warehouse.table("agreements").withColumnRenamed(
            "sale_date_key", "day_key"
        ),
    }
    arrival_dfs = (
        df.selectExpr(f"'{name}' AS source_table", "day_key", "loaded_at")
        for name, df in feeds.items()
    )
    partition_clause = "PARTITION BY source_table, first_day"
    return (
        join_calendar(warehouse, reduce(DataFrame.union, arrival_dfs), "day_key")
        .groupBy("source_table", "first_day", expr("datediff(loaded_at, day) AS delay"))
        .agg(
            expr("count(*) AS arrivals"),
            expr(f"count_if({is_late_arrival(rules)}) AS late"),
        )
        .selectExpr(
            "*",
            f"sum(arrivals) OVER ({partition_clause} ORDER BY delay) AS so_far",
            f"sum(arrivals) OVER ({partition_clause}) AS total",
        )
        .groupBy("source_table", "first_day")
        .agg(
            expr("sum(arrivals) AS row_count"),
            expr("sum(late) AS late_rows"),
            expr("min(if(so_far * 100 >= total * 99, delay, NULL)) AS p99_delay_days"),
            expr("max(delay) AS max_delay_days"),
        )
    )
