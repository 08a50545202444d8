"""Fixed-memory profiling of source tables: sale value quantiles and hot keys."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.measures.sales import sales
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Number of intermediate groups that per-task sketches are merged into before the final merge.
MERGE_GROUPS = 1_000

MONITORED_KEYS = (
    ("activities", "customer_key"),
    ("relationships", "customer_key"),
    ("club_events", "location_key"),
    ("invoice_details", "agreement_id"),
)


def approx_sale_value_quantiles(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the p50, p90 and p99 training sale values per country, segment and year.

    Redelivered rows are deduplicated. ``sale_count`` is exact, and each quantile is an observed value.
    """
    group_cols = ("country", "segment", "year_number")
    dedup_cols = ("agreement_key", "customer_key", "location_key", "relationship_value")
    quantiles_sql = f"percentile_approx(relationship_value, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        sales(Warehouse(spark, data_dir, rules))
        .withColumn("year_number", expr("year(sale_date)"))
        .select(*group_cols, *dedup_cols)
        .distinct()
        .groupBy(*group_cols)
        .agg(expr("count(*) AS sale_count"), expr(f"{quantiles_sql} AS cuts"))
        .selectExpr(
            *group_cols,
            "sale_count",
            "cuts[0] AS p50",
            "cuts[1] AS p90",
            "cuts[2] AS p99",
        )
    )


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find all non-null values with a frequency of at least ``share``, and none below half of it.

    Each task builds one frequent-items sketch, sized to keep the frequency error below a tenth of
    ``share``. Only sketches are shuffled, and a two-stage merge avoids sending them all to one task.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    return (
        df.filter(f"{column} IS NOT NULL")
        .selectExpr(column, f"spark_partition_id() % {MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            expr("count(*) AS seen"),
            expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
        )
        # Group by a constant so empty partitions do not emit a sketch that cannot be merged.
        .groupBy(expr("true"))
        .agg(
            expr("sum(seen) AS total_rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "total_rows",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, estimated_rows)",
        )
        .filter(f"estimated_rows >= total_rows * {0.75 * share}D")
    )


def approx_dominant_accounts(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    share: float = 0.01,
) -> DataFrame:
    """Find hot keys in the source tables, such as catch-all members, clubs and agreements.

    Returns every key that accounts for at least ``share`` of a monitored column. These keys inflate
    the measures and cause join skew.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    hot_key_dfs = (
        find_frequent_values(warehouse.table(table), column, share).selectExpr(
            f"'{table}.{column}' AS source_column",
            "key_value",
            "total_rows",
            "estimated_rows",
        )
        for table, column in MONITORED_KEYS
    )
    return reduce(DataFrame.union, hot_key_dfs)
