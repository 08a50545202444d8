"""Mart checks for key integrity, measure consistency and gaps in history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import last_full_month, month_index
from clubmart.operators.joins import join_lookup
from clubmart.plans.runlog import COMPLETED
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import resolve_work_dir
from clubmart.sources.schemas import MAX_CLUB_NUMBER_LENGTH, build_mart_schema
from clubmart.sources.tables import VersionedTable
from clubmart.sources.warehouse import Dirs, Warehouse

# Maps each rule to its violation predicate. A predicate that evaluates to null is not a violation.
INTEGRITY_RULES = {
    "repeated_key": "key_repeats",
    "unknown_club": "location_key IS NOT NULL AND has_club IS NULL",
    "null_grain": "location_key IS NULL OR first_day IS NULL",
    "repeated_grain": "grain_repeats",
    "long_number": f"length(club_number) > {MAX_CLUB_NUMBER_LENGTH}",
    "wrong_last_day": "last_day != last_day(first_day)",
    "showed_above_scheduled": "showed > scheduled OR showed_ppv > scheduled_ppv",
    "wrong_total": """
        total_agreements != bigint(new_from_fc) + new_not_from_fc + renewed
        OR total_agreements_ppv != bigint(new_from_fc_ppv) + new_not_from_fc_ppv + renewed_ppv""",
}


def _flag_duplicates(
    df: DataFrame, mart: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    flagged_keys = (
        mart.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(expr(f"count(*) > 1 AS {flag_column}"))
    )
    return join_lookup(df, flagged_keys.filter(flag_column), keys)


def find_integrity_violations(mart: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return each mart row once per rule it violates, tagged with ``rule_name``."""
    df = mart.join(
        clubs.selectExpr("location_key", "true AS has_club"), "location_key", "left"
    )
    df = _flag_duplicates(df, mart, ["mart_key"], "key_repeats")
    df = _flag_duplicates(df, mart, ["location_key", "first_day"], "grain_repeats")
    violation_exprs = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in INTEGRITY_RULES.items()
    )
    return df.selectExpr(
        *mart.columns, f"explode(array({violation_exprs})) AS rule_name"
    ).filter("rule_name IS NOT NULL")


def mart_integrity_check(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Write out stored mart rows that violate a key or arithmetic rule and return counts per rule.

    Parquet does not enforce keys, so this check replaces database constraints. The result has one
    row per rule in ``INTEGRITY_RULES``, with the smallest violating key as an example.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    violations_table = VersionedTable(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/violations",
        f"{build_mart_schema()}, rule_name string",
    )
    mart = warehouse.table("stored_mart")
    clubs = warehouse.table("clubs")
    violations_table.replace(find_integrity_violations(mart, clubs))
    rule_names = ", ".join(f"'{name}'" for name in INTEGRITY_RULES)
    return (
        spark.sql(
            f"SELECT explode(array({rule_names})) AS rule_name, bigint(NULL) AS mart_key"
        )
        .union(violations_table.read().select("rule_name", "mart_key"))
        .groupBy("rule_name")
        .agg(
            expr("count(mart_key) AS violations"),
            expr("min(mart_key) AS first_mart_key"),
        )
    )


def mart_missing_months(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find gaps between each club's stored months. The load never backfills these."""
    return (
        Warehouse(spark, data_dir, rules)
        .table("stored_mart")
        .select("location_key", "first_day")
        .dropna()
        .distinct()
        .selectExpr(
            "*",
            "lag(first_day) OVER (PARTITION BY location_key ORDER BY first_day) AS earlier",
        )
        .selectExpr(
            "location_key",
            "add_months(earlier, 1) AS gap_start",
            "add_months(first_day, -1) AS gap_end",
            f"{month_index('first_day')} - {month_index('earlier')} - 1 AS missing_months",
        )
        .filter("missing_months > 0")
    )


def mart_provenance_audit(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count mart rows per month by whether a completed load inserted them on schedule.

    ``finding`` is the first matching case: the inserting run is not in the log, the run did not
    complete, the row is missing a date, or it was created before or after its month's load window.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    runs = warehouse.table("load_runs").selectExpr(
        "log_key AS created_by", f"load_status <=> '{COMPLETED}' AS completed"
    )
    expected_month = last_full_month(f"date_sub(created_on, {rules.settlement_days})")
    finding_expr = f"""
        CASE WHEN completed IS NULL THEN 'unknown_run'
             WHEN NOT completed THEN 'unfinished_run'
             WHEN first_day IS NULL OR created_on IS NULL THEN 'undated'
             WHEN first_day > {expected_month} THEN 'too_early'
             WHEN first_day < {expected_month} THEN 'backfilled'
             ELSE 'on_time' END AS finding"""
    return (
        warehouse.table("stored_mart")
        .groupBy("first_day", "created_by", expr("to_date(created_date) AS created_on"))
        .agg(expr("count(*) AS inserted"), expr("min(mart_key) AS mart_key"))
        .join(runs, "created_by", "left")
        .groupBy("first_day", expr(finding_expr))
        .agg(
            expr("sum(inserted) AS mart_rows"), expr("min(mart_key) AS first_mart_key")
        )
    )
