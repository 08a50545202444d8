"""Quarantine rows with invalid date keys, which would fail the load or be silently dropped."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clubmart.functions.dates import key_to_date
from clubmart.ingest.landing import Landing
from clubmart.measures.periods import join_calendar
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import resolve_work_dir
from clubmart.sources.schemas import SCHEMAS
from clubmart.sources.warehouse import Dirs, Warehouse

ROW_KEYS = {"club_events": "event_key", "agreements": "agreement_key"}
DATE_KEYS = {
    "club_events": ("start_time_key",),
    "agreements": ("sale_date_key", "start_date_key", "end_date_key"),
}

# The load joins these keys to the calendar; the others only have to be valid dates.
CALENDAR_KEYS = ("start_time_key", "sale_date_key")

_FAULTS_SCHEMA = (
    "faults array<struct<column_name: string, raw_value: bigint, reason: string>>"
)


def validate_date_keys(warehouse: Warehouse, table: str, path: str) -> Landing:
    """Split a table into valid and quarantined rows, listing date key errors in ``faults``."""
    df, check_exprs = warehouse.table(table), []
    for key in DATE_KEYS[table]:
        is_valid = f"{key_to_date(key)} IS NOT NULL"
        if key in CALENDAR_KEYS:
            df = join_calendar(warehouse, df, key, f"{key}_day", "left").drop(
                "first_day"
            )
            is_valid = f"{key}_day IS NOT NULL"
        reason = f"""CASE WHEN {is_valid} THEN NULL
                          WHEN {key} IS NULL THEN 'missing'
                          WHEN {key_to_date(key)} IS NULL THEN 'impossible'
                          ELSE 'off_calendar' END"""
        check_exprs.append(
            f"struct('{key}' AS column_name, {key} AS raw_value, {reason} AS reason)"
        )
    errors_expr = f"filter(array({', '.join(check_exprs)}), finding -> finding.reason IS NOT NULL)"
    schema = f"{SCHEMAS[table]}, {_FAULTS_SCHEMA}"
    landing = Landing(warehouse.spark, path, schema, is_sound="size(faults) = 0")
    landing.replace(df.selectExpr("*", f"{errors_expr} AS faults"))
    return landing


def date_key_quarantine(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Quarantine events and agreements with invalid date keys and return the validation errors.

    Returns one row per source row and invalid column. The reason is 'missing' (null), 'impossible'
    (not a valid date) or 'off_calendar' (a calendar join key with no match in the calendar).
    """
    warehouse = Warehouse(spark, data_dir, rules)
    base_dir = resolve_work_dir(spark, work_dir)
    error_dfs = [
        validate_date_keys(warehouse, table, f"{base_dir}/screened_{table}")
        .quarantine()
        .selectExpr(f"{row_key} AS row_key", "inline(faults)")
        for table, row_key in ROW_KEYS.items()
    ]
    return reduce(DataFrame.union, error_dfs).select(
        "column_name", "row_key", "raw_value", "reason"
    )
