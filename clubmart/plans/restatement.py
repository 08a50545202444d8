"""Restatement of the mart's history.

The monthly load never resets a measure that no longer has any source rows. A restatement does,
and records its changes in a change log.
"""

from pyspark.sql import DataFrame, SparkSession

from clubmart.operators.joins import join_lookup
from clubmart.plans.rows import (
    CLUB_MONTH,
    COUNTED_COLUMNS,
    fresh_measures,
    parse_measure_column,
    with_totals,
    select_with_overrides,
)
from clubmart.plans.store import MartStore, get_or_create_store
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import cached
from clubmart.sources.tables import VersionedTable
from clubmart.sources.warehouse import Dirs, Warehouse

CHANGE_SCHEMA = """
    mart_key bigint, segment string, measure_name string, location_key bigint, first_day date,
    stored_value int, fresh_value int, unmatched boolean"""


def restate(warehouse: Warehouse, store: MartStore) -> DataFrame:
    """Recompute every club-month, publish the mart and return the persisted change log."""
    change_log = VersionedTable(
        warehouse.spark, f"{store.root}/restatement", CHANGE_SCHEMA
    )
    base_version = store.mart.version()
    mart_df = store.mart.read(base_version)
    has_club_month = "location_key IS NOT NULL AND first_day IS NOT NULL"
    overrides = {name: f"coalesce(fresh_{name}, 0)" for name in COUNTED_COLUMNS}
    with (
        fresh_measures(warehouse) as measures_df,
        cached(
            join_lookup(mart_df.filter(has_club_month), measures_df, CLUB_MONTH)
        ) as comparison_df,
    ):
        change_log.replace(_compute_changes(comparison_df))
        restated_df = with_totals(
            select_with_overrides(comparison_df, mart_df.columns, overrides)
        )
        store.publish(
            store.mart.stage(
                restated_df.union(mart_df.filter(f"NOT ({has_club_month})")),
                base_version,
            )
        )
    return change_log.read()


def _compute_changes(comparison_df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        "'{}', '{}', {name}, fresh_{name}".format(
            *parse_measure_column(name), name=name
        )
        for name in COUNTED_COLUMNS
    )
    aliases = "(segment, measure_name, stored_value, counted)"
    return (
        comparison_df.selectExpr(
            "mart_key",
            *CLUB_MONTH,
            f"stack({len(COUNTED_COLUMNS)}, {stack_args}) AS {aliases}",
        )
        .selectExpr(
            "*", "coalesce(counted, 0) AS fresh_value", "counted IS NULL AS unmatched"
        )
        .filter("stored_value IS DISTINCT FROM fresh_value")
    )


def mart_restatement(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Restate the stored mart and return the changed measures.

    Returns one row per mart row, segment and measure whose stored value was null or incorrect.
    ``unmatched`` flags stale measures with no remaining source rows, which a regular load would
    never correct.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    return restate(warehouse, get_or_create_store(warehouse, work_dir))
