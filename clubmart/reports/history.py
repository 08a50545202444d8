"""Shared helpers for reading mart history in reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clubmart.sources.schemas import MEASURE_COLUMNS
from clubmart.sources.warehouse import Warehouse


def get_latest_club_months(warehouse: Warehouse) -> DataFrame:
    """Return the measures for each stored club-month, deduplicated to the last inserted row.

    Each club has one row per month, so window partitions over a club's history stay small.
    """
    return (
        warehouse.table("stored_mart")
        .filter("location_key IS NOT NULL AND first_day IS NOT NULL")
        .groupBy("location_key", "first_day")
        .agg(*(expr(f"max_by({name}, mart_key) AS {name}") for name in MEASURE_COLUMNS))
    )


def sum_segments_sql(measure: str) -> str:
    """Return SQL that sums a measure's standard and pay-per-visit columns, treating nulls as 0."""
    return f"(coalesce({measure}, 0L) + coalesce({measure}_ppv, 0L))"
