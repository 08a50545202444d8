"""Calendar joins, settled months and the mart's club-month spine."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import truncate_to_month
from clubmart.functions.text import matches_any_name, literal
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse


def join_calendar(
    warehouse: Warehouse,
    df: DataFrame,
    date_key_col: str,
    date_col: str = "day",
    how: str = "inner",
) -> DataFrame:
    """Join the calendar on ``date_key_col``, adding ``date_col`` and its month as ``first_day``.

    Unmatched rows are dropped, or kept with nulls if ``how`` is ``"left"``.
    """
    calendar = warehouse.table("calendar_days").selectExpr(
        f"date_id AS {date_key_col}",
        f"calendar_date AS {date_col}",
        "first_day_of_month AS first_day",
    )
    return df.join(calendar, date_key_col, how)


def is_late_arrival(rules: Rules) -> str:
    """Return a SQL predicate for a ``loaded_at`` after the initial load of month ``first_day``."""
    return f"(datediff(loaded_at, last_day(first_day)) > {rules.settlement_days})"


def _reported_months(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.table("calendar_days")
        .selectExpr("first_day_of_month AS first_day", "last_day_of_month AS last_day")
        .filter(f"first_day >= {literal(warehouse.rules.history_start)}")
        .distinct()
    )


def settled_months(warehouse: Warehouse) -> DataFrame:
    """Return the months that are old enough to be loaded on the run date."""
    cutoff = literal(warehouse.rules.settled_through)
    return _reported_months(warehouse).filter(f"last_day <= {cutoff}")


def latest_settled_month(warehouse: Warehouse) -> date | None:
    """Return the month to load on the run date, or None if no month has settled."""
    return settled_months(warehouse).agg(expr("max(first_day)")).first()[0]


def spine(
    warehouse: Warehouse,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Pair reported clubs with each settled month in the range that starts while they are open.

    Months are exploded from each club row to avoid shuffling or cross joining the clubs.
    """
    rules = warehouse.rules
    is_reported_foreign = matches_any_name(
        "country", *rules.reported_foreign_countries, loose=rules.loose_text
    )
    is_reported_brand = matches_any_name(
        "brand", rules.reported_brand, loose=rules.loose_text
    )
    start = truncate_to_month(literal(first_month or rules.history_start))
    end = f"least(close_date, {literal(min(last_month or rules.run_date, rules.run_date))})"
    return (
        warehouse.table("clubs")
        .filter(
            f"({is_reported_foreign} OR is_domestic = 1) AND {is_reported_brand} AND is_test_club = 0"
        )
        .selectExpr(
            "location_key",
            "location_id AS club_number",
            f"""explode(if({start} <= {end}, sequence({start}, {end}, INTERVAL 1 MONTH), NULL))
                AS first_day""",
        )
        .join(settled_months(warehouse), "first_day")
        .select("location_key", "club_number", "first_day", "last_day")
    )


def settled_month(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest month eligible for loading as of each calendar day.

    The month's bounds are null on days before the first month of the history has settled.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    months = _reported_months(warehouse).agg(expr("collect_set(first_day)")).scalar()
    is_settled = f"datediff(run_date, last_day(month)) >= {rules.settlement_days}"
    return (
        warehouse.table("calendar_days")
        .select(expr("calendar_date AS run_date"), months.alias("months"))
        .selectExpr(
            "run_date", f"array_max(filter(months, month -> {is_settled})) AS first_day"
        )
        .selectExpr("*", "last_day(first_day) AS last_day")
    )


def club_month_spine(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the mart's spine: each reported club with each settled month up to its close date.

    A club is reported if it is domestic or in a reported foreign country, has the reported brand
    and is not a test club. Clubs have no opening date, so all begin at ``rules.history_start``.
    """
    return spine(Warehouse(spark, data_dir, rules))
