"""Management reports on the mart: totals, trends, rankings and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import month_index
from clubmart.reports.history import sum_segments_sql, get_latest_club_months
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse

_SUMMED_MEASURES = ("scheduled", "showed", "new_from_fc", "total_agreements")


def _aggregate_by_club_year(warehouse: Warehouse) -> DataFrame:
    return (
        get_latest_club_months(warehouse)
        .groupBy("location_key", expr("year(first_day) AS year_number"))
        .agg(
            *(
                expr(f"sum({sum_segments_sql(name)}) AS {name}")
                for name in _SUMMED_MEASURES
            )
        )
        .join(
            warehouse.table("clubs").select("location_key", "country"),
            "location_key",
            "left",
        )
    )


def kpi_rollup(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute yearly totals and rates per club, rolled up by country, by year and overall.

    Measures cover both segments. ``show_rate`` is showed / scheduled and ``close_rate`` is same-day
    agreements / showed. ``rollup_level`` distinguishes subtotals from rows with a null country.
    """
    rollup_level_sql = """CASE WHEN grouping(location_key) = 0 THEN 'club'
                    WHEN grouping(country) = 0 THEN 'country'
                    WHEN grouping(year_number) = 0 THEN 'year'
                    ELSE 'all' END AS rollup_level"""
    rollup_cols = ("year_number", "country", "location_key")
    return (
        _aggregate_by_club_year(Warehouse(spark, data_dir, rules))
        .rollup(*rollup_cols)
        .agg(
            expr(rollup_level_sql),
            *(expr(f"sum({name}) AS {name}") for name in _SUMMED_MEASURES),
        )
        .selectExpr(
            "rollup_level",
            *rollup_cols,
            *_SUMMED_MEASURES,
            "try_divide(showed, scheduled) AS show_rate",
            "try_divide(new_from_fc, showed) AS close_rate",
        )
    )


def club_kpi_trends(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly agreements per club with prior-month, prior-year and running totals.

    Comparisons use calendar months rather than row offsets, so a missing month yields null instead
    of falling back to an older row.
    """

    def window_sum_sql(max_lag: int, min_lag: int) -> str:
        return f"""sum(agreements) OVER (PARTITION BY location_key ORDER BY month_number
                                         RANGE BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING)"""

    return (
        get_latest_club_months(Warehouse(spark, data_dir, rules))
        .selectExpr(
            "*",
            f"{sum_segments_sql('total_agreements')} AS agreements",
            f"{month_index('first_day')} AS month_number",
        )
        .selectExpr(
            "location_key",
            "first_day",
            "agreements",
            f"{window_sum_sql(1, 1)} AS prior_month",
            f"{window_sum_sql(12, 12)} AS prior_year",
            f"{window_sum_sql(11, 0)} AS trailing_12",
            """sum(agreements) OVER (PARTITION BY location_key, year(first_day) ORDER BY first_day)
               AS year_to_date""",
        )
        .selectExpr(
            "*", "try_divide(agreements - prior_year, prior_year) AS yearly_growth"
        )
    )


def club_leaderboard(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    places: int = 10,
    min_showed: int = 10,
) -> DataFrame:
    """Return the top clubs per country and year by same-day close rate on attended consultations.

    The filter on ``place`` lets Spark apply a per-task top-N limit before the shuffle, so no single
    task receives all the clubs of a large country.
    """
    order_by_sql = "ORDER BY close_rate DESC, showed DESC, location_key"
    return (
        _aggregate_by_club_year(Warehouse(spark, data_dir, rules))
        .filter(f"showed >= {min_showed:d}")
        .withColumn("close_rate", expr("try_divide(new_from_fc, showed)"))
        .selectExpr(
            "year_number",
            "country",
            f"row_number() OVER (PARTITION BY year_number, country {order_by_sql}) AS place",
            "location_key",
            "showed",
            "new_from_fc",
            "close_rate",
        )
        .filter(f"place <= {places:d}")
    )


def club_month_anomalies(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    min_months: int = 12,
    max_score: float = 4,
) -> DataFrame:
    """Find club-months whose scheduled consultation count is an outlier for that club.

    Scores use the median and median absolute deviation (MAD), so outliers do not skew the baseline.
    """
    club_window = "OVER (PARTITION BY location_key)"
    return (
        get_latest_club_months(Warehouse(spark, data_dir, rules))
        .select("location_key", "first_day", "scheduled")
        .filter("scheduled IS NOT NULL")
        .selectExpr(
            "*",
            f"count(*) {club_window} AS months",
            f"median(scheduled) {club_window} AS usual",
        )
        .filter(f"months >= {min_months:d}")
        .selectExpr(
            "*", f"greatest(median(abs(scheduled - usual)) {club_window}, 1) AS spread"
        )
        .selectExpr("* EXCEPT (months)", "(scheduled - usual) / spread AS score")
        .filter(f"abs(score) > {max_score}")
    )
