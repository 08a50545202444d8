"""Club-level demand forecasting and clustering based on mart history."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from clubmart.functions.dates import month_index
from clubmart.functions.text import literal
from clubmart.reports.history import sum_segments_sql, get_latest_club_months
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import checkpoint_dataframe
from clubmart.sources.warehouse import Dirs, Warehouse

# Exponential decay for a club's level: each month's weight relative to the following month.
LEVEL_DECAY = 0.85

# Pseudocount of consultations that shrinks each month's seasonal factor towards 1.
SEASON_PRIOR = 20

PEER_FEATURES = ("volume", "show_rate", "close_rate", "ppv_share")

# A single k-means run can converge to a poor local optimum, such as a cluster of one outlier club.
CLUSTERING_STARTS = 3


def _with_seasonal_factor(df: DataFrame, seasonal_factors: DataFrame) -> DataFrame:
    """Add the seasonal factor for each row's month; the broadcast lookup has at most 12 rows."""
    joined = df.join(
        broadcast(seasonal_factors), expr("month(first_day) = month_of_year"), "left"
    )
    return joined.selectExpr(*df.columns, "coalesce(factor, 1) AS season")


def consultation_demand_forecast(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    first_month: date | None = None,
    months: int = 3,
    min_history: int = 6,
) -> DataFrame:
    """Forecast scheduled consultations per club, alongside a last-value baseline and actuals.

    A forecast is the club's level times the chain-wide seasonal factor, both estimated from months
    before ``first_month``. The level is an exponentially weighted average of the club's available
    months, with outliers capped at three Poisson standard deviations above its median. By default,
    the forecast covers the months just before the run date's month, to allow backtesting.
    """
    first_month = first_month or rules.months_ago(months)
    observed = (
        get_latest_club_months(Warehouse(spark, data_dir, rules))
        .select("location_key", "first_day", "scheduled")
        .filter("scheduled IS NOT NULL")
    )
    club_window = "OVER (PARTITION BY location_key)"
    history = (
        observed.filter(f"first_day < {literal(first_month)}")
        .selectExpr("*", f"greatest(median(scheduled) {club_window}, 0) AS usual")
        .selectExpr(
            "*", "least(greatest(scheduled, 0), usual + 3 * sqrt(usual + 1)) AS demand"
        )
        .selectExpr(
            "*",
            f"avg(demand) {club_window} AS average",
            f"max(first_day) {club_window} AS latest",
        )
    )
    seasonal_factors = history.groupBy(expr("month(first_day) AS month_of_year")).agg(
        expr(
            f"(sum(demand) + {SEASON_PRIOR}) / (sum(average) + {SEASON_PRIOR}) AS factor"
        )
    )
    weight = f"pow({LEVEL_DECAY}, {month_index('latest')} - {month_index('first_day')})"
    forecast_months = (
        _with_seasonal_factor(history, seasonal_factors)
        .groupBy("location_key")
        .agg(
            expr(f"sum({weight} * demand) / sum({weight} * season) AS level"),
            expr("max_by(scheduled, first_day) AS naive"),
            expr("count(*) AS known_months"),
        )
        .filter(f"known_months >= {min_history:d}")
        .selectExpr("*", f"explode(sequence(0, {months - 1:d})) AS step")
        .withColumn("first_day", expr(f"add_months({literal(first_month)}, step)"))
    )
    actuals = observed.filter(f"first_day >= {literal(first_month)}")
    return (
        _with_seasonal_factor(forecast_months, seasonal_factors)
        .join(actuals, ["location_key", "first_day"], "left")
        .selectExpr(
            "location_key",
            "first_day",
            "rint(level * season * 1000) / 1000 AS forecast",
            "naive",
            "scheduled AS actual",
        )
    )


def club_peer_groups(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES, groups: int = 5
) -> DataFrame:
    """Cluster clubs by standardised volume, show rate, close rate and pay-per-visit share.

    Uses k-means to group similar clubs for benchmarking; cluster IDs are arbitrary. Clubs with no
    attended consultations are excluded.
    """
    profiles = checkpoint_dataframe(
        get_latest_club_months(Warehouse(spark, data_dir, rules))
        .groupBy("location_key")
        .agg(
            expr("count(*) AS months"),
            expr(f"sum({sum_segments_sql('scheduled')}) AS booked"),
            expr(f"sum({sum_segments_sql('showed')}) AS attended"),
            expr(f"sum({sum_segments_sql('new_from_fc')}) AS sold"),
            expr("coalesce(sum(scheduled_ppv), 0) AS booked_ppv"),
        )
        .filter("booked > 0 AND attended > 0")
        .selectExpr(
            "location_key",
            "ln(1 + booked / months) AS volume",
            "attended / booked AS show_rate",
            "sold / attended AS close_rate",
            "booked_ppv / booked AS ppv_share",
        )
    )
    if len(profiles.select(*PEER_FEATURES).distinct().take(2)) < 2:
        return profiles.selectExpr("*", "0 AS peer_group")
    features = VectorAssembler(
        inputCols=list(PEER_FEATURES), outputCol="traits"
    ).transform(profiles)
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled_features = scaler.fit(features).transform(features)
    kmeans = KMeans(k=groups, predictionCol="peer_group", maxIter=100, tol=0.01)
    models = (
        kmeans.setSeed(seed).fit(scaled_features) for seed in range(CLUSTERING_STARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_features).select(*profiles.columns, "peer_group")
