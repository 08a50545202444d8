"""Propensity models for consultation attendance and conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.journeys.conversion import with_purchase_flag
from clubmart.measures.consultations import bookings, dated_consultations
from clubmart.measures.members import counted_members
from clubmart.measures.sales import selling_clubs
from clubmart.models.scoring import PropensityModel, with_target_encoding
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import checkpoint_dataframe
from clubmart.sources.warehouse import Dirs, Warehouse

_BOOKING_COLUMNS = (
    "event_key",
    "customer_key",
    "location_key",
    "day",
    "current_type_key",
)

SHOW_MODEL = PropensityModel(
    name="show_model",
    key=("event_key", "customer_key"),
    label="showed",
    categories=("current_type_key", "is_weekend"),
    numbers=("customer_key_record", "location_key_record"),
    holdout_months=7,
)

CONVERSION_MODEL = PropensityModel(
    name="conversion_model",
    key=("event_key", "customer_key"),
    label="bought",
    categories=("current_type_key", "club_sells"),
    numbers=("customer_key_record", "location_key_record"),
    holdout_months=7,
    pending_months=1,
    gap_months=1,
)


def _with_target_encodings(
    samples: DataFrame, label_col: str, known_after_days: int
) -> DataFrame:
    samples = checkpoint_dataframe(samples)
    df = with_target_encoding(
        samples, samples, "customer_key", label_col, known_after_days, prior_cases=2
    )
    return with_target_encoding(
        df, samples, "location_key", label_col, known_after_days, prior_cases=10
    )


def show_cases(warehouse: Warehouse) -> DataFrame:
    """Build a sample per known member's consultation booking, with features as of the prior day."""
    samples = (
        bookings(warehouse)
        .join(dated_consultations(warehouse), "event_key")
        .join(warehouse.table("club_members"), "customer_key")
        .groupBy(*_BOOKING_COLUMNS)
        .agg(expr("bool_or(showed) AS showed"))
        .withColumn("is_weekend", expr("weekday(day) >= 5"))
    )
    return _with_target_encodings(samples, "showed", known_after_days=1)


def conversion_cases(warehouse: Warehouse) -> DataFrame:
    """Build a sample per counted member and attended consultation.

    To avoid target leakage, features exclude sales on or after the consultation date.
    """
    rules = warehouse.rules
    events = dated_consultations(warehouse).join(
        selling_clubs(warehouse), "location_key", "left"
    )
    attended = (
        warehouse.table("activities")
        .filter(f"current_status_key = {rules.showed_status}")
        .join(events, "event_key")
        .join(counted_members(warehouse), "customer_key")
        .selectExpr(*_BOOKING_COLUMNS, "country IS NOT NULL AS club_sells")
        .distinct()
    )
    samples = with_purchase_flag(warehouse, attended)
    return _with_target_encodings(
        samples, "bought", known_after_days=rules.conversion_days + 1
    )


def consultation_show_model(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Train, save and apply a model predicting whether a member attends a booked consultation.

    Returns one scored row per booking in the holdout period, with its label. Features are member
    type, a weekend flag, and the attendance history of the member and the club.
    """
    samples = show_cases(Warehouse(spark, data_dir, rules))
    return SHOW_MODEL.fit_and_score(samples, rules, work_dir)


def consultation_conversion_model(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Train, save and apply a model predicting a training sale after an attended consultation.

    Returns one scored row per attendance in the holdout period, with its label. Features are member
    type, whether the club's sales are counted, and the conversion history of the member and club.
    """
    samples = conversion_cases(Warehouse(spark, data_dir, rules))
    return CONVERSION_MODEL.fit_and_score(samples, rules, work_dir)
