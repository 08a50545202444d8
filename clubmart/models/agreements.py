"""Early cancellation and renewal propensity models for personal-training agreements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import key_to_date
from clubmart.measures.payments import cancellations
from clubmart.measures.periods import join_calendar
from clubmart.measures.sales import training_types
from clubmart.models.scoring import PropensityModel
from clubmart.retention.renewals import get_member_agreements
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse

EARLY_CANCELLATION_DAYS = 90

CANCELLATION_MODEL = PropensityModel(
    name="cancellation_model",
    key=("agreement_id",),
    label="cancelled",
    categories=("renew_type", "bills_often", "is_long_term"),
    numbers=(),
    holdout_months=10,
    pending_months=3,
    gap_months=3,
)

RENEWAL_MODEL = PropensityModel(
    name="renewal_model",
    key=("customer_key", "agreement_id"),
    label="followed",
    categories=("was_cancelled", "renew_type", "current_type_key"),
    numbers=("loyalty",),
    holdout_months=10,
    pending_months=2,
    gap_months=3,
)


def cancellation_cases(warehouse: Warehouse) -> DataFrame:
    """Build a sample per training agreement as of its sale date, using only its first version."""
    term_cols = (
        "agreement_type_key",
        "sale_date_key",
        "start_date_key",
        "end_date_key",
        "renew_type",
        "billing_cycle",
    )
    first_versions = (
        warehouse.table("agreements")
        .filter("agreement_id IS NOT NULL")
        .groupBy("agreement_id")
        .agg(*(expr(f"min_by({name}, agreement_key) AS {name}") for name in term_cols))
        .join(training_types(warehouse), "agreement_type_key")
    )
    term_days = (
        f"datediff({key_to_date('end_date_key')}, {key_to_date('start_date_key')})"
    )
    return (
        join_calendar(warehouse, first_versions, "sale_date_key")
        .join(cancellations(warehouse), "agreement_id", "left")
        .selectExpr(
            "*",
            f"(datediff(cancelled_at, day) <= {EARLY_CANCELLATION_DAYS}) IS TRUE AS cancelled",
            "billing_cycle < 28 AS bills_often",
            f"{term_days} >= 360 AS is_long_term",
        )
    )


def renewal_cases(warehouse: Warehouse) -> DataFrame:
    """Build a sample per member and agreement as of expiration; features ignore later purchases."""
    return get_member_agreements(warehouse).selectExpr(
        "*",
        "to_date(expires_at) AS day",
        "cancelled_at IS NOT NULL AS was_cancelled",
        "ln(1 + earlier_purchases) AS loyalty",
    )


def early_cancellation_model(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Train, save and apply a model predicting training agreement cancellation within 90 days.

    Returns one scored row per agreement sold in the holdout period, with its label. Features are
    the agreement terms known at the time of sale.
    """
    samples = cancellation_cases(Warehouse(spark, data_dir, rules))
    return CANCELLATION_MODEL.fit_and_score(samples, rules, work_dir)


def renewal_model(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Train, save and apply a model predicting a repeat purchase before the grace period ends.

    Returns one scored row per member and agreement expiring in the holdout period, with its label.
    Features are cancellation status, renew type, member type and the number of earlier purchases.
    """
    samples = renewal_cases(Warehouse(spark, data_dir, rules))
    return RENEWAL_MODEL.fit_and_score(samples, rules, work_dir)
