"""Personal-training sales."""

from pyspark.sql import DataFrame, SparkSession

from clubmart.functions.text import matches_any_name, literal
from clubmart.measures.members import counted_members
from clubmart.measures.payments import with_terms
from clubmart.measures.periods import join_calendar
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse

# Deduplication key for sales.
SALE_COLUMNS = (
    "segment",
    "agreement_id",
    "customer_key",
    "location_key",
    "location_id",
    "sale_date",
    "start_date",
    "end_date",
    "expires_at",
    "renew_type",
)


def _training_lookup(warehouse: Warehouse, table_name: str) -> DataFrame:
    rules = warehouse.rules
    is_training = matches_any_name(
        "agreement_type", rules.training_type, loose=rules.loose_text
    )
    return warehouse.table(table_name).filter(is_training)


def training_types(warehouse: Warehouse) -> DataFrame:
    """Return the personal-training agreement types."""
    return _training_lookup(warehouse, "agreement_types").selectExpr(
        "agreement_type_key", "agreement_type AS type_name"
    )


def training_statuses(warehouse: Warehouse) -> DataFrame:
    """Return the personal-training agreement statuses."""
    return _training_lookup(warehouse, "agreement_statuses").selectExpr(
        "agreement_status_key AS current_status_key", "agreement_type AS status_name"
    )


def selling_clubs(warehouse: Warehouse) -> DataFrame:
    """Return the clubs in countries included in sales reporting."""
    rules = warehouse.rules
    return (
        warehouse.table("clubs")
        .filter(
            matches_any_name("country", *rules.sales_countries, loose=rules.loose_text)
        )
        .select("location_key", "location_id", "country")
    )


def training_agreements(warehouse: Warehouse) -> DataFrame:
    """Return training agreement versions with a ``sale_date`` in the calendar, up to the run date."""
    agreements = (
        warehouse.table("agreements")
        .drop("loaded_at")
        .join(training_types(warehouse), "agreement_type_key")
        .join(training_statuses(warehouse), "current_status_key")
    )
    dated_agreements = join_calendar(
        warehouse, agreements, "sale_date_key", "sale_date"
    )
    return dated_agreements.filter(f"sale_date <= {literal(warehouse.rules.run_date)}")


def paid_stakes(warehouse: Warehouse, agreements: DataFrame) -> DataFrame:
    """Join ``agreements`` to the positive-value relationships of counted members at selling clubs.

    The result is not deduplicated.
    """
    return (
        warehouse.table("relationships")
        .filter("relationship_value > 0")
        .join(agreements, "agreement_key")
        .join(selling_clubs(warehouse), "location_key")
        .join(counted_members(warehouse), "customer_key")
    )


def sales(warehouse: Warehouse) -> DataFrame:
    """Return the ``paid_stakes`` rows for training agreements."""
    return paid_stakes(warehouse, training_agreements(warehouse))


def sales_with_terms(warehouse: Warehouse) -> DataFrame:
    """Return ``sales`` with start, end and expiration dates. Requires scanning the invoices."""
    return paid_stakes(warehouse, with_terms(warehouse, training_agreements(warehouse)))


def distinct_sales(warehouse: Warehouse) -> DataFrame:
    """Deduplicate sales on ``SALE_COLUMNS``, removing redelivered rows and no-op amendments."""
    return sales_with_terms(warehouse).selectExpr(*SALE_COLUMNS).distinct()


def training_sales(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return paid personal-training sales by member and club, with their dates and expiration.

    Redelivered rows and no-op amendments are deduplicated. An agreement has one row for each
    distinct member, club and set of dates.
    """
    return distinct_sales(Warehouse(spark, data_dir, rules))
