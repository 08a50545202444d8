"""Renewals: sales made before the grace period of the member's previous sale has ended."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import month_end_after, truncate_to_month
from clubmart.measures.consultations import MEASURE_GRAIN
from clubmart.measures.sales import distinct_sales
from clubmart.operators.sequences import Sequences, forward_fill, running_sum
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse

# Order each member's sales by start date. The other columns are tie-breakers that give distinct
# sales a total order, so the previous sale is deterministic across runs.
SALE_ORDER = (
    "start_date",
    "sale_date",
    "agreement_id",
    "location_key",
    "expires_at",
    "end_date",
    "renew_type",
)


def sale_histories(
    sale_rows: DataFrame, strict: bool, numbered: bool = False
) -> Sequences:
    """Order each member's distinct sales across clubs and add ``previous_expires_at``.

    ``previous_expires_at`` is the preceding sale's expiration, also kept as
    ``adjacent_expires_at``. If ``strict``, it instead comes from the latest earlier sale with a
    different agreement ID. ``numbered`` adds a 1-based ``sale_number``. Each option adds shuffles.
    """
    histories = Sequences.of(sale_rows, "customer_key", SALE_ORDER).scan(
        {"adjacent_expires_at": "expires_at", "adjacent_id": "agreement_id"},
        running={"sale_number": running_sum("1")} if numbered else None,
    )
    if not strict:
        return histories.with_column("previous_expires_at", "adjacent_expires_at")
    # Wrap in a struct so the forward fill does not replace a null expiration with an older one.
    previous_agreement = forward_fill(
        "if(agreement_id <=> adjacent_id, NULL, struct(adjacent_expires_at))"
    )
    histories = histories.scan(running={"other": previous_agreement})
    return histories.with_column("previous_expires_at", "other.adjacent_expires_at")


def is_renewal(
    rules: Rules, expiration: str = "previous_expires_at", sold: str = "sale_date"
) -> str:
    """Return a SQL predicate for ``sold`` falling by the end of the ``expiration`` grace period.

    The predicate is false if either value is null.
    """
    return (
        f"coalesce({sold} <= {month_end_after(expiration, rules.grace_months)}, false)"
    )


def flag_renewals(sale_rows: DataFrame, rules: Rules) -> DataFrame:
    """Add ``previous_expires_at``, ``is_renewal`` and the month of sale to distinct sales."""
    return sale_histories(sale_rows, rules.strict_renewals).rows.selectExpr(
        "*",
        f"{is_renewal(rules)} AS is_renewal",
        f"{truncate_to_month('sale_date')} AS first_day",
    )


def count_renewals(flagged_sales: DataFrame) -> DataFrame:
    """Count distinct renewal agreements as ``renewed``, per segment, club and month of sale."""
    return (
        flagged_sales.filter("is_renewal")
        .groupBy(*MEASURE_GRAIN)
        .agg(expr("count(DISTINCT agreement_id) AS renewed"))
    )


def sale_renewal_flags(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each training sale with a per-member sequence number and a renewal flag.

    Sales are numbered by start date, across clubs. A sale is a renewal if it was made at any time
    up to the end of the previous sale's grace period.
    """
    sale_rows = distinct_sales(Warehouse(spark, data_dir, rules))
    return sale_histories(
        sale_rows, rules.strict_renewals, numbered=True
    ).rows.selectExpr(
        "customer_key",
        "sale_number",
        "segment",
        "agreement_id",
        "location_key",
        "sale_date",
        "start_date",
        "expires_at",
        "previous_expires_at",
        f"{is_renewal(rules)} AS is_renewal",
    )


def renewed_agreements(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count training agreements that renew an earlier sale, per segment, club and month.

    Distinct agreement IDs are attributed to the month and club of the renewing sale.
    """
    return count_renewals(
        flag_renewals(distinct_sales(Warehouse(spark, data_dir, rules)), rules)
    )
