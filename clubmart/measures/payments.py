"""Payments and cancellations, and the expiration that follows from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import key_to_date, plus_days, parse_timestamp
from clubmart.functions.text import matches_any_name
from clubmart.operators.joins import join_lookup
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse


def invoices(warehouse: Warehouse) -> DataFrame:
    """Return invoices that have an agreement ID, with cancellation, payment and decline flags.

    ``responded_at`` is null if the response time cannot be parsed.
    """
    rules = warehouse.rules
    is_cancellation = matches_any_name(
        "invoice_type", rules.cancellation_type, loose=rules.loose_text
    )
    return (
        warehouse.table("invoice_details")
        .filter("agreement_id IS NOT NULL")
        .selectExpr(
            "agreement_id",
            "invoice_type",
            f"{parse_timestamp('response_time')} AS responded_at",
            f"{is_cancellation} AS is_cancellation",
            f"invoice_status = {rules.paid_status} AS is_payment",
            f"invoice_status = {rules.declined_status} AS is_decline",
        )
    )


def payment_dates(warehouse: Warehouse) -> DataFrame:
    """First cancellation and last payment per agreement. Works on a stream of invoices too."""
    return (
        invoices(warehouse)
        .filter("is_cancellation OR is_payment")
        .groupBy("agreement_id")
        .agg(
            expr("min(if(is_cancellation, responded_at, NULL)) AS cancelled_at"),
            expr("max(if(is_payment, responded_at, NULL)) AS last_paid_at"),
        )
    )


def cancellations(warehouse: Warehouse) -> DataFrame:
    """First cancellation per agreement, without reading the far more numerous payments."""
    return (
        invoices(warehouse)
        .filter("is_cancellation")
        .groupBy("agreement_id")
        .agg(expr("min(responded_at) AS cancelled_at"))
    )


def with_terms(warehouse: Warehouse, agreements: DataFrame) -> DataFrame:
    """Add ``start_date``, ``end_date``, ``expires_at`` and the expiration ``basis``.

    A cancelled agreement expires on cancellation. Otherwise, expiration depends on ``renew_type``:

    - 0 (fixed term): the end date.
    - 1 (renews once): one renewal cycle after the end date.
    - 2 (recurring billing): one billing cycle after the last payment, or after the end date if
      there is no payment.
    """
    base_time = "coalesce(if(renew_type = 2, last_paid_at, NULL), timestamp(end_date))"
    cycle_days = "CASE renew_type WHEN 0 THEN 0 WHEN 1 THEN renewal_cycle WHEN 2 THEN billing_cycle END"
    return (
        join_lookup(agreements, payment_dates(warehouse), ["agreement_id"])
        .selectExpr(
            "*",
            f"{key_to_date('start_date_key')} AS start_date",
            f"{key_to_date('end_date_key')} AS end_date",
            """CASE WHEN cancelled_at IS NOT NULL THEN 'cancelled'
                    WHEN renew_type = 0 THEN 'fixed'
                    WHEN renew_type = 1 THEN 'renewing'
                    WHEN renew_type = 2 THEN 'billed'
                    ELSE 'unknown' END AS basis""",
        )
        .selectExpr(
            "*",
            f"coalesce(cancelled_at, {plus_days(base_time, cycle_days)}) AS expires_at",
        )
    )


def agreement_payment_dates(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """First cancellation and last successful payment of each agreement that has either.

    Unreadable times are skipped, so a date is null if the agreement has no readable one.
    """
    return payment_dates(Warehouse(spark, data_dir, rules))


def agreement_expiration(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the expiration of each agreement version and the rule used to compute it.

    ``basis`` is 'cancelled', 'fixed', 'renewing', 'billed' or 'unknown'; see ``with_terms``.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    agreements = with_terms(warehouse, warehouse.table("agreements"))
    return agreements.select("agreement_key", "agreement_id", "basis", "expires_at")
