"""Renewal metrics for expiring agreements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import month_end_after, truncate_to_month
from clubmart.functions.text import literal
from clubmart.measures.renewals import is_renewal, sale_histories
from clubmart.measures.sales import distinct_sales, sales_with_terms
from clubmart.operators.joins import join_lookup
from clubmart.operators.sequences import running_sum
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import checkpoint_dataframe
from clubmart.sources.warehouse import Dirs, Warehouse


def get_member_agreements(warehouse: Warehouse) -> DataFrame:
    """Return one row per member and agreement, with a renewal flag.

    ``followed`` is true if the member bought again within the grace period. It depends only on the
    member's next purchase date, which is computed over distinct dates. ``earlier_purchases`` counts
    the member's previous purchase dates.
    """
    join_keys = ["customer_key", "sale_date"]
    agreements_df = checkpoint_dataframe(
        sales_with_terms(warehouse)
        .filter("agreement_id IS NOT NULL")
        .groupBy(
            "customer_key",
            "segment",
            "current_type_key",
            "agreement_id",
            "cancelled_at",
        )
        .agg(
            expr("min(sale_date) AS sale_date"),
            expr("max(expires_at) AS expires_at"),
            expr("min(location_key) AS location_key"),
            expr("min(renew_type) AS renew_type"),
        )
    )
    member_window = "OVER (PARTITION BY customer_key ORDER BY sale_date)"
    purchase_dates_df = (
        agreements_df.select(*join_keys)
        .distinct()
        .selectExpr(
            "*",
            f"lead(sale_date) {member_window} AS next_sale",
            f"row_number() {member_window} - 1 AS earlier_purchases",
        )
    )
    is_renewed = is_renewal(warehouse.rules, expiration="expires_at", sold="next_sale")
    return join_lookup(agreements_df, purchase_dates_df, join_keys).selectExpr(
        "* EXCEPT (next_sale)", f"{is_renewed} AS followed"
    )


def expiring_agreements(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    notice_days: int = 30,
) -> DataFrame:
    """Build a call list of members whose last agreement expires soon or is in its grace period.

    Returns one row per member. ``days_left`` is negative once the agreement has expired, and
    ``renew_by`` is the last day on which a sale would still count as a renewal.
    """
    run_date = literal(rules.run_date)
    return (
        sales_with_terms(Warehouse(spark, data_dir, rules))
        .withColumn("renew_by", expr(month_end_after("expires_at", rules.grace_months)))
        # Safe to filter early: a sale past its grace period is superseded or no longer renewable.
        .filter(f"renew_by >= {run_date}")
        .groupBy("customer_key", "segment")
        .agg(
            expr(
                "max(struct(expires_at, agreement_id, location_key, renew_by)) AS sale"
            )
        )
        .selectExpr(
            "customer_key",
            "segment",
            "sale.agreement_id",
            "sale.location_key",
            "to_date(sale.expires_at) AS expires_on",
            "sale.renew_by",
            f"datediff(sale.expires_at, {run_date}) AS days_left",
        )
        .filter(f"days_left <= {notice_days:d}")
    )


def renewal_rate_by_expiry(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of each month's expired agreements renewed within the grace period.

    Only months whose grace period has ended and settled are reported, so every rate is final.
    """
    cutoff = literal(rules.settled_through)
    return (
        get_member_agreements(Warehouse(spark, data_dir, rules))
        .withColumn("expiry_month", expr(truncate_to_month("expires_at")))
        .filter(f"expiry_month >= {literal(rules.history_start)}")
        .filter(f"{month_end_after('expiry_month', rules.grace_months)} <= {cutoff}")
        .groupBy("segment", "location_key", "expiry_month")
        .agg(expr("count(*) AS expired"), expr("count_if(followed) AS followed"))
        .selectExpr("*", "followed / expired AS renewal_rate")
    )


def renewal_chains(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group sales into chains of an initial purchase and its consecutive renewals.

    Returns one row per chain, numbered per member. Every sale belongs to exactly one chain.
    """
    is_chain_start = f"NOT {is_renewal(rules)}"
    return (
        sale_histories(
            distinct_sales(Warehouse(spark, data_dir, rules)), rules.strict_renewals
        )
        .scan(running={"chain_number": running_sum(f"int({is_chain_start})")})
        .rows.groupBy("customer_key", "chain_number")
        .agg(
            expr(
                f"max(if({is_chain_start}, agreement_id, NULL)) AS first_agreement_id"
            ),
            expr(
                f"max(if({is_chain_start}, location_key, NULL)) AS first_location_key"
            ),
            expr("count(*) AS sale_rows"),
            expr("count(DISTINCT agreement_id) AS agreements"),
            expr("min(sale_date) AS first_sale_date"),
            expr("max(expires_at) AS last_expires_at"),
        )
    )
