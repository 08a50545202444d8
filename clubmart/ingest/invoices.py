"""Ingest raw invoice rows from the billing system into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import parse_timestamp
from clubmart.ingest.landing import Landing
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import resolve_work_dir
from clubmart.sources.warehouse import Dirs, Warehouse

TYPED_INVOICE_SCHEMA = """
    agreement_id bigint, invoice_type string, invoice_status int, response_time string,
    responded_at timestamp, deliveries bigint, first_loaded_at timestamp, outcome string"""


def land_invoices(raw_df: DataFrame, path: str) -> Landing:
    """Write deduplicated invoices, quarantining null agreement IDs and malformed timestamps."""
    landing = Landing(
        raw_df.sparkSession, path, TYPED_INVOICE_SCHEMA, is_sound="outcome = 'landed'"
    )
    landing.replace(
        raw_df.groupBy(
            "agreement_id", "invoice_type", "invoice_status", "response_time"
        )
        .agg(expr("count(*) AS deliveries"), expr("min(loaded_at) AS first_loaded_at"))
        .withColumn("responded_at", expr(parse_timestamp("response_time")))
        .selectExpr(
            "*",
            """CASE WHEN agreement_id IS NULL THEN 'no_agreement'
                    WHEN response_time IS NOT NULL AND responded_at IS NULL THEN 'bad_time'
                    ELSE 'landed' END AS outcome""",
        )
    )
    return landing


def invoice_ingest(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Ingest deduplicated invoices into a typed table, with the validation result in ``outcome``.

    Rows that differ only in ``loaded_at`` are duplicates, counted in ``deliveries``. Rows with
    outcome 'no_agreement' or 'bad_time' are quarantined. A null ``response_time`` is allowed.
    """
    raw_df = Warehouse(spark, data_dir, rules).table("invoice_details")
    return land_invoices(
        raw_df, f"{resolve_work_dir(spark, work_dir)}/invoices"
    ).all_rows()
