"""Streaming updates of payment dates from the invoice feed."""

from pyspark.sql import DataFrame, SparkSession

from clubmart.measures.payments import payment_dates
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.tables import KeyedTable
from clubmart.sources.warehouse import Dirs, Warehouse
from clubmart.streaming.feeds import run_available_now, replay_history

PAYMENT_DATE_SCHEMA = (
    "agreement_id bigint, cancelled_at timestamp, last_paid_at timestamp"
)


def update_payment_dates(warehouse: Warehouse, path: str) -> KeyedTable:
    """Upsert agreement payment dates from a possibly out-of-order ``invoice_details`` stream."""
    spark = warehouse.spark
    dates_table = KeyedTable(
        spark, f"{path}/payment_dates", PAYMENT_DATE_SCHEMA, ["agreement_id"]
    )
    writer = (
        payment_dates(warehouse)
        .writeStream.outputMode("update")
        .foreachBatch(dates_table.upsert)
    )
    run_available_now(spark, writer, f"{path}/checkpoint")
    return dates_table


def stream_payment_dates(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream the invoices into a table of each agreement's first cancellation and last payment.

    Once the feed is worked off, the table equals ``agreement_payment_dates``.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    return replay_history(
        warehouse, update_payment_dates, ["invoice_details"], work_dir
    ).current()
