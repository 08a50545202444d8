"""Streaming jobs for consultation counts and same-day conversions."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.text import is_in
from clubmart.measures.consultations import (
    MEASURE_GRAIN,
    dated_consultations,
    in_reporting_period,
    visits,
)
from clubmart.measures.sales import sales
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.files import Folder
from clubmart.sources.tables import KeyedTable, VersionedTable
from clubmart.sources.warehouse import Dirs, Warehouse
from clubmart.streaming.feeds import run_available_now, replay_history, stage_stream

COUNT_SCHEMA = """
    segment string, location_key bigint, first_day date, scheduled bigint, showed bigint"""

CONVERSION_SCHEMA = """
    event_key bigint, customer_key bigint, agreement_id bigint, location_key bigint,
    sale_date date"""

_SALT_CONFIG_FILE = "tiling.json"


def update_consultation_counts(warehouse: Warehouse, path: str) -> KeyedTable:
    """Upsert the exact monthly counts affected by an ``activities`` stream.

    Streaming does not support distinct counts, so each appointment is deduplicated to one booked
    row and, if attended, one attended row before counting. Deduplication state is partitioned by
    appointment rather than by club.
    """
    spark = warehouse.spark
    counts = KeyedTable(
        spark, f"{path}/consultation_counts", COUNT_SCHEMA, MEASURE_GRAIN
    )
    attendance_df = (
        visits(
            warehouse,
            dated_consultations(warehouse).filter(in_reporting_period(warehouse.rules)),
        )
        .selectExpr(
            "*", "explode(if(showed, array(false, true), array(false))) AS attended"
        )
        .selectExpr(*MEASURE_GRAIN, "if(live, event_id, NULL) AS live_id", "attended")
    )
    updated_counts_df = (
        stage_stream(attendance_df, f"{path}/visits")
        .dropDuplicates()
        .groupBy(*MEASURE_GRAIN)
        .agg(
            expr("count(if(attended, NULL, live_id)) AS scheduled"),
            expr("count(if(attended, live_id, NULL)) AS showed"),
        )
    )
    writer = updated_counts_df.writeStream.outputMode("update").foreachBatch(
        counts.upsert
    )
    run_available_now(spark, writer, f"{path}/checkpoint")
    return counts


def announce_conversions(
    warehouse: Warehouse, path: str, lanes: int = 8
) -> VersionedTable:
    """Join the ``activities`` and ``relationships`` streams and append each same-day match once.

    Both sides are deduplicated before the join, so no pair is emitted twice. The join has no
    watermark: either side may arrive first, and the other may be arbitrarily late.

    Spark never splits a skewed key in a stateful join. Visits and sales of shared accounts are
    therefore each salted into ``lanes`` buckets, and both salts are added to the join key.
    """
    spark = warehouse.spark
    conversions = VersionedTable(spark, f"{path}/conversions", CONVERSION_SCHEMA)
    join_keys = ["customer_key", "location_id", "sale_date"]
    attended_df = (
        visits(warehouse, dated_consultations(warehouse))
        .filter("showed AND live AND location_id IS NOT NULL")
        .withColumnRenamed("day", "sale_date")
        .select(*join_keys, "event_key", "location_key")
    )
    sales_df = (
        sales(warehouse)
        .filter("location_id IS NOT NULL")
        .select(*join_keys, "agreement_id")
    )
    staged_df = stage_stream(
        attended_df.unionByName(sales_df, allowMissingColumns=True), f"{path}/occasions"
    )
    unique_visits_df = (
        staged_df.filter("event_key IS NOT NULL")
        .select(*attended_df.columns)
        .dropDuplicates()
    )
    unique_sales_df = (
        staged_df.filter("event_key IS NULL").select(*sales_df.columns).dropDuplicates()
    )
    salt_count_sql = _member_salt_count_sql(Folder(spark, path), warehouse.rules, lanes)
    matched_df = _salt_join_side(
        unique_visits_df, "visit_lane", "sale_lane", salt_count_sql
    ).join(
        _salt_join_side(unique_sales_df, "sale_lane", "visit_lane", salt_count_sql),
        [*join_keys, "visit_lane", "sale_lane"],
    )
    run_available_now(
        spark,
        matched_df.writeStream.foreachBatch(conversions.append),
        f"{path}/checkpoint",
    )
    return conversions


def _member_salt_count_sql(folder: Folder, rules: Rules, lanes: int) -> str:
    """Return a SQL expression for the number of salt buckets of a row's member.

    Join state cannot be repartitioned, so the first run's salt config is saved and always reused.
    """
    if not folder.exists(_SALT_CONFIG_FILE):
        salt_config = {"accounts": rules.shared_accounts, "lanes": lanes}
        folder.create_text(_SALT_CONFIG_FILE, json.dumps(salt_config))
    salt_config = json.loads(folder.read_text(_SALT_CONFIG_FILE))
    return f"if({is_in('customer_key', salt_config['accounts'])}, {salt_config['lanes']}, 1)"


def _salt_join_side(
    df: DataFrame, salt_column: str, other_salt_column: str, lanes: str
) -> DataFrame:
    """Hash each row into ``salt_column`` and replicate it for every ``other_salt_column`` value."""
    return df.selectExpr(
        "*",
        f"int(pmod(xxhash64({', '.join(df.columns)}), {lanes})) AS {salt_column}",
        f"explode(sequence(0, {lanes} - 1)) AS {other_salt_column}",
    )


def stream_scheduled_showed(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream activities into a table of consultation counts per segment, club and month.

    Once the feed is fully processed, the table equals ``consultations_scheduled_showed``.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    return replay_history(
        warehouse, update_consultation_counts, ["activities"], work_dir
    ).current()


def stream_same_day_conversions(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream attendance and sales into a table of sales made on the day of a consultation.

    Returns one row per consultation, member and agreement, written once both sides have arrived.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    return replay_history(
        warehouse, announce_conversions, ["activities", "relationships"], work_dir
    ).read()
