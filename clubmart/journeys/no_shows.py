"""Consultation no-show streaks per member."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.text import literal
from clubmart.measures.consultations import bookings, dated_consultations
from clubmart.operators.sequences import BLOCK, Sequences
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.sources.warehouse import Dirs, Warehouse

# Fold over a member's blocks in order, merging each block's trailing no-show streak with the
# next block's leading streak.
_MERGE_STREAK_BLOCKS = """
    aggregate(
        sort_array(blocks),
        named_struct('longest_streak', 0L, 'current_streak', 0L),
        (so_far, block) -> named_struct(
            'longest_streak',
            greatest(so_far.longest_streak, so_far.current_streak + block.opening, block.longest),
            'current_streak',
            block.closing + if(block.all_missed, so_far.current_streak, 0)))"""


def no_show_streaks(
    spark: SparkSession, data_dir: Dirs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the longest and current no-show streaks for each member who missed a consultation.

    Streaks are computed within evenly sized blocks of bookings; only block summaries are merged.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    consultations_df = dated_consultations(warehouse).filter(
        f"deleted_at IS NULL AND day <= {literal(rules.run_date)}"
    )
    attendance_df = (
        bookings(warehouse)
        .filter("customer_key IS NOT NULL")
        .join(consultations_df, "event_key")
        .groupBy("customer_key", "day", "event_key")
        .agg(expr("bool_or(showed) AS came"))
    )
    sequences = Sequences.of(attendance_df, "customer_key", ["day", "event_key"])
    return (
        sequences.blocks.selectExpr(
            "*", f"count_if(came) OVER ({sequences.window}) AS run"
        )
        .groupBy("customer_key", BLOCK, "run")
        .agg(expr("count(*) AS booked"), expr("count_if(NOT came) AS misses"))
        .groupBy("customer_key", BLOCK)
        .agg(
            expr("sum(booked) AS block_bookings"),
            expr("sum(misses) AS block_misses"),
            expr("sum(if(run = 0, misses, 0)) AS opening"),
            expr("max_by(misses, run) AS closing"),
            expr("max(misses) AS longest"),
            expr("max(run) = 0 AS all_missed"),
        )
        .groupBy("customer_key")
        .agg(
            expr("sum(block_bookings) AS bookings"),
            expr("sum(block_misses) AS missed"),
            expr(
                f"collect_list(struct({BLOCK}, opening, closing, longest, all_missed)) AS blocks"
            ),
        )
        .filter("missed > 0")
        .withColumn("streaks", expr(_MERGE_STREAK_BLOCKS))
        .selectExpr("customer_key", "bookings", "missed", "streaks.*")
    )
