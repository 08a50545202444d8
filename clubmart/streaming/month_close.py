"""Finalize each month's consultation counts once its settlement lag has passed.

Spark's fixed windows and watermarks do not fit here: months vary in length, and a watermark drops
late rows, which must be kept. Instead, the feed's progress is saved as a bookmark on the table of
closed months.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.functions.dates import truncate_to_month
from clubmart.functions.text import literal
from clubmart.measures.consultations import bookings, dated_consultations
from clubmart.measures.periods import is_late_arrival
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import cached
from clubmart.sources.schemas import SCHEMAS
from clubmart.sources.tables import VersionedTable
from clubmart.sources.warehouse import Dirs, Warehouse
from clubmart.streaming.feeds import run_available_now, replay_history

_CLUB_MONTH_SCHEMA = "location_key bigint, first_day date"
_APPOINTMENT_KEY_COLUMNS = ("location_key", "first_day", "event_id")


class MonthClose:
    """Maintains the tables of ``closed`` months, ``late`` rows and ``on_time`` appointments."""

    def __init__(self, warehouse: Warehouse, path: str):
        spark = warehouse.spark
        self._warehouse = warehouse
        self.closed = VersionedTable(
            spark,
            f"{path}/closed",
            f"{_CLUB_MONTH_SCHEMA}, booked bigint, attended bigint",
        )
        self.late = VersionedTable(
            spark, f"{path}/late", f"{_CLUB_MONTH_SCHEMA}, {SCHEMAS['activities']}"
        )
        self.on_time = VersionedTable(
            spark,
            f"{path}/on_time",
            f"{_CLUB_MONTH_SCHEMA}, event_id bigint, showed boolean",
        )

    def add_batch(self, activities_df: DataFrame, batch_id: int) -> None:
        """Route a batch's rows to the late and on-time tables, then close any settled months.

        Idempotent, so a batch can be retried after a crash.
        """
        warehouse = self._warehouse.with_tables(activities=activities_df)
        bookings_df = bookings(warehouse).join(
            dated_consultations(warehouse), "event_key"
        )
        columns = (*self.late.schema.names, "event_id", "showed")
        is_late = is_late_arrival(warehouse.rules)
        with cached(bookings_df.selectExpr(*columns)) as cached_df:
            self.late.append(cached_df.filter(is_late), batch_id)
            by_appointment = cached_df.filter(f"NOT {is_late}").groupBy(
                *_APPOINTMENT_KEY_COLUMNS
            )
            self.on_time.append(
                by_appointment.agg(expr("bool_or(showed) AS showed")), batch_id
            )
        self._close_months(activities_df, batch_id)

    def _close_months(self, activities_df: DataFrame, batch_id: int) -> None:
        lag_days = self._warehouse.rules.settlement_days
        bookmark = self.closed.version().bookmarks.get("first_open_month")
        prev_open_month = date.fromisoformat(bookmark) if bookmark else date.min
        (new_open_month,) = activities_df.selectExpr(
            truncate_to_month(f"date_sub(max(loaded_at), {lag_days})")
        ).first()
        if new_open_month is None or new_open_month <= prev_open_month:
            return
        counts_df = (
            self.on_time.read()
            .filter(
                f"first_day >= {literal(prev_open_month)} AND first_day < {literal(new_open_month)}"
            )
            .groupBy(*_APPOINTMENT_KEY_COLUMNS)
            .agg(expr("bool_or(showed) AS showed"))
            .groupBy("location_key", "first_day")
            .agg(
                expr("count(event_id) AS booked"),
                expr("count(if(showed, event_id, NULL)) AS attended"),
            )
        )
        self.closed.append(
            counts_df, batch_id, first_open_month=new_open_month.isoformat()
        )

    def report(self) -> DataFrame:
        """Return the final counts and the number of late rows for each closed club-month."""
        late_df = self.late.read().selectExpr(
            "location_key",
            "first_day",
            "0L AS booked",
            "0L AS attended",
            "1L AS late_rows",
        )
        return (
            self.closed.read()
            .selectExpr("*", "0L AS late_rows")
            .unionByName(late_df)
            .groupBy("location_key", "first_day")
            .agg(
                *(
                    expr(f"sum({name}) AS {name}")
                    for name in ("booked", "attended", "late_rows")
                )
            )
        )


def close_months(warehouse: Warehouse, path: str) -> MonthClose:
    """Process an ``activities`` stream whose batches arrive in ``loaded_at`` order."""
    month_close = MonthClose(warehouse, path)
    writer = warehouse.table("activities").writeStream.foreachBatch(
        month_close.add_batch
    )
    run_available_now(warehouse.spark, writer, f"{path}/checkpoint")
    return month_close


def stream_month_close(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream activities, close each month after its settlement lag, and count late-arriving rows.

    Returns one row per club and closed month. ``booked`` and ``attended`` never change once
    written; ``late_rows`` keeps increasing as late data arrives.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    return replay_history(warehouse, close_months, ["activities"], work_dir).report()
