"""Streaming renewal counts that stay correct when a late sale reclassifies existing sales.

A member's history is unbounded, so it is kept in a table rather than a single state store value.
The table is sorted by month and member bucket, so a batch skips data it cannot affect. Of the rows
it reads, it shuffles only the sales that share a start date with a new sale, plus two for every
other date, so even the walk-in account's history is never fully re-sorted.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.measures.consultations import MEASURE_GRAIN
from clubmart.measures.payments import with_terms
from clubmart.measures.renewals import SALE_ORDER, flag_renewals
from clubmart.measures.sales import SALE_COLUMNS, paid_stakes, training_agreements
from clubmart.operators.joins import join_lookup
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import cached, written
from clubmart.sources.tables import KeyedTable
from clubmart.sources.warehouse import Dirs, Warehouse
from clubmart.streaming.feeds import run_available_now, replay_history

MEMBER_BUCKETS = 4096

_MEMBER_BUCKET_EXPR = f"pmod(xxhash64(customer_key), {MEMBER_BUCKETS}) AS member_bucket"

_RENEWAL_STATUS_SCHEMA = """
    segment string, agreement_id bigint, customer_key bigint, location_key bigint,
    location_id string, sale_date date, start_date date, end_date date, expires_at timestamp,
    renew_type int, first_day date, member_bucket bigint, is_renewal boolean"""

RENEWED_SCHEMA = "segment string, location_key bigint, first_day date, renewed bigint"


class RenewalTracker:
    """Maintains the renewal status of every sale and the monthly renewal ``counts``."""

    def __init__(self, warehouse: Warehouse, path: str):
        spark = warehouse.spark
        self._warehouse = warehouse
        sort_columns = ["first_day", "member_bucket"]
        self.verdicts = KeyedTable(
            spark,
            f"{path}/verdicts",
            _RENEWAL_STATUS_SCHEMA,
            [*SALE_COLUMNS, *sort_columns],
            sort_columns,
        )
        self.counts = KeyedTable(
            spark, f"{path}/renewed", RENEWED_SCHEMA, MEASURE_GRAIN
        )

    def add_batch(self, relationships: DataFrame, batch_id: int) -> None:
        """Recompute renewal status for new and adjacent sales, then recount affected club-months.

        The recount reads the committed status updates, so a crash between the two steps loses no
        data.
        """
        self._update_verdicts(relationships, batch_id)
        affected_keys_df = (
            self.verdicts.last_written().select(*MEASURE_GRAIN).distinct()
        )
        updated_counts_df = (
            self.verdicts.current(matching=affected_keys_df)
            .groupBy(*MEASURE_GRAIN)
            .agg(
                expr("count(DISTINCT if(is_renewal, agreement_id, NULL)) AS renewed"),
                expr("bool_or(is_renewal) AS has_renewal"),
            )
        )
        self.counts.upsert(updated_counts_df, batch_id, delete_where="NOT has_renewal")

    @cached_property
    def _agreements(self) -> DataFrame:
        """Training agreements with their expiration, materialized to read invoices once per run."""
        agreements_df = with_terms(
            self._warehouse, training_agreements(self._warehouse)
        )
        term_columns = [name for name in SALE_COLUMNS if name in agreements_df.columns]
        return written(agreements_df.select("agreement_key", *term_columns))

    def _update_verdicts(self, relationships: DataFrame, batch_id: int) -> None:
        warehouse = self._warehouse.with_tables(relationships=relationships)
        sales_df = paid_stakes(warehouse, self._agreements)
        with cached(sales_df.select(*SALE_COLUMNS).distinct()) as new_sales_df:
            members_df = new_sales_df.selectExpr(
                "customer_key", _MEMBER_BUCKET_EXPR
            ).distinct()
            history_df = self.verdicts.changes(members_df).unionByName(
                new_sales_df, allowMissingColumns=True
            )
            adjacent_df = get_adjacent_sales(
                history_df, new_sales_df, warehouse.rules.strict_renewals
            )
            flagged_df = flag_renewals(adjacent_df, warehouse.rules).selectExpr(
                "*", _MEMBER_BUCKET_EXPR
            )
            status_changed = (
                "has_predecessor AND is_renewal IS DISTINCT FROM was_renewal"
            )
            self.verdicts.upsert(flagged_df.filter(status_changed), batch_id)


def get_adjacent_sales(
    known: DataFrame, new_sales_df: DataFrame, strict: bool
) -> DataFrame:
    """Return the ``known`` sales that can precede or follow a new sale, with ``was_renewal``.

    Each member and start date with no new sale is reduced before the shuffle to its first sale,
    whose renewal status may change, and its last, which is only needed to classify the next sale.
    ``has_predecessor`` is false for the latter. In ``strict`` mode, the status can depend on any
    earlier sale, so all sales are kept.
    """
    day_keys = ["customer_key", "start_date"]
    sale_fields = ", ".join(
        [*SALE_ORDER, *(name for name in SALE_COLUMNS if name not in SALE_ORDER)]
    )
    affected_days_df = new_sales_df.selectExpr(
        *day_keys, "true AS is_touched"
    ).distinct()
    return (
        join_lookup(known, affected_days_df, day_keys)
        .groupBy(
            *day_keys, expr(f"if({strict} OR is_touched, struct({sale_fields}), NULL)")
        )
        .agg(
            expr(
                f"min(struct(struct({sale_fields}) AS sale, -nvl(revision, 0), is_renewal)) AS head"
            ),
            expr(f"max(struct({sale_fields})) AS tail"),
        )
        .selectExpr(
            "head",
            "posexplode(array_distinct(array(head.sale, tail))) AS (place, sale)",
        )
        .selectExpr(
            "sale.*", "head.is_renewal AS was_renewal", "place = 0 AS has_predecessor"
        )
    )


def update_renewals(warehouse: Warehouse, path: str) -> KeyedTable:
    """Process a possibly out-of-order ``relationships`` stream and return the counts table."""
    tracker = RenewalTracker(warehouse, path)
    writer = warehouse.table("relationships").writeStream.foreachBatch(
        tracker.add_batch
    )
    run_available_now(warehouse.spark, writer, f"{path}/checkpoint")
    return tracker.counts


def stream_renewed_agreements(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream sales into a table of renewal counts per segment, club and month.

    Once the feed is fully processed, the table equals ``renewed_agreements``.
    """
    warehouse = Warehouse(spark, data_dir, rules)
    return replay_history(
        warehouse, update_renewals, ["relationships"], work_dir
    ).current()
