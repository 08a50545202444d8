"""Maintain an SCD Type 2 history of agreement terms from incoming amendments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clubmart.ingest.landing import split_by_arrival
from clubmart.operators.sequences import Sequences, running_sum
from clubmart.rules import DEFAULT_RULES, Rules
from clubmart.session import resolve_work_dir, written
from clubmart.sources.tables import KeyedTable, VersionedTable
from clubmart.sources.warehouse import Dirs, Warehouse

_TERM_SCHEMA = """
    agreement_type_key bigint, current_status_key bigint, sale_date_key bigint,
    start_date_key bigint, end_date_key bigint, renew_type int, renewal_cycle int,
    billing_cycle int"""

_LEDGER_SCHEMA = (
    f"agreement_id bigint, loaded_at timestamp, agreement_key bigint, {_TERM_SCHEMA}"
)

HISTORY_SCHEMA = f"""
    agreement_id bigint, version_number bigint, agreement_key bigint, {_TERM_SCHEMA},
    valid_from timestamp, valid_to timestamp"""


class TermsHistory:
    """Store one row per version of an agreement's terms and an append-only ledger of amendments.

    All versions of each agreement in a batch are rebuilt from the ledger. Batches can therefore be
    replayed or arrive out of order, and a late amendment can split or merge earlier versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = VersionedTable(spark, f"{path}/amendments", _LEDGER_SCHEMA)
        self._history = KeyedTable(
            spark, f"{path}/history", HISTORY_SCHEMA, ["agreement_key"]
        )

    def merge(self, agreements_df: DataFrame) -> None:
        """Expire, insert and delete versions for a batch that is unique on ``agreement_key``."""
        incoming_df = agreements_df.filter("agreement_id IS NOT NULL").to(
            self._ledger.schema
        )
        batch_ids_df = written(incoming_df.select("agreement_id").distinct())
        existing_df = written(
            self._ledger.read().join(batch_ids_df, "agreement_id", "semi")
        )
        self._ledger.append(incoming_df.join(existing_df, "agreement_key", "anti"))
        versions_df = _build_versions(
            existing_df.unionByName(self._ledger.last_written())
        )
        changes_df = versions_df.join(
            existing_df.select("agreement_key"), "agreement_key", "full"
        )
        self._history.upsert(changes_df, delete_where="version_number IS NULL")

    def versions(self) -> DataFrame:
        """Return all versions. ``valid_to`` is exclusive, and null for the current version."""
        return self._history.current()


def _build_versions(amendments_df: DataFrame) -> DataFrame:
    terms_expr = "struct(* EXCEPT (agreement_id, loaded_at, agreement_key)) AS terms"
    deduplicated_df = (
        amendments_df.selectExpr(
            "agreement_id", "loaded_at AS valid_from", "agreement_key", terms_expr
        )
        .groupBy("agreement_id", "valid_from")
        .agg(expr("max(struct(agreement_key, terms)) AS latest"))
        .select("agreement_id", "valid_from", "latest.*")
    )
    lagged_sequences = Sequences.of(
        deduplicated_df, "agreement_id", ["valid_from"]
    ).scan({"before": "terms"})
    terms_changed = "terms IS DISTINCT FROM before"
    numbered_sequences = lagged_sequences.scan(
        running={"version_number": running_sum(f"int({terms_changed})")}
    )
    version_starts_df = written(
        numbered_sequences.rows.filter(terms_changed).drop("before")
    )
    version_ends_df = version_starts_df.selectExpr(
        "agreement_id", "version_number - 1 AS version_number", "valid_from AS valid_to"
    )
    return version_starts_df.join(
        version_ends_df, ["agreement_id", "version_number"], "left"
    ).select("*", "terms.*")


def agreement_terms_history(
    spark: SparkSession,
    data_dir: Dirs,
    rules: Rules = DEFAULT_RULES,
    work_dir: str | None = None,
    batch_boundaries: Sequence[date] = (date(2023, 7, 1),),
) -> DataFrame:
    """Return each version of an agreement's terms with its validity period.

    An amendment creates a version unless its terms match the previous version's. For amendments
    with the same ``loaded_at``, the highest ``agreement_key`` is kept. ``batch_boundaries`` lists
    the load dates on which new batches start.
    """
    agreements_df = Warehouse(spark, data_dir, rules).table("agreements")
    history = TermsHistory(spark, f"{resolve_work_dir(spark, work_dir)}/terms")
    for batch_df in split_by_arrival(agreements_df, batch_boundaries):
        history.merge(batch_df)
    return history.versions()
