"""Corpus table access and helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
)

from clubmart.session import configure_session, written

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# IDs may be null or duplicated. This non-null composite key identifies documents and defines their
# sort order: by ID with nulls last, then by a hash of the text.
DOCUMENT_KEY = ("sort_id", "version")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply ``session.configure_session`` and read ``<name>.parquet`` from ``data_dir``."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [
        expr(f"coalesce(bigint(doc_id), {2**63 - 1}) AS sort_id"),
        expr("xxhash64(doc_id IS NULL, string(text)) AS version"),
    ]


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null IDs match no fold."""
    return expr(f"crc32(binary(string(doc_id))) % {n_folds} <=> {fold}")


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return regexp_count(expr("coalesce(string(text), '')"), lit(WORD)).cast("bigint")


def materialize_with_row_ids(df: DataFrame, *columns: Column) -> DataFrame:
    """Materialize ``df`` as a unique ``row_id``, a ``row`` struct and any extra ``columns``.

    Materializing makes the IDs stable, so duplicate rows stay distinct even if an executor is lost.
    Nesting the caller's columns in ``row`` avoids name collisions with an operator's columns.
    """
    row_id = monotonically_increasing_id().alias("row_id")
    return written(df.select(row_id, struct("*").alias("row"), *columns))


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in fields), *extra_cols)


def with_block_ids(df: DataFrame, sort_cols: list[str], block_size: int) -> DataFrame:
    """Sort ``df`` and add a ``block`` ID shared by at most ``block_size`` consecutive rows.

    Grouping by a prefix of ``sort_cols`` plus ``block`` then bounds group size regardless of key
    skew. ``sort_cols`` must form a unique key so that a retried task assigns the same IDs.
    """
    return (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("block", expr(f"monotonically_increasing_id() DIV {block_size}"))
    )
