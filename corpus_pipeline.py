"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All but the
last preserve their input columns, whatever their names. Every stage processes texts without
truncation and returns an empty table for empty input.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clubmart.llm.corpus import read_table
from clubmart.llm.language import fit_language_identifier, filter_by_language_score
from clubmart.llm.mixing import mix_sources, assign_cyclic_weights
from clubmart.llm.packing import pack_pieces
from clubmart.llm.queries import SEQUENCE_LENGTH, SOURCE_WEIGHTS, training_pieces
from clubmart.llm.secrets import redact_secrets
from clubmart.llm.simhash import drop_near_duplicates
from clubmart.session import build_session, scratch_space, written_alone
from clubmart.sources.steps import StepCheckpointStore


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text matches none of the languages learned from the corpus labels.

    Null texts and texts with no letters are dropped. Documents with a null ``lang`` or id are
    scored on their text like any other, and duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, fit_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of SimHash near-duplicates.

    The document with the smallest id is kept, with nulls sorted last. Duplicate rows are reduced
    to one, and all texts that are null or have no words count as a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials and recompute ``n_chars``, without dropping any documents.

    Null texts stay null, and duplicate rows are preserved.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample whole documents to match the target source weights.

    A document appears up to three times with its original id. Documents with no words are dropped,
    a null source is treated as its own source, and duplicate rows count as separate documents.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its position in a training sequence and its token ids.

    Each copy of a document is packed separately. A null or empty text yields one chunk containing
    only the end-of-text token.
    """
    packed_df = pack_pieces(training_pieces(docs), SEQUENCE_LENGTH)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result before the next stage.

    Args:
        work_dir: Checkpoint directory for stage results, which lets an interrupted run resume
            after its last completed stage. If omitted, each result is deleted as soon as the next
            one is written.
    """
    checkpoints = StepCheckpointStore(spark, work_dir, sf_dir) if work_dir else None

    def run_stages(stages: Sequence[tuple]) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (name, stage) = stages
        materialize = (
            partial(checkpoints.result, name)
            if checkpoints
            else partial(written_alone, spark)
        )
        return materialize(lambda: stage(spark, run_stages(upstream_stages), sf_dir))

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--out", required=True, help="new folder for the packed pieces")
    parser.add_argument(
        "--work-dir", help="where finished stages are kept for a restart"
    )
    args = parser.parse_args()
    session = build_session()
    with scratch_space(session):
        run(session, args.data, args.work_dir).write.parquet(args.out)
