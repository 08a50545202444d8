"""Document likelihood scoring with a unigram subword language model.

The model samples pieces independently until it emits the end-of-text token. The probability of a
text is the sum over all its segmentations, computed in log space with the forward algorithm. Pieces
never cross word boundaries, so the sum factors into one lattice per word, and each distinct word in
the corpus is scored once. Words are split on ASCII whitespace, and only A-Z are lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
)

from clubmart.llm.batches import (
    Columns,
    map_batches,
    map_tasks,
    sizes_to_offsets,
    split_words,
)
from clubmart.llm.lattice import Vocabulary
from clubmart.llm.saved import load_model, save_model
from clubmart.session import scratch_space, written

# Weight of the vocabulary's prior probabilities, as a pseudo-count of observed pieces.
PRIOR_PIECES = 1000

# Additive smoothing constant for the word-level baseline.
BASE_SMOOTHING = 0.5

# Per-word columns that are summed for each document.
_SUM_SCHEMA = "known bigint, base double, score double"

_SAVED_SCHEMA = """
    edges array<bigint>, ends array<bigint>, log_probs array<double>, end_log_prob double"""


@dataclass(frozen=True)
class SubwordModel:
    """A fitted ``vocabulary`` and the natural log-probability of the end-of-text token."""

    vocabulary: Vocabulary
    end_log_prob: float

    def score(self, text: Column | str) -> Column:
        """Return the log10 probability of the full text, treating null as empty.

        This needs no shuffle, so it also works on streams. Distinct words are scored once per
        batch, whereas ``score_likelihood`` scores them once for the whole corpus.
        """

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            row_indices, word_indices, words = split_words(pc.ascii_lower(texts))
            row_scores = np.bincount(
                row_indices, self.word_scores(words)[word_indices], len(texts)
            )
            return pa.array(row_scores + self.end_log_prob / math.log(10))

        return score_texts(coalesce(text, lit("")))

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's log10 probability, marginalized over all its segmentations."""
        lattices = self.vocabulary.lattices(words)
        chunks = [
            lattice.log_likelihoods(self.vocabulary.log_probs)
            for _, lattice in lattices
        ]
        return np.concatenate([[], *chunks]) / math.log(10)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so later jobs can use it without retraining."""
        fields = vars(self.vocabulary) | {"end_log_prob": self.end_log_prob}
        save_model(spark, path, _SAVED_SCHEMA, fields)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SubwordModel":
        """Load a model written to ``path`` by ``save``."""
        fields = load_model(spark, path)
        end_log_prob = fields.pop("end_log_prob")
        arrays = {name: np.array(values) for name, values in fields.items()}
        return cls(Vocabulary(**arrays), end_log_prob)


@dataclass(frozen=True)
class _TrainingTotals:
    """Document, token and distinct token counts of the training set, including end-of-text."""

    documents: int
    tokens: int
    distinct_tokens: int

    def base_scores(self, counts: np.ndarray | int) -> np.ndarray:
        smoothed_total = self.tokens + BASE_SMOOTHING * (self.distinct_tokens + 1)
        return np.log10((counts + BASE_SMOOTHING) / smoothed_total)


def fit_subword_model(
    docs: DataFrame, vocabulary: Vocabulary, rounds: int = 2
) -> SubwordModel:
    """Fit a scoring model by adapting ``vocabulary`` to the full ``text`` of each row in ``docs``.

    Null text is treated as empty, duplicate rows all count, and other columns are ignored. With
    empty input or 0 ``rounds`` of expectation maximization, pieces keep their relative weights.
    """
    docs = docs.selectExpr("coalesce(string(text), '') AS text", "true AS is_training")
    with scratch_space(docs.sparkSession):
        word_counts = written(_word_counts(docs))
        return _adapt_vocabulary(
            word_counts, vocabulary, _compute_training_totals(docs, word_counts), rounds
        )


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    rounds: int = 2,
    common_words: int = 1 << 18,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full ``text`` of every row.

    Returns one row per input row, including duplicates. Null text is treated as empty, leaving only
    the end-of-text token. IDs, including nulls, are passed through, other columns are ignored, and
    a null ``is_training`` is treated as false. Without training rows, the vocabulary's prior
    probabilities apply and every token is unknown.

    - ``doc_id`` and ``score``: the ID and the model's log10 probability of the text.
    - ``n_tokens``: the word count plus end-of-text; ``n_known``: how many were seen in training.
    - ``base_score``: the baseline log10 probability from smoothed word counts.
    - ``train_tokens``: the total number of tokens in the training rows.

    Args:
        rounds: Expectation maximization iterations used to fit piece probabilities to the training
            rows. The set of pieces is fixed, and 0 also preserves their relative weights.
        common_words: Maximum number of frequent words to broadcast. Only the remaining words use a
            shuffle join, which avoids skew from hot keys. Does not affect the result.
    """
    docs = docs.select(
        expr("bigint(doc_id) AS doc_id"),
        expr("coalesce(string(text), '') AS text"),
        is_training.eqNullSafe(True).alias("is_training"),
    )
    word_counts = written(_word_counts(docs))
    totals = _compute_training_totals(docs, word_counts)
    model = _adapt_vocabulary(word_counts, vocabulary, totals, rounds)
    lexicon = written(_score_words(word_counts, model, totals))
    return _sum_word_scores(docs, lexicon, common_words).select(
        "doc_id",
        (col("n_words") + 1).alias("n_tokens"),
        (col("known") + int(totals.documents > 0)).alias("n_known"),
        lit(totals.tokens).cast("bigint").alias("train_tokens"),
        (col("base") + float(totals.base_scores(totals.documents))).alias("base_score"),
        (col("score") + model.end_log_prob / math.log(10)).alias("score"),
    )


def _word_counts(docs: DataFrame) -> DataFrame:
    """Count each ``word`` across all rows (``seen``) and across training rows (``learned``)."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        row_indices, word_indices, words = split_words(pc.ascii_lower(batch["text"]))
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)[row_indices]
        return {
            "word": words,
            "seen": np.bincount(word_indices, minlength=len(words)),
            "learned": np.bincount(word_indices[is_training], minlength=len(words)),
        }

    return (
        map_batches(
            docs.drop("doc_id"), count_words, "word binary, seen bigint, learned bigint"
        )
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"), F.sum("learned").alias("learned"))
    )


def _compute_training_totals(
    docs: DataFrame, word_counts: DataFrame
) -> _TrainingTotals:
    n_documents = docs.filter("is_training").count()
    n_words, n_distinct = word_counts.agg(
        expr("sum(learned)"), expr("count_if(learned > 0)")
    ).first()
    return _TrainingTotals(
        n_documents, (n_words or 0) + n_documents, n_distinct + (n_documents > 0)
    )


def _adapt_vocabulary(
    word_counts: DataFrame, vocabulary: Vocabulary, totals: _TrainingTotals, rounds: int
) -> SubwordModel:
    log_probs = vocabulary.log_probs
    n_pieces = PRIOR_PIECES + totals.tokens
    for _ in range(rounds):
        counts = PRIOR_PIECES * np.exp(vocabulary.log_probs)
        expected_counts = _expected_piece_counts(
            word_counts, vocabulary, log_probs
        ).toArrow()
        counts[expected_counts["piece"].to_numpy()] += expected_counts[
            "uses"
        ].to_numpy()
        n_pieces = counts.sum()
        log_probs = np.log(counts / n_pieces)
    end_prob = (totals.documents + 1) / (totals.documents + 1 + n_pieces)
    return SubwordModel(
        replace(vocabulary, log_probs=log_probs + math.log1p(-end_prob)),
        math.log(end_prob),
    )


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> DataFrame:
    """Compute the expected count (``uses``) of each ``piece`` in the training rows (E-step)."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(log_probs))
        for batch in batches:
            for chunk, lattice in vocabulary.lattices(batch["word"]):
                counts += lattice.expected_counts(
                    log_probs, batch["learned"][chunk].to_numpy()
                )
        yield {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}

    training_words = word_counts.filter("learned > 0").select("word", "learned")
    partial_counts = map_tasks(
        training_words, count_pieces, "piece bigint, uses double"
    )
    return partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses"))


def _score_words(
    word_counts: DataFrame, model: SubwordModel, totals: _TrainingTotals
) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        training_counts = batch["learned"].to_numpy()
        return {
            "word": batch["word"],
            "seen": batch["seen"],
            "known": np.sign(training_counts),
            "base": totals.base_scores(training_counts),
            "score": model.word_scores(batch["word"]),
        }

    return map_batches(
        word_counts, score_batch, f"word binary, seen bigint, {_SUM_SCHEMA}"
    )


def _sum_word_scores(
    docs: DataFrame, lexicon: DataFrame, common_words: int
) -> DataFrame:
    """For each row of ``docs``, compute ``n_words`` and sum its words' ``lexicon`` entries."""
    sum_cols = ("known", "base", "score")
    common_lookup = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_words(lexicon, common_words)
    )

    def sum_common_scores(batch: pa.RecordBatch) -> Columns:
        row_indices, word_indices, words = split_words(pc.ascii_lower(batch["text"]))
        lookup_indices = (
            pc.index_in(words, common_lookup.value["word"])
            .fill_null(-1)
            .to_numpy()[word_indices]
        )
        is_rare = lookup_indices < 0
        rare_offsets = sizes_to_offsets(
            np.bincount(row_indices[is_rare], minlength=len(batch))
        )
        common_rows, lookup_indices = row_indices[~is_rare], lookup_indices[~is_rare]
        return {
            "doc_id": batch["doc_id"],
            "n_words": np.bincount(row_indices, minlength=len(batch)),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, words.take(word_indices[is_rare])
            ),
        } | {
            name: np.bincount(
                common_rows,
                common_lookup.value[name].to_numpy()[lookup_indices],
                len(batch),
            )
            for name in sum_cols
        }

    schema = f"doc_id bigint, n_words bigint, rare array<binary>, {_SUM_SCHEMA}"
    partial_sums = map_batches(docs, sum_common_scores, schema)
    partial_sums = written(
        partial_sums.withColumn("row_id", monotonically_increasing_id())
    )
    rare_words = partial_sums.selectExpr("row_id", "explode(rare) AS word").join(
        lexicon, "word"
    )
    rare_sums = rare_words.groupBy("row_id").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in sum_cols)
    )
    return partial_sums.join(rare_sums, "row_id", "left").selectExpr(
        "doc_id",
        "n_words",
        *(f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in sum_cols),
    )


def _most_frequent_words(lexicon: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` words, taking whole frequency buckets from highest to lowest.

    Bucketing avoids a top-k, which would send ``limit`` rows from every partition to one task.
    """
    bucket = floor(4 * log2("seen"))
    histogram = sorted(lexicon.groupBy(bucket).count().collect(), reverse=True)
    n_buckets = np.searchsorted(
        np.cumsum([count for _, count in histogram]), limit, side="right"
    )
    cutoff_bucket = histogram[n_buckets][0] if n_buckets < len(histogram) else -1
    return (
        lexicon.filter(bucket > cutoff_bucket).drop("seen").toArrow().combine_chunks()
    )
