"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each n-gram in a text is weighted by the log ratio of its frequency in good and bad texts, and a
linear hinge-loss model is fitted on these values. Training examples are partitioned into shards,
which are fitted in parallel before their weights are averaged. Scoring is a scan with no shuffle.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from clubmart.llm.batches import (
    Columns,
    changes,
    concat_text_bytes,
    map_batches,
    sizes_to_offsets,
    repartition_for_compute,
)
from clubmart.llm.linear import (
    FEATURES,
    INTERCEPT_VALUE,
    NgramSpec,
    SparseRows,
    featurize,
    fit_svm,
    logistic,
)
from clubmart.llm.saved import load_model, save_model
from clubmart.session import written

CALIBRATION_FOLDS = 3
SHAPE_NGRAM_LENGTH = 4

_SPACE, _LETTER, _DIGIT, _SYMBOL = range(4)
_CAPITALIZED, _CAPITALS, _REPEATED = range(4, 7)


def _byte_class(byte: bytes) -> int:
    if byte.isspace():
        return _SPACE
    if byte.isalpha() or not byte.isascii():
        return _LETTER
    return _DIGIT if byte.isdigit() else _SYMBOL


_CLASSES = np.array([_byte_class(bytes([byte])) for byte in range(256)], np.uint8)
_IS_CAPITAL = np.array([bytes([byte]).isupper() for byte in range(256)])
_HASH_MULTIPLIER = np.uint32(0x01000193)


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted NBSVM model with per-feature log-count ``ratios`` and log-odds ``weights``."""

    ratios: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good quality, independent of other rows.

        Null text is treated as empty and scored using only the intercept.
        """

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            log_odds = [
                _scale_features(rows, self.ratios).margins(self.weights)
                for rows in featurize(texts, TOKEN_NGRAMS)
            ]
            return pa.array(logistic(np.concatenate([[], *log_odds])))

        return predict_proba(coalesce(text, lit("")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory, so that later jobs can score without labels."""
        params = {"ratios": self.ratios.tobytes(), "weights": self.weights.tobytes()}
        save_model(spark, path, "ratios binary, weights binary", params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a classifier written to ``path`` by ``save``."""
        params = load_model(spark, path)
        return cls(
            **{name: np.frombuffer(data, np.float32) for name, data in params.items()}
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    shard_examples: int = 4_000,
    cost: float = 3.0,
) -> QualityClassifier:
    """Fit a classifier on the ``docs`` whose ``doc_id`` has a ``label`` of 1 (good) or 0 (bad).

    Other labels, null ids and other columns are ignored. Examples are deduplicated by id, keeping
    the lowest label and one of the texts. With no training examples, every text scores 0.5.

    Args:
        max_examples: Maximum number of labelled ids to train on, sampled by hash. This bounds the
            size of the labels table, which is broadcast to avoid shuffling the corpus.
        shard_examples: Approximate number of training examples per task.
        cost: The SVM's C parameter, which weights the hinge loss against the margin term.
    """
    examples = written(_sample_examples(docs, labels, max_examples))
    ratios = _log_count_ratios(examples)
    n_shards = max(1, -(-examples.count() // shard_examples))

    def fit_shard(group: pa.Table) -> pa.Table:
        batch = group.sort_by("draw").to_batches()[0]
        rows = _scale_features(SparseRows.from_lists(batch["features"]), ratios)
        weights = _fit_calibrated_svm(rows, 2 * batch["label"].to_numpy() - 1, cost)
        return pa.table({"shard": batch["shard"][:1], "weights": [weights.tobytes()]})

    sharded = repartition_for_compute(
        examples.withColumn("shard", pmod("draw", lit(n_shards))), "shard"
    )
    models = (
        sharded.groupBy("shard")
        .applyInArrow(fit_shard, "shard bigint, weights binary")
        .collect()
    )
    weights = np.zeros(FEATURES + 1, np.float32)
    for _, shard_weights in sorted(models):
        weights += np.frombuffer(shard_weights, np.float32) / len(models)
    return QualityClassifier(ratios, weights)


def _count_token_ngrams(texts: pa.Array) -> SparseRows:
    """Count token unigrams, token bigrams and token shape n-grams.

    A token is a run of letters, of digits or of symbols. Shape features let the model generalize
    patterns of capitalization, repetition and symbol noise to unseen words.
    """
    data, sizes = concat_text_bytes(texts, b"", b" ")
    classes = _CLASSES.take(data)
    starts = np.flatnonzero(changes(classes))
    lengths = np.diff(starts, append=len(data))
    positions = np.arange(len(data), dtype=np.uint32) - np.repeat(
        starts.astype(np.uint32), lengths
    )
    terms = (positions << 8 | data) * np.uint32(0x85EBCA6B)
    hashes = np.add.reduceat(
        (terms ^ terms >> 15) * _HASH_MULTIPLIER, starts, dtype=np.uint32
    )

    is_token = classes[starts] != _SPACE
    starts = starts[is_token]
    lengths = lengths[is_token]
    tokens = hashes[is_token]
    rows = (np.searchsorted(sizes_to_offsets(sizes), starts, side="right") - 1).astype(
        np.uint32
    )
    is_bigram = rows[1:] == rows[:-1]
    ngrams = [tokens, (tokens[:-1] * _HASH_MULTIPLIER + tokens[1:])[is_bigram]]
    ngram_rows = [rows, rows[1:][is_bigram]]

    shapes = classes[starts].astype(np.uint32)
    shapes[_IS_CAPITAL[data[starts]]] = _CAPITALIZED
    shapes[_IS_CAPITAL[data[starts + lengths - 1]]] = _CAPITALS
    shapes[1:][is_bigram & (tokens[1:] == tokens[:-1])] = _REPEATED
    shape_ngrams = shapes
    for offset in range(1, SHAPE_NGRAM_LENGTH):
        shape_ngrams = shape_ngrams[:-1] << 3 | shapes[offset:]
        is_same_row = rows[:-offset] == rows[offset:]
        ngrams.append(shape_ngrams[is_same_row])
        ngram_rows.append(rows[offset:][is_same_row])
    return SparseRows.counted(
        np.concatenate(ngram_rows), np.concatenate(ngrams), len(sizes)
    )


# Chunks of a long text overlap by eight tokens of any type, so numeric tables can be split too.
TOKEN_NGRAMS = NgramSpec(
    _count_token_ngrams,
    re.compile(
        rb"(?:\s*+(?:[A-Za-z\x80-\xff]++|[0-9]++|[^\sA-Za-z0-9\x80-\xff]++)){8}"
    ),
)


def _scale_features(rows: SparseRows, ratios: np.ndarray) -> SparseRows:
    """Set each present feature to its log-count ratio, regardless of its count, and normalize."""
    return rows.normalized(ratios.take(rows.features))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(min(label)) AS label"), xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
    )
    texts = (
        docs.selectExpr("doc_id", "coalesce(string(text), '') AS text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        lists = [
            rows.as_lists(rows.features)
            for rows in featurize(batch["text"], TOKEN_NGRAMS)
        ]
        return {
            "draw": batch["draw"],
            "label": batch["label"],
            "features": pa.concat_arrays(lists),
        }

    return map_batches(
        texts, extract_features, "draw bigint, label int, features array<int>"
    )


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed frequency in good versus bad texts."""
    feature_counts = (
        examples.select("label", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(expr("sum(label) AS good"), expr("sum(1 - label) AS bad"))
        .toArrow()
    )
    counts = np.zeros((2, FEATURES))
    counts[:, feature_counts["feature"].to_numpy()] = (
        feature_counts["good"],
        feature_counts["bad"],
    )
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Smooth both classes by one pseudocount of the smaller class, so unseen features are neutral.
    good, bad = frequencies + 1 / max(counts.sum(axis=1).min(), 1)
    return np.log(good / bad).astype(np.float32)


def _fit_calibrated_svm(
    rows: SparseRows, targets: np.ndarray, cost: float
) -> np.ndarray:
    """Fit an SVM and Platt-scale its weights on cross-validated margins to produce log-odds."""
    folds = np.arange(len(targets)) % CALIBRATION_FOLDS
    margins = np.zeros(len(targets))
    for fold in range(CALIBRATION_FOLDS):
        held_out = folds == fold
        margins[held_out] = rows.margins(fit_svm(rows, targets * ~held_out, cost))[
            held_out
        ]
    slope, intercept = _fit_sigmoid(margins, targets > 0)
    weights = fit_svm(rows, targets, cost) * np.float32(slope)
    weights[-1] += intercept / INTERCEPT_VALUE
    return weights


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a sigmoid's slope and intercept, regularized towards 2 and 0 for small samples."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([2.0, 0.0])
    # Precondition with the inverse of an upper bound on the Hessian, so every step lowers the loss.
    preconditioner = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    coefs = prior.copy()
    for _ in range(500):
        coefs -= preconditioner @ (
            inputs.T @ (logistic(inputs @ coefs) - labels) + coefs - prior
        )
    return coefs
