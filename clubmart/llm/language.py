"""Hierarchical language identification: predict the family, then the language within it.

A one-vs-rest linear SVM scores each family. Within the predicted family, one-vs-one SVMs vote on
the language, so each classifier only has to separate two related languages. All classifiers are
trained in parallel, one per task. Prediction is a plain scan without a shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    broadcast,
    col,
    lit,
    lower,
    rlike,
    when,
    xxhash64,
)

from clubmart.llm.batches import (
    Columns,
    concat_text_bytes,
    map_batches,
    repartition_for_compute,
)
from clubmart.llm.linear import (
    FEATURES,
    NgramSpec,
    SparseRows,
    featurize,
    fit_svm,
    logistic,
)
from clubmart.llm.saved import load_model, save_model

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily mistaken for one another.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

# Each classifier uses 1 MB in every task, so inputs with more labels than this are rejected.
MAX_LANGUAGES = 256

# Scale factor for converting an SVM margin to log-odds.
LOG_ODDS_PER_MARGIN = 4.0

_MAX_NGRAM_LENGTH = 4
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)

# The language IDs in the positive and negative classes of a binary classifier.
BinaryProblem = tuple[tuple[int, ...], tuple[int, ...]]

_SAVED_SCHEMA = """
    languages array<string>, families array<array<int>>,
    contests array<array<array<int>>>, weights array<binary>"""


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted model holding ``languages``, their IDs by family, and weights per binary problem."""

    languages: list[str]
    families: list[tuple[int, ...]]
    machines: dict[BinaryProblem, np.ndarray]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the whole text's predicted ``lang`` and a ``score`` from 0 to 1.

        The score is the family confidence times the language's lowest one-vs-one confidence.
        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties resolve to the language that sorts first.
        """

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            langs = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            if self.languages and texts.null_count < len(texts):
                has_letters = texts.is_valid().to_numpy(zero_copy_only=False)
                results = [
                    self._decide(rows)
                    for rows in _normalized_ngram_features(texts.drop_null())
                ]
                lang_ids, scores[has_letters] = map(
                    np.concatenate, zip(*results, strict=True)
                )
                langs[has_letters] = np.array(self.languages, object)[lang_ids]
            columns = [pa.array(langs, pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(columns, ["lang", "score"])

        return predict_language(_normalize_text(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later jobs do not need labelled data."""
        model_data = {
            "languages": self.languages,
            "families": self.families,
            "contests": list(self.machines),
            "weights": [weights.tobytes() for weights in self.machines.values()],
        }
        save_model(spark, path, _SAVED_SCHEMA, model_data)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load the model that ``save`` wrote to ``path``."""
        model_data = load_model(spark, path)
        classifiers = {
            tuple(map(tuple, problem)): np.frombuffer(weights, np.float32)
            for problem, weights in zip(
                model_data["contests"], model_data["weights"], strict=True
            )
        }
        return cls(
            model_data["languages"],
            list(map(tuple, model_data["families"])),
            classifiers,
        )

    def _decide(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        n_rows = len(rows.offsets) - 1
        family_ids = np.zeros(n_rows, int)
        scores = np.ones(n_rows)
        if problems := _family_binary_problems(self.families):
            margins = np.array(
                [rows.margins(self.machines[problem]) for problem in problems]
            )
            second_best, best = np.sort(margins, axis=0)[-2:]
            family_ids = margins.argmax(axis=0)
            scores = logistic(LOG_ODDS_PER_MARGIN * (best - second_best) / 2)

        lang_ids = np.zeros(n_rows, int)
        for family_id in np.unique(family_ids):
            indices = np.flatnonzero(family_ids == family_id)
            lang_ids[indices], min_margins = self._duel(
                rows, indices, self.families[family_id]
            )
            scores[indices] *= logistic(LOG_ODDS_PER_MARGIN * min_margins)
        return lang_ids, scores

    def _duel(
        self, rows: SparseRows, indices: np.ndarray, family: tuple[int, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the one-vs-one vote winner and its minimum margin for each row in ``indices``."""
        margins = np.full((len(family), len(family), len(indices)), np.inf)
        for (i, lang_a), (j, lang_b) in combinations(enumerate(family), 2):
            margins[i, j] = rows.margins(self.machines[(lang_a,), (lang_b,)])[indices]
            margins[j, i] = -margins[i, j]
        min_margins = margins.min(axis=1)
        best = ((margins > 0).sum(axis=1) + logistic(min_margins) / 2).argmax(axis=0)
        return np.array(family)[best], min_margins[best, np.arange(len(indices))]


def fit_language_identifier(
    docs: DataFrame,
    families: Mapping[str, Iterable[str]] = FAMILIES,
    examples_per_language: int = 1000,
    cost: float = 10.0,
) -> LanguageIdentifier:
    """Fit a language identifier on the rows of ``docs`` with non-null ``text`` and ``lang``.

    Other columns are ignored. Empty input produces a model with no languages.

    Args:
        families: Groups of related languages. An unlisted language forms its own family. A label
            with a region or script, such as ``pt-BR`` or ``zh_Hant``, joins its language's family.
        examples_per_language: Sample size per language; each classifier trains on at most twice
            this many examples. Texts are sampled by hash, so duplicates count once.
        cost: The SVM ``C`` parameter, which weights the hinge loss relative to the margin.
    """
    labelled_df = docs.selectExpr(
        "string(text) AS text", "string(lang) AS lang"
    ).dropna()
    distinct_counts_df = labelled_df.groupBy("lang").agg(approx_count_distinct("text"))
    counts = dict(distinct_counts_df.take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    languages = sorted(counts)

    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    lang_ids_by_family = defaultdict(list)
    for lang_id, lang in enumerate(languages):
        code = lang if lang in family_by_lang else re.split("[-_]", lang.lower())[0]
        lang_ids_by_family[family_by_lang.get(code, code)].append(lang_id)
    family_groups = [tuple(lang_ids) for lang_ids in lang_ids_by_family.values()]
    pair_problems = [
        ((a,), (b,)) for family in family_groups for a, b in combinations(family, 2)
    ]

    classifiers = {}
    if problems := _family_binary_problems(family_groups) + pair_problems:
        examples_df = _sample_examples(labelled_df, counts, examples_per_language)
        classifiers = _fit_binary_classifiers(
            examples_df, problems, examples_per_language, cost
        )
    return LanguageIdentifier(languages, family_groups, classifiers)


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows whose ``text`` scores above ``min_score`` in any language.

    Texts without letters are always dropped. If the model has no languages, all others are kept.
    """
    if not identifier.languages:
        return docs.filter(_normalize_text("text").isNotNull())
    return docs.filter(identifier.identify("text")["score"] > min_score)


def _family_binary_problems(families: list[tuple[int, ...]]) -> list[BinaryProblem]:
    all_lang_ids = {lang_id for family in families for lang_id in family}
    problems = [
        (family, tuple(sorted(all_lang_ids - set(family)))) for family in families
    ]
    return problems if len(families) > 1 else []


def _normalize_text(text: Column | str) -> Column:
    """Lowercase the text, or return null if it has no letters."""
    return when(rlike(text, lit(r"\p{L}")), lower(text))


def _normalized_ngram_features(texts: pa.Array) -> Iterator[SparseRows]:
    """Yield the L2-normalized square roots of the texts' n-gram counts, in small chunks."""
    for counts in featurize(texts, LETTER_NGRAMS):
        yield counts.normalized(np.sqrt(counts.values))


def _count_letter_ngrams(texts: pa.Array) -> SparseRows:
    """Count byte n-grams of length 2 to 4, collapsing runs of ASCII non-letters to one space."""
    data, sizes = concat_text_bytes(texts, b" ", b" ")
    data = _LETTERS_ONLY.take(data)
    row_ids = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
    keep_mask = np.ones(len(data), bool)
    keep_mask[1:] = (
        (data[1:] != _SPACE) | (data[:-1] != _SPACE) | (row_ids[1:] != row_ids[:-1])
    )
    data = data[keep_mask].astype(np.uint32)
    row_ids = row_ids[keep_mask]

    ngrams, ngram_row_ids, ngram = [], [], data
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngram = ngram[:-1] << 8 | data[offset:]
        is_same_row = row_ids[:-offset] == row_ids[offset:]
        ngrams.append(ngram[is_same_row])
        ngram_row_ids.append(row_ids[offset:][is_same_row])
    return SparseRows.counted(
        np.concatenate(ngram_row_ids), np.concatenate(ngrams), len(sizes)
    )


# Chunks of a long text overlap by eight letter bytes, so scripts without spaces can also be split.
LETTER_NGRAMS = NgramSpec(
    _count_letter_ngrams, re.compile(rb"(?:[^A-Za-z\x80-\xff]*+[A-Za-z\x80-\xff]){8}")
)


def _sample_examples(
    labelled_df: DataFrame, counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample the texts with the lowest hashes in each language and extract their features.

    The ``place`` column estimates each text's rank from its hash, which avoids a sort.
    """
    languages = sorted(counts)
    lang_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
    lang_counts = lit([float(counts[lang]) for lang in languages])
    estimated_rank = (xxhash64("text") / 2.0**64 + 0.5) * lang_counts[lang_id]
    sampled_df = (
        labelled_df.select(
            lang_id.alias("language"), estimated_rank.alias("place"), "text"
        )
        .filter(col("place") < sample_size)
        .withColumn("text", _normalize_text("text"))
        .dropna()
        .dropDuplicates(["language", "place"])
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        chunks = list(_normalized_ngram_features(batch["text"]))
        return {
            "language": batch["language"],
            "place": batch["place"],
            "features": pa.concat_arrays(
                [rows.as_lists(rows.features) for rows in chunks]
            ),
            "values": pa.concat_arrays([rows.as_lists(rows.values) for rows in chunks]),
        }

    schema = "language int, place double, features array<int>, values array<float>"
    return map_batches(sampled_df, extract_features, schema)


def _fit_binary_classifiers(
    examples_df: DataFrame, problems: list[BinaryProblem], class_size: int, cost: float
) -> dict[BinaryProblem, np.ndarray]:
    """Fit one SVM per problem in parallel. A class's languages share ``class_size`` examples."""
    assignments = [
        (problem_id, lang_id, sign, -(-class_size // len(lang_ids)))
        for problem_id, problem in enumerate(problems)
        for sign, lang_ids in zip((1, -1), problem, strict=True)
        for lang_id in lang_ids
    ]
    columns = map(pa.array, zip(*assignments, strict=True))
    assignment_table = pa.table(
        list(columns), ["contest", "language", "sign", "places"]
    )
    training_df = examples_df.join(
        broadcast(examples_df.sparkSession.createDataFrame(assignment_table)),
        "language",
    ).filter("place < places")

    def fit(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by(
            [("place", "ascending"), ("language", "ascending")]
        )
        (batch,) = sorted_group[: 2 * class_size].to_batches()
        rows = SparseRows.from_lists(batch["features"], batch["values"])
        weights = fit_svm(rows, batch["sign"].to_numpy(), cost)
        return pa.table(
            {"contest": batch["contest"][:1], "weights": [weights.tobytes()]}
        )

    grouped = repartition_for_compute(training_df, "contest").groupBy("contest")
    weights = dict(
        grouped.applyInArrow(fit, "contest bigint, weights binary").collect()
    )
    zero_weights = bytes(4 * (FEATURES + 1))
    return {
        problem: np.frombuffer(weights.get(problem_id, zero_weights), np.float32)
        for problem_id, problem in enumerate(problems)
    }
