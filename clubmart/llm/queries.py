"""Queries that run each operator on a full table in a corpus directory with production settings.

Results are kept compact: where an operator returns ids, texts or spans, the query reports their
counts and digests, so that two runs or two corpora are easy to compare.
"""

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from clubmart.llm.corpus import in_fold, read_table, word_count
from clubmart.llm.language import fit_language_identifier
from clubmart.llm.lattice import Vocabulary
from clubmart.llm.likelihood import score_likelihood
from clubmart.llm.mixing import mix_sources, assign_cyclic_weights
from clubmart.llm.neighbours import GraphIndex
from clubmart.llm.packing import pack_pieces
from clubmart.llm.pivots import near_duplicate_vectors
from clubmart.llm.quality import fit_quality_classifier
from clubmart.llm.repeats import remove_repeats
from clubmart.llm.secrets import BASE_RULES, find_secrets
from clubmart.llm.simhash import near_duplicate_groups
from clubmart.llm.tokens import token_pieces

PACKING_TOKENIZER = "word_bpe_49k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048
END_ID = 0
GOOD_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)

# The packing tokenizer always has a token boundary after whitespace, after a digit, and between a
# Latin, hiragana or Han letter and these punctuation marks.
PACKING_BREAKS = re.compile(
    r'[ \n0-9]|[A-Za-z\u3041-\u3096\u4e00-\u9fa5](?=["()+,./:;=\[\]{}\u3001\u3002\uff0c])'
)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``token_pieces`` with the training tokenizer and add an ``ids_crc32`` checksum."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = token_pieces(
        docs,
        tokenizer_path,
        SEQUENCE_LENGTH,
        END_ID,
        by_word=True,
        breaks=PACKING_BREAKS,
    )
    return pieces.select(
        *pieces.drop("ids").columns, crc32("ids").alias("ids_crc32"), "ids"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, using the fewest the search can find."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's smallest id."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    classifier = fit_quality_classifier(
        docs, labels.selectExpr("doc_id", "quality AS label")
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    ).withColumn("predicted", (col("score") >= GOOD_QUALITY).cast("int"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors at cosine >= 0.98, count their links and flag those to keep."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def likelihood_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability, holding out 20% of the documents from training."""
    vocabulary = Vocabulary.read(tokenizer_file(SCORING_VOCABULARY, tokenizer_dir))
    held_out = in_fold(5, 1)
    scores = score_likelihood(
        read_table(spark, data_dir, "documents"), vocabulary, ~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    prediction = fit_language_identifier(docs.filter(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr("doc_id", "held_out", "found.lang AS lang_pred", "found.score")


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's removal counts and output digest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, cycling source weights through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    mix = mix_sources(
        sizes, assign_cyclic_weights(docs, SOURCE_WEIGHTS), size=col("size")
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and digest."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_spans = f"filter(spans, s -> s.rule < {len(BASE_RULES)})"
    count_exprs = [
        f"bigint(size(filter(spans, s -> s.rule = {rule_index}))) AS n_{rule.kind}"
        for rule_index, rule in enumerate(BASE_RULES)
    ]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(docs).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans(base_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
