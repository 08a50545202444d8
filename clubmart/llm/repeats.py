"""Exact substring deduplication using a suffix array partitioned into buckets.

A window is the first ``width`` bytes of a suffix. Only suffixes with equal windows need to be
co-located, so suffixes are partitioned by a key that depends only on the window:

1. A window's anchor (minimizer) is the minimum hash of its short n-grams. Adjacent windows usually
   share an anchor and form a run. A window whose anchor occurs nowhere else cannot be a duplicate.
2. All windows with the same anchor go to the bucket of one document that contains it. A duplicated
   passage is therefore shuffled as a whole rather than once per suffix.
3. Each bucket's suffixes are sorted by difference cover, and adjacent windows are compared.
4. A bucket that is too large for one task is sorted in parts. The first occurrences from each part
   are then merged, keeping only the earliest occurrence of each window.

Hashes are used only for partitioning. Matches are decided by comparing bytes, so results are exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, struct, when

from clubmart.llm.batches import (
    Columns,
    changes,
    map_batches,
    map_tasks,
    sizes_to_offsets,
    concat_ranges,
    repartition_for_compute,
)
from clubmart.llm.corpus import DOCUMENT_KEY, document_key
from clubmart.llm.suffixes import repeated_windows
from clubmart.operators.joins import join_lookup
from clubmart.session import written

# Long documents are processed in segments of this many windows.
SEGMENT_WINDOWS = 1 << 15

_POSITION_MASK = (1 << 24) - 1
_BYTE_HASHES = np.random.default_rng(0).integers(
    2**64, size=256, dtype=np.uint64
) | np.uint64(1)


def remove_repeats(
    docs: DataFrame, width: int = 100, bucket_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts earlier in the corpus.

    For each input row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``
    and exclusive ``end``) and the ``kept`` bytes. Span boundaries may split a UTF-8 character.

    Occurrences are ordered by document id, then by offset. They may overlap but never cross
    document boundaries. Null text is treated as empty. Null ids sort last, and texts with the same
    id are ordered by hash. Rows with the same id and text are treated as one document and get the
    same result. Other columns are ignored, and empty input produces an empty result.

    Args:
        bucket_bytes: Approximate number of bytes sorted at a time. Buckets over three times this
            size are split into parts of this size. Does not affect the result.
    """
    texts = docs.select(
        expr("bigint(doc_id) AS doc_id"),
        *document_key(),
        expr("binary(coalesce(string(text), '')) AS data"),
    )
    passages = written(_find_shared_passages(written(_find_anchor_runs(texts, width))))
    bucketed = _assign_buckets(passages, width, bucket_bytes)
    part_runs = written(
        _find_repeats_within_parts(_with_passage_bytes(bucketed, texts, width), width)
    )
    repeats = part_runs.filter("undecided IS NULL").drop("undecided")
    runs = (
        repeats.unionByName(_find_repeats_across_parts(part_runs, width))
        .groupBy(*DOCUMENT_KEY)
        .agg(expr("flatten(sort_array(collect_list(array(start, windows)))) AS runs"))
    )
    return _remove_runs(texts.join(runs, list(DOCUMENT_KEY), "left"), width)


def _find_anchor_runs(texts: DataFrame, width: int) -> DataFrame:
    """Find runs of windows sharing an ``anchor``; ``recurs`` is set if it repeats in the run."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            results = []
            for row, text in enumerate(batch["data"].to_pylist()):
                data = np.frombuffer(text, np.uint8)
                for offset in range(0, len(data) - width + 1, SEGMENT_WINDOWS):
                    segment = data[offset : offset + SEGMENT_WINDOWS + width - 1]
                    starts, *other_columns = _segment_anchor_runs(segment, width)
                    results.append(
                        (np.full(len(starts), row), offset + starts, *other_columns)
                    )
            rows, *columns = map(np.concatenate, zip(*results, strict=True))
            runs = dict(
                zip(("start", "windows", "anchor", "recurs"), columns, strict=True)
            )
            yield {name: batch[name].take(rows) for name in DOCUMENT_KEY} | runs

    schema = "sort_id bigint, version bigint, start int, windows int, anchor bigint, recurs boolean"
    return map_tasks(
        texts.filter(f"length(data) >= {width}").drop("doc_id"), find_runs, schema
    )


def _segment_anchor_runs(data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Find the anchor runs in one segment.

    Hashes and sliding minima are both computed by doubling. Ties go to the leftmost n-gram.
    """
    hashes, ngram_size = _BYTE_HASHES.take(data), 1
    while 6 * ngram_size <= width:
        hashes = (
            hashes[:-ngram_size] * _BYTE_HASHES[ngram_size.bit_length()]
            + hashes[ngram_size:]
        )
        ngram_size *= 2
    minima = hashes & ~np.uint64(_POSITION_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while step := min(covered, width - ngram_size + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step

    boundaries = np.flatnonzero(changes(minima))
    anchors = hashes[minima[boundaries] & _POSITION_MASK].view(np.int64)
    is_new = changes(anchors)
    starts = boundaries[is_new]
    n_windows = np.append(starts[1:], len(minima)) - starts
    return starts, n_windows, anchors[is_new], np.append(~is_new[1:], False)[is_new]


def _find_shared_passages(anchor_runs: DataFrame) -> DataFrame:
    """Keep runs whose anchor is not unique, and merge adjacent runs with the same ``owner``."""
    segment_expr = f"start DIV {SEGMENT_WINDOWS}"
    owners = (
        anchor_runs.groupBy("anchor")
        .agg(
            expr(f"min(hash(sort_id, version, {segment_expr})) AS owner"),
            expr("sum(1 + int(recurs)) AS occurrences"),
        )
        .filter("occurrences > 1")
    )
    can_merge = "{0}.owner <=> {1}.owner AND {0}.start + {0}.windows <=> {1}.start"
    first_runs = (
        f"filter(found, (s, i) -> NOT ({can_merge.format('get(found, i - 1)', 's')}))"
    )
    last_runs = (
        f"filter(found, (s, i) -> NOT ({can_merge.format('s', 'get(found, i + 1)')}))"
    )
    passage = "struct(a.start, z.start + z.windows - a.start AS windows, a.owner)"
    return (
        join_lookup(anchor_runs, owners, ["anchor"], "inner")
        .groupBy(*DOCUMENT_KEY, expr(segment_expr))
        .agg(expr("sort_array(collect_set(struct(start, windows, owner))) AS found"))
        .selectExpr(
            *DOCUMENT_KEY,
            f"inline(zip_with({first_runs}, {last_runs}, (a, z) -> {passage}))",
        )
        .toDF(*DOCUMENT_KEY, "start", "windows", "owner")
    )


def _assign_buckets(passages: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    """Assign each passage a ``bucket`` and ``part``, splitting oversized buckets into ``parts``."""
    size = F.sum(col("windows") + width - 1)
    n_buckets = 1 + (passages.agg(size).first()[0] or 0) // bucket_bytes
    bucketed = passages.withColumn("bucket", expr(f"pmod(owner, {n_buckets})"))
    n_parts = when(size > 3 * bucket_bytes, ceil(size / bucket_bytes)).otherwise(1)
    part_counts = bucketed.groupBy("bucket").agg(n_parts.alias("parts"))
    part_id = expr("pmod(xxhash64(sort_id, version, start), parts)")
    return join_lookup(bucketed, part_counts, ["bucket"], "inner").withColumn(
        "part", part_id
    )


def _with_passage_bytes(passages: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Extract each passage's ``data`` from the deduplicated documents."""
    passages_by_doc = passages.groupBy(*DOCUMENT_KEY).agg(
        expr("collect_list(struct(start, windows, bucket, part, parts)) AS cuts")
    )
    return (
        texts.dropDuplicates(DOCUMENT_KEY)
        .join(passages_by_doc, list(DOCUMENT_KEY))
        .selectExpr(*DOCUMENT_KEY, "data", "inline(cuts)")
        .withColumn("data", expr(f"substring(data, start + 1, windows + {width - 1})"))
    )


def _find_repeats_within_parts(passages: DataFrame, width: int) -> DataFrame:
    """Find runs of repeated windows within each part.

    For split buckets, also return the remaining runs, with their bytes in ``undecided``.
    """
    sort_keys = [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]

    def find_repeats(part: pa.Table) -> pa.Table:
        part = part.sort_by(sort_keys)
        text = b"".join(part["data"].to_pylist())
        n_windows = part["windows"].to_numpy()
        offsets = sizes_to_offsets(n_windows + width - 1)
        is_window = np.zeros(len(text), bool)
        is_window[concat_ranges(offsets[:-1], n_windows)] = True
        is_repeated = repeated_windows(np.frombuffer(text, np.uint8), is_window, width)

        is_boundary = changes(is_repeated) | changes(is_window)
        is_boundary[offsets[:-1]] = True
        starts = np.flatnonzero(is_boundary)
        should_emit = (is_window if part["parts"][0].as_py() > 1 else is_repeated)[
            starts
        ]
        starts, sizes = (
            starts[should_emit],
            np.diff(starts, append=len(text))[should_emit],
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        undecided = [
            None if is_repeated[start] else text[start : start + size + width - 1]
            for start, size in zip(starts.tolist(), sizes.tolist(), strict=True)
        ]
        runs = {
            "start": pa.array(
                part["start"].to_numpy()[rows] + starts - offsets[rows], pa.int32()
            ),
            "windows": pa.array(sizes, pa.int32()),
            "undecided": pa.array(undecided, pa.binary()),
        }
        return pa.table({name: part[name].take(rows) for name in DOCUMENT_KEY} | runs)

    schema = "sort_id bigint, version bigint, start int, windows int, undecided binary"
    return (
        repartition_for_compute(passages, "bucket", "part")
        .groupBy("bucket", "part")
        .applyInArrow(find_repeats, schema)
    )


def _find_repeats_across_parts(part_runs: DataFrame, width: int) -> DataFrame:
    """Return the undecided runs, excluding each window's first occurrence in the corpus.

    Any number of parts may emit the same bytes. Partial aggregation reduces identical runs, and
    then identical windows, to their earliest occurrence before each shuffle, so no single task
    receives every copy of a passage.
    """
    run_key = [*DOCUMENT_KEY, "start"]
    undecided = part_runs.filter("undecided IS NOT NULL")
    first_occurrences = (
        undecided.groupBy("undecided")
        .agg(F.min(struct(*run_key)).alias("run"))
        .selectExpr("*", f"explode(sequence(0, length(undecided) - {width})) AS step")
        .selectExpr("run", "step", f"substring(undecided, step + 1, {width}) AS window")
        .groupBy("window")
        .agg(expr("min(struct(run, step)) AS first"))
        .select("first.run.*", "first.step")
        .groupBy(*run_key)
        .agg(expr("sort_array(collect_list(step)) AS steps"))
    )
    gaps_expr = """zip_with(
        array_prepend(coalesce(steps, array()), -1),
        array_append(coalesce(steps, array()), windows),
        (a, z) -> named_struct('start', start + a + 1, 'windows', z - a - 1))"""
    return (
        undecided.drop("undecided")
        .join(first_occurrences, run_key, "left")
        .selectExpr(
            *DOCUMENT_KEY, f"inline(filter({gaps_expr}, gap -> gap.windows > 0))"
        )
    )


def _remove_runs(texts: DataFrame, width: int) -> DataFrame:
    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        doc_bytes = batch["data"].to_pylist()
        doc_spans = [
            _merge_covered_spans(runs or [], width)
            for runs in batch["runs"].to_pylist()
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": list(map(len, doc_bytes)),
            "spans": doc_spans,
            "kept": list(map(_remove_spans, doc_bytes, doc_spans)),
        }

    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    return map_batches(
        texts.select("doc_id", "data", "runs"), deduplicate_batch, schema
    )


def _merge_covered_spans(runs: list[int], width: int) -> list[tuple[int, int]]:
    """Merge sorted window runs, given as flattened (start, count) pairs, into maximal byte spans."""
    spans = []
    for start, n_windows in zip(runs[::2], runs[1::2], strict=True):
        span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
        spans.append((span_start, start + n_windows + width - 1))
    return spans


def _remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
