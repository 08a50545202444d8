"""Detect and redact credentials in text using only built-in DataFrame functions.

Each rule's regex runs only on the candidate documents returned by the trigram index.
A rule with no required trigram, such as a run of hex digits, runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from clubmart.functions.text import literal
from clubmart.llm.corpus import DOCUMENT_KEY, document_key, unpack_rows
from clubmart.llm.trigrams import MATCH_ALL, search_index, trigram_index, trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. Matches whose capture ``group`` is shorter than
    ``min_length`` characters are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to common credential names, cloud access key IDs, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,31}-----",
    ),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES

_SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int, kind: string>>"

# array_append copies the array, and substring scans from the start of the text. Processing spans
# in chunks of this size avoids quadratic time on texts with very many secrets.
_CHUNK_SIZE = 256


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Scan the full ``text`` of each row and add a ``spans`` column locating its secrets.

    Each span holds the match's ``start`` and exclusive ``end`` in code points, plus the ``rule``
    index and its ``kind``. Spans are sorted by start, then by rule, and spans from different rules
    may overlap. Null text has no spans. An existing ``spans`` column is replaced.
    Rows with null or duplicate IDs are scanned normally, and empty input returns no rows.

    Args:
        index: A precomputed ``trigram_index`` of ``docs``. If omitted, it is built on the fly.
    """
    return unpack_rows(_with_spans(docs, rules, index), "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping or adjacent spans."""
    redacted_text = expr(
        f"if(size(spans) = 0, text, array_join({_non_secret_parts()}, {literal(mask)}))"
    )
    scanned_df = _with_spans(docs, rules, index=None)
    return unpack_rows(
        scanned_df.withColumn("row", col("row").withField("text", redacted_text))
    )


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if queries[rule] != MATCH_ALL]
    postings_df = trigram_index(docs) if index is None else index
    candidates_df = search_index(postings_df, [queries[rule] for rule in indexed_rules])

    span_exprs = [f"cast(array() AS {_SPANS_SCHEMA})"]
    for rule_idx, rule in enumerate(rules):
        is_candidate = (
            f"hits[{indexed_rules.index(rule)}] <=> true"
            if rule in indexed_rules
            else "true"
        )
        is_match = f"{is_candidate} AND text RLIKE {literal(rule.pattern)}"
        span_exprs.append(f"if({is_match}, {_rule_spans(rule, rule_idx)}, array())")
    return (
        docs.select(*document_key(), struct("*").alias("row"))
        .join(candidates_df, list(DOCUMENT_KEY), "left")
        .selectExpr("row", "string(row.text) AS text", "hits")
        .selectExpr(
            "row", "text", f"sort_array(concat({', '.join(span_exprs)})) AS spans"
        )
    )


def _rule_spans(rule: SecretRule, rule_idx: int) -> str:
    """Build SQL that derives a rule's spans in a matching ``text`` from match and gap lengths."""
    pattern = literal(rule.pattern)
    part_lengths = f"""transform(
        arrays_zip(
            split(text, {pattern}),
            regexp_extract_all(text, {pattern}, 0),
            regexp_extract_all(text, {pattern}, {rule.group})),
        part -> named_struct(
            'gap', length(part.`0`), 'size', length(part.`1`), 'secret', length(part.`2`)))"""
    end_offsets = _prefix_scan(
        "{} + {}", "transform(parts, part -> part.gap + coalesce(part.size, 0))"
    )
    spans = f"""zip_with(parts, {end_offsets}, (part, stop) -> if(
        part.secret >= {rule.min_length},
        named_struct(
            'start', stop - part.size, 'rule', {rule_idx}, 'end', stop, 'kind', {literal(rule.kind)}),
        null))"""
    return _let("parts", part_lengths, f"filter({spans}, span -> span IS NOT NULL)")


def _non_secret_parts() -> str:
    """Build SQL for the substrings of ``text`` outside ``spans``, which must be non-empty."""
    running_max_ends = (
        f"array_prepend({_prefix_scan('greatest({}, {})', 'spans.end')}, 0)"
    )
    gaps = f"""filter(
        zip_with({running_max_ends}, array_append(spans.start, length(text)), (a, z) -> struct(a, z)),
        (gap, n) -> gap.a < gap.z OR n IN (0, size(spans)))"""
    chunk_text = "substring(text, gaps[0].a + 1, gaps[size(gaps) - 1].z - gaps[0].a)"
    parts = "transform(gaps, gap -> substring(stretch, gap.a - gaps[0].a + 1, gap.z - gap.a))"
    return f"flatten(transform({_chunk_array(gaps)}, gaps -> {_let('stretch', chunk_text, parts)}))"


def _prefix_scan(op_template: str, array_expr: str) -> str:
    """Build SQL for an inclusive prefix scan of a non-empty int array, with initial value 0."""

    def build_scan(values: str, initial: str) -> str:
        next_value = op_template.format("done[size(done) - 1]", "n")
        return f"aggregate({values}, array({initial}), (done, n) -> array_append(done, {next_value}))"

    chunk_totals = f"transform(blocks, block -> aggregate(block, 0, (m, n) -> {op_template.format('m', 'n')}))"
    chunk_scan = f"slice({build_scan('block', 'bases[b]')}, 2, {_CHUNK_SIZE})"
    results = _let(
        "bases",
        build_scan(chunk_totals, "0"),
        f"transform(blocks, (block, b) -> {chunk_scan})",
    )
    return f"flatten({_let('blocks', _chunk_array(array_expr), results)})"


def _chunk_array(array_expr: str) -> str:
    """Build SQL that splits a non-empty array into chunks of at most ``_CHUNK_SIZE`` elements."""
    slices = f"transform(sequence(1, size(whole), {_CHUNK_SIZE}), at -> slice(whole, at, {_CHUNK_SIZE}))"
    return _let("whole", array_expr, slices)


def _let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in the SQL ``body`` so it is evaluated once, even inside loops."""
    return f"transform(array({value}), {name} -> {body})[0]"
