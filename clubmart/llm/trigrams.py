"""Trigram inverted index and Boolean queries for prefiltering regex searches.

Every match of ``secret|token`` contains ``sec AND ecr AND cre AND ret`` or ``tok AND oke AND ken``,
so only documents in those postings need to be searched (Cox, 2012). The index is lowercased and
queries are ASCII-only, which can cause false positives but never false negatives. All corpus
processing uses DataFrame operations.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, expr, lit

from clubmart.llm.corpus import DOCUMENT_KEY, document_key

# Maximum number of literal strings that a subpattern may expand to.
MAX_EXPANSIONS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean ``AND`` or ``OR`` over trigrams and nested queries."""

    operator: str
    terms: frozenset["TrigramQuery | str"]

    @classmethod
    def all_of(cls, terms: Iterable["TrigramQuery | str"]) -> "TrigramQuery":
        """Build a query that requires every term to match."""
        return cls("AND", frozenset(terms) - {MATCH_ALL})

    @classmethod
    def any_of(cls, terms: Iterable["TrigramQuery | str"]) -> "TrigramQuery":
        """Build a query that requires at least one term to match."""
        terms = frozenset(terms)
        return MATCH_ALL if MATCH_ALL in terms else cls("OR", terms)

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams for t in self.terms)
        )

    def as_sql(self, predicates: dict[str, str]) -> str:
        """Render the query as a SQL condition, given a predicate for each trigram."""
        terms = sorted(
            predicates[t] if isinstance(t, str) else t.as_sql(predicates)
            for t in self.terms
        )
        return "(" + f" {self.operator} ".join(terms) + ")" if terms else "true"


# Matches every document. Used for patterns with no required trigram.
MATCH_ALL = TrigramQuery("AND", frozenset())

# Syntax that Python accepts but parses differently from Java: two escapes and nested classes.
_JAVA_ONLY = re.compile(r"\\[v0]|&&|\[[^\]]*\[")


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text matching ``pattern``, falling back to ``MATCH_ALL``."""
    if _JAVA_ONLY.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(regex_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigram_index(docs: DataFrame) -> DataFrame:
    """Build the inverted index, with one row per document key and distinct 3-byte ``trigram``.

    If left unmaterialized, the index is built only for the queried trigrams, because Spark pushes
    that filter below the shuffle. Write it out sorted by trigram to reuse it with any later rules.
    """
    return (
        docs.select(*document_key(), expr("binary(lower(string(text))) AS bytes"))
        .selectExpr(
            "*", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS position"
        )
        .selectExpr(*DOCUMENT_KEY, "substring(bytes, position, 3) AS trigram")
        .distinct()
    )


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return the keys of documents matching any query, with one flag per query in ``hits``.

    Postings are intersected by aggregating a trigram bitmask per document, so a trigram that
    appears in every document causes no skew.
    """
    trigrams = sorted(set().union(*(query.trigrams for query in queries)))
    predicates = {
        term: f"getbit(word_{i // 64}, {i % 64}) = 1" for i, term in enumerate(trigrams)
    }
    bitmask_aggs = [
        expr(
            f"bit_or(if(bit DIV 64 = {word_idx}, 1L << int(bit % 64), 0)) AS word_{word_idx}"
        )
        for word_idx in range(len(trigrams) // 64 + 1)
    ]
    trigram = col("trigram").cast("string")
    bit_idx = array_position(lit(trigrams).cast("array<string>"), trigram) - 1
    hits = array(*(expr(query.as_sql(predicates)) for query in queries)).cast(
        "array<boolean>"
    )
    return (
        index.filter(trigram.isin(trigrams))
        .select(*DOCUMENT_KEY, bit_idx.alias("bit"))
        .groupBy(*DOCUMENT_KEY)
        .agg(*bitmask_aggs)
        .select(*DOCUMENT_KEY, hits.alias("hits"))
        .filter("array_contains(hits, true)")
    )


def _sequence_query(parts: Iterable[tuple]) -> TrigramQuery:
    """Build an AND query from a sequence's expanded literals and the subpatterns between them."""
    terms, literals = [], {""}
    for part in parts:
        expansions = _expand_literals([part])
        if expansions and len(literals) * len(expansions) <= MAX_EXPANSIONS:
            literals = {prefix + suffix for prefix in literals for suffix in expansions}
        else:
            terms += [
                _any_literal_query(literals),
                MATCH_ALL if expansions else _subpattern_query(*part),
            ]
            literals = expansions or {""}
    return TrigramQuery.all_of([*terms, _any_literal_query(literals)])


def _subpattern_query(opcode: object, value: tuple) -> TrigramQuery:
    match str(opcode):
        case "SUBPATTERN":
            return _sequence_query(value[-1])
        case "BRANCH":
            return TrigramQuery.any_of(map(_sequence_query, value[1]))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, _, subpattern = value
            return _sequence_query(list(subpattern) * min(min_count, 3))
    return MATCH_ALL


def _expand_literals(parts: Iterable[tuple]) -> set[str] | None:
    """Expand a sequence into all the strings it matches, lowercased.

    Returns None if it cannot be expanded into at most ``MAX_EXPANSIONS`` ASCII strings.
    """
    literals = {""}
    for opcode, value in parts:
        alternatives = _expand_alternatives(opcode, value)
        if None in alternatives:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for alt in alternatives
            for suffix in alt
        }
        if len(literals) > MAX_EXPANSIONS:
            return None
    return literals


def _expand_alternatives(opcode: object, value: object) -> list[set[str] | None]:
    """Return the literal expansions of each alternative in a parsed regex node."""
    match str(opcode):
        case "LITERAL" if value < 128:
            return [{chr(value).lower()}]
        case "IN":
            return [_expand_literals([member]) for member in value]
        case "SUBPATTERN":
            return [_expand_literals(value[-1])]
        case "BRANCH":
            return [_expand_literals(branch) for branch in value[1]]
        case "MAX_REPEAT" | "MIN_REPEAT" if value[1] <= 3:
            min_count, max_count, subpattern = value
            return [
                _expand_literals(list(subpattern) * n)
                for n in range(min_count, max_count + 1)
            ]
    return [None]


def _any_literal_query(literals: set[str]) -> TrigramQuery:
    """Build a query that requires all trigrams of at least one literal.

    Literals that contain another literal are redundant and are skipped.
    """
    minimal_literals = (
        text
        for text in literals
        if not any(other in text for other in literals - {text})
    )
    return TrigramQuery.any_of(
        TrigramQuery.all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_literals
    )
