"""Test trigram-indexed secret scans against plain regex searches. All credentials are fake."""

import hashlib
import random
import re

import duckdb
import pytest

from clubmart.llm.corpus import read_table
from clubmart.llm.queries import secret_findings
from clubmart.llm.secrets import FORMAT_RULES, RULES, find_secrets, redact_secrets
from clubmart.llm.trigrams import MATCH_ALL, search_index, trigram_index, trigram_query
from clubmart.session import written
from tests.llm.support import make_edge_case_documents, read_table_rows
from tests.support import assert_same_rows, collect_sorted_rows

# Maps each secret kind to (regex, capture group, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}

FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "SECRET",
        "toKen",
        "token",
        "api_key",
        "ApiKey",
        "İ",
        "😀",
        "\n",
    ),
    *(
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "akia",
        "MADEUP",
        "0123456789abcdef",
        "x",
        "7777777",
    ),
]

SAMPLE_SECRETS = {
    "private_key": "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "google": "AIza" + "X" * 35,
    "stripe": "sk_live_" + "X" * 16,
    "jwt": ".".join(["eyJ" + "X" * 9] * 3),
    "url_password": "://nobody:madeup@",
}


def compute_reference_findings(text):
    def find_spans(rules):
        return sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                rules.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )

    base_spans = find_spans(REFERENCE_RULES)
    all_spans = find_spans(
        REFERENCE_RULES | {rule.kind: (rule.pattern, 0, 1) for rule in FORMAT_RULES}
    )
    return (
        *(sum(span[1] == rule_index for span in base_spans) for rule_index in range(3)),
        hashlib.sha256(",".join(span[2] for span in base_spans).encode()).hexdigest(),
        ",".join(span[2] for span in all_spans),
    )


def test_findings_match_regex_reference(spark, corpus, medium_dir):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    texts += [
        "é token=12345678 " * 3000,
        "token=secret: abcdefghij",
        "f" * 31,
        "f" * 32,
    ]
    texts += [f"see {secret} there" for secret in SAMPLE_SECRETS.values()]
    docs = [{"doc_id": 2000 + i, "text": text} for i, text in enumerate(texts)]
    docs += [*read_table_rows(medium_dir, "documents"), *make_edge_case_documents()]
    expected = [
        (doc.get("doc_id"), *compute_reference_findings(doc.get("text")))
        for doc in docs
    ]
    assert all(any(f"{rule.kind}:" in row[-1] for row in expected) for rule in RULES)
    assert_same_rows(
        collect_sorted_rows(secret_findings(spark, corpus(documents=docs))), expected
    )


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]+", {"aki", "kia"}),
        ("ab[cd]e", {"abc", "bce", "abd", "bde"}),
        ("(abc.*def|ghi)+x?", {"abc", "def", "ghi"}),
        ("(abc)*def", {"def"}),
        ("[0-9a-f]{32,}", set()),
        ("abc|x", set()),
        ("(?!abc)a[^b]c", set()),
        (r"\p{Lu}abc", set()),
        ("[a[b]]cd", set()),
    ],
)
def test_trigram_query_contains_only_required_trigrams(pattern, trigrams):
    query = trigram_query(pattern)
    assert query.trigrams == trigrams
    assert (query == MATCH_ALL) == (not trigrams)


def test_trigram_query_has_no_false_negatives():
    rng, conditions = random.Random(2), set()

    def generate_pattern(depth):
        atoms = ["a", "b", "c", "(abc)", "(cab)", "[ab]", "[^a]", "."]
        atoms += (
            [f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})"]
            if depth
            else []
        )
        quantifiers = ["", "", "", "", "", "?", "{2}", "{1,2}", "{1,4}", "{0,5}"]
        return "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 4))
        )

    for pattern in (generate_pattern(1) for _ in range(3000)):
        query = trigram_query(pattern)
        for match in re.finditer(
            pattern, "".join(rng.choices(["a", "b", "c", "abc"], k=99))
        ):
            conditions.add(
                query.as_sql(
                    {trigram: str(trigram in match[0]) for trigram in query.trigrams}
                )
            )
    assert len(conditions) > 100
    assert all(duckdb.sql(f"SELECT {', '.join(conditions)}").fetchall()[0])


def test_persisted_index_prefilters_only_rules_with_trigrams(spark):
    texts = ["AKIA" + "X" * 16, "kia aki", "aki", None, "AKIA" + "0" * 32]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    index = written(trigram_index(docs.filter("doc_id < 4")))
    queries = [trigram_query("".join(map(str, range(100, 160)))), trigram_query("AKIA")]
    hits = collect_sorted_rows(search_index(index, queries), "sort_id", "hits")
    assert hits == [(0, [False, True]), (1, [False, True])]
    findings = find_secrets(docs, index=index).selectExpr(
        "doc_id", "explode(spans.kind)"
    )
    assert collect_sorted_rows(findings) == [(0, "access"), (4, "hex")]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, corpus):
    expected_by_text = {
        None: None,
        "clean é": "clean é",
        f"😀 token: {'a' * 32} and AKIA{'X' * 12}.": "😀 # and #.",
        f"AKIA{'X' * 12}{'b' * 32}": "#",
        "é token=12345678 " * 20_000: "é # " * 20_000,
    }
    data_dir = corpus(
        documents=[
            {"doc_id": n, "text": text} for n, text in enumerate(expected_by_text)
        ]
        * 2
    )
    docs = read_table(spark, data_dir, "documents")
    redacted_df = redact_secrets(docs, mask="#")
    assert redacted_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_sorted_rows(redacted_df, "doc_id", "text"),
        list(enumerate(expected_by_text.values())) * 2,
    )
