"""Test credential spans against reference Python regexes. All credentials here are fake."""

import hashlib
import random
import re

from playtally.llm import queries
from playtally.llm.credentials import redact_credentials, scan_credentials
from tests.llm.texts import with_conflicting_columns, make_df, read_rows, write_corpus
from tests.tables import collect_rows, sorted_rows

# Fake values that only match the format of real credentials.
ACCESS = "AKIA" + "TEST" * 4
KEY = "notAKey/" * 5
HEX = "0123abcd" * 3

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def detect_spans(spark, texts: list, **options) -> list[list[tuple]]:
    docs = with_conflicting_columns(make_df(spark, "documents", enumerate(texts)))
    rows = collect_rows(
        scan_credentials(docs, **options).orderBy("doc_id"), "text", "credentials"
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in rows
    ]


def test_base_spans_match_reference_regexes(at_scale, corpus_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[1:],
        "ToKen",
        "api_key",
        "ſecret",
        "user",
        "short",
        "😀",
    ]
    fragments += ["=", ":", " = ", '"', "'", " ", "\n", "\n\n", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "token:token:abcdefg", f"é {HEX} " * 3000]
    texts += [text for _, text in read_rows(corpus_dir, "documents")]
    input_dir = write_corpus(tmp_path, documents=enumerate(texts))

    actual = sorted_rows(queries.credential_spans(at_scale, input_dir))
    assert len(actual) == len(texts)
    for text, (_, *counts, digest, spans) in zip(texts, actual):
        expected_spans = reference_spans(text)
        assert counts == [
            sum(span.startswith(rule[0]) for span in expected_spans)
            for rule in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    texts = [
        "user=ann pwd=x!1 at https://db.example.org/a",
        f"{ACCESS}\n{KEY}",
        "user=ann host: db.example.org:5432",
        f"{KEY} pwd=x",
        "user=ann\n\npwd=x",
        "user=ann\n[other]\npwd=x",
        f"user=ann{' ' * 30}pwd=x",
        f"user=ann{' ' * 31}pwd=x",
        "see postgres://ann:pw@db.example.org/shop",
        None,
    ]
    assert detect_spans(spark, texts, reach=30) == [
        [
            ("user", "user=ann"),
            ("passcode", "pwd=x!1"),
            ("url", "https://db.example.org/a"),
        ],
        [("access", ACCESS), ("key", KEY)],
        *[[]] * 4,
        [("user", "user=ann"), ("passcode", "pwd=x")],
        [],
        [("url", "postgres://ann:pw@db.example.org/shop"), ("url_password", "ann:pw")],
        [],
    ]


def test_linked_spans_reference_each_other(spark):
    docs = make_df(spark, "documents", [(1, "user=a token=abcdef host=h")])
    ((spans,),) = collect_rows(scan_credentials(docs), "credentials")
    assert {span["start"]: span["partners"] for span in spans} == {
        0: [7],
        7: [0, 20],
        20: [7],
    }


def test_redaction_replaces_only_credential_values(spark):
    cases = {
        f'é😀 token = "{HEX}" ß': 'é😀 token = "[REDACTED]" ß',
        f"{ACCESS} {KEY}": "[REDACTED] [REDACTED]",
        f"{ACCESS}{HEX[4:]}abcd": "[REDACTED]",
        "user=ann, pwd=x!1": "user=[REDACTED], pwd=[REDACTED]",
        "user=ann on https://example.org": "user=ann on https://example.org",
        f"é {HEX} " * 3000: "é [REDACTED] " * 3000,
        "": "",
        None: None,
    }
    rows = [(doc_id, text) for text in cases for doc_id in (1, 1, None)]
    docs = with_conflicting_columns(make_df(spark, "documents", rows))
    docs = docs.withColumn("before", docs["text"])
    redacted_df = redact_credentials(docs)
    actual = collect_rows(redacted_df, "before", "text")
    assert redacted_df.columns == docs.columns and len(actual) == len(rows)
    assert all(cases[before] == after for before, after in actual)
    assert not any(detect_spans(spark, list(cases.values())))
