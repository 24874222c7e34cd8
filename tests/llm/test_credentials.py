"""Tests for credential detection and redaction. All credentials, users and hosts are fake."""

import hashlib
import random
import re
from bisect import bisect

from claimworks.llm import queries
from claimworks.llm.credentials import (
    DETECTORS,
    MAX_GAP,
    find_credentials,
    redact_credentials,
)
from claimworks.llm.tables import read_table
from tests.helpers import assert_same_rows, explain_plan
from tests.llm.corpora import collect_by_doc_id, documents, edge_case_rows

AWS_ACCESS_KEY = "AKIA" + "MADEUP" * 2 + "0000"
OPAQUE_TOKEN = "MadeUp0" * 4
HEX_TOKEN = "0123456789abcdef" * 2

KEYWORDS = "password|passwd|secret|token|api_?key"
STRONG_PATTERNS = {
    "assign": (rf"""(?ai)(?:{KEYWORDS})["']? *[:=] *["']?([\w+/.=-]+)""", 8),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def find_strong_spans(text, group=1):
    matches = [
        (match.start(group), rank, match.end(group), kind)
        for rank, (kind, (pattern, min_length)) in enumerate(STRONG_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def test_strong_spans_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "AB12CD",
        HEX_TOKEN[:16],
        "😀",
        "\n\n",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(200)
    ] + edge_case_rows(200)
    rows += [
        (None, HEX_TOKEN),
        (7, AWS_ACCESS_KEY),
        (7, AWS_ACCESS_KEY),
        (300, "token=token = abcdefghij"),
    ]
    rows += [(301, f"user=bob token={HEX_TOKEN} é " * 5_000)]
    actual = [
        (
            doc_id,
            [
                (span.kind, span.start, span.end)
                for span in spans
                if span.kind in STRONG_PATTERNS
            ],
        )
        for doc_id, spans in find_credentials(documents(spark, rows)).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, find_strong_spans(text)) for doc_id, text in rows]
    )


def find_linked_spans(text, max_gap):
    """Yield the expected spans by comparing each weak match with every other match in the text."""
    matches = sorted(
        (match.start(1), rank, match.end(1), detector)
        for rank, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[1]) >= detector.min_length
    )
    boundaries = [
        match.start() for match in re.finditer(r"\n *(\[db\] *)?(?=\n)", text)
    ]
    for start, _, end, current in matches:
        scope = [
            span
            for span in matches
            if bisect(boundaries, span[0]) == bisect(boundaries, start)
        ]
        is_covered = any(
            other.is_strong and a <= start and end <= b for a, _, b, other in scope
        )
        has_complement = any(
            [current.role, other.role].count("secret") == 1
            and 0 <= max(a - end, start - b) <= max_gap
            for a, _, b, other in scope
        )
        if current.is_strong or has_complement and not is_covered:
            yield current.kind, start, end


def test_linked_spans_match_brute_force(spark):
    rng = random.Random(6)
    fragments = [
        "user=bob",
        "pwd=madeup",
        "host=db.example.test",
        "x://bob:madeup@example.test",
        HEX_TOKEN,
    ]
    fragments += [
        AWS_ACCESS_KEY,
        OPAQUE_TOKEN,
        f"password={OPAQUE_TOKEN}",
        "\n\n",
        "\n[db]\n",
        "é" * 9,
        "so",
        "so " * 9,
    ]
    rows = [(n, " ".join(rng.choices(fragments, k=14))) for n in range(400)]
    actual = find_credentials(documents(spark, rows), max_gap=30).collect()
    expected = {n: list(find_linked_spans(text, 30)) for n, text in rows}
    assert {
        n: [(span.kind, span.start, span.end) for span in spans] for n, spans in actual
    } == expected
    assert len({kind for spans in expected.values() for kind, _, _ in spans}) == len(
        DETECTORS
    )


def test_hint_prefilter_has_no_false_negatives(spark):
    rng = random.Random(5)
    fragments = [
        "token",
        "pwd",
        "username",
        "=",
        ":",
        " ",
        "://bob:",
        "@",
        AWS_ACCESS_KEY,
        HEX_TOKEN,
        "MadeUp" * 4,
    ]
    docs = documents(
        spark, [(n, "".join(rng.choices(fragments, k=5))) for n in range(2_000)]
    )
    for detector in DETECTORS:
        flags = docs.select(
            detector.occurs_in(docs["text"]), docs["text"].rlike(detector.pattern)
        )
        assert set(map(tuple, flags.collect())) == {
            (True, True),
            (False, False),
        }, detector.kind


def test_weak_matches_require_nearby_complement_in_same_scope(spark):
    cases = {
        f"{OPAQUE_TOKEN} alone": [],
        "user=bob host=db.example.test": [],
        f"pwd=hunter {OPAQUE_TOKEN}": [],
        f"{AWS_ACCESS_KEY}\n{OPAQUE_TOKEN}": [
            ("access", AWS_ACCESS_KEY),
            ("opaque", OPAQUE_TOKEN),
        ],
        f"{AWS_ACCESS_KEY}\n \n{OPAQUE_TOKEN}": [("access", AWS_ACCESS_KEY)],
        "user=bob\n[other]\npwd=hunter": [],
        "😀 DB_USER='bob'; pwd=hunter": [("login", "bob"), ("passphrase", "hunter")],
        "pg://bob:hunter@db.example.test:5432/x": [
            ("url_user", "bob"),
            ("url_password", "hunter"),
            ("host", "db.example.test:5432"),
        ],
        "endpoint: https://api.example.test password=longenough": [
            ("host", "api.example.test"),
            ("assign", "longenough"),
        ],
        f"user=bob{' ' * MAX_GAP}{OPAQUE_TOKEN}": [
            ("login", "bob"),
            ("opaque", OPAQUE_TOKEN),
        ],
        f"user=bob {' ' * MAX_GAP}{OPAQUE_TOKEN}": [],
    }
    actual = collect_by_doc_id(
        find_credentials(documents(spark, list(enumerate(cases))))
    )
    for doc_id, (text, expected) in enumerate(cases.items()):
        spans = actual[doc_id]["spans"]
        assert [
            (span.kind, text[span.start : span.end]) for span in spans
        ] == expected, text


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f'😀 token = "{HEX_TOKEN}" é': '😀 token = "[REDACTED]" é',
        f"{AWS_ACCESS_KEY}{HEX_TOKEN}": "[REDACTED]",
        f"secret=x{HEX_TOKEN}x{HEX_TOKEN}x, {HEX_TOKEN}": "secret=[REDACTED], [REDACTED]",
        "pg://bob:hunter@db.example.test/x": "pg://[REDACTED]:[REDACTED]@db.example.test/x",
        f"{OPAQUE_TOKEN} alone": f"{OPAQUE_TOKEN} alone",
    }
    docs = documents(spark, [(None, text) for text in cases] + edge_case_rows(1))
    redacted = redact_credentials(docs)
    assert redacted.columns == docs.columns
    actual = [(row["doc_id"], row["text"]) for row in redacted.collect()]
    assert_same_rows(
        actual, [(None, text) for text in cases.values()] + edge_case_rows(1)
    )


def test_handles_empty_input(spark):
    assert find_credentials(documents(spark, [])).count() == 0


def test_query_hashes_strong_spans_without_python_udfs(spark, sample):
    result = queries.credential_spans(spark, sample)
    assert not re.search("Python|Pandas|Arrow", explain_plan(result))
    docs = collect_by_doc_id(read_table(spark, sample, "documents"))
    actual = collect_by_doc_id(result)
    assert actual.keys() == docs.keys() and any(row["n_hex"] for row in actual.values())
    for doc_id, row in actual.items():
        spans = [
            ":".join(map(str, span))
            for span in find_strong_spans(docs[doc_id]["text"], group=0)
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(spans) <= set(row["spans"].split(","))


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    cases = {
        '😀 Token = "madeup-value"': "assign:2:23",
        f"secret={HEX_TOKEN}": "assign:0:39,hex:7:39",
        f"{HEX_TOKEN}api_key:{AWS_ACCESS_KEY}": "hex:0:33,assign:32:60,access:40:60",
        "token=short": "",
    }
    documents(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_by_doc_id(queries.credential_spans(spark, str(tmp_path)))
    for doc_id, spans in enumerate(cases.values()):
        assert actual[doc_id]["spans"] == spans
        assert (
            actual[doc_id]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        )
