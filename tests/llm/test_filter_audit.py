"""Compare the filter audit with applying the filters sequentially in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimworks.llm import queries
from claimworks.llm.filter_audit import audit_filters
from claimworks.llm.text_counts import (
    SYMBOLS,
    Transducer,
    WordSpans,
    compute_text_counts,
)
from tests.helpers import make_df, explain_plan, values
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_matches_sql,
    documents,
    edge_case_rows,
    random_text,
    split_words,
)


def counts_by_hand(text):
    text, words = text or "", split_words(text)
    matches = (len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[#$%&*|]"))
    return len(words), len(set(words)), *matches, len(text)


def compute_expected_audit(rows, labels):
    def get_failed_filters(doc_id, text):
        n_words, n_distinct, n_capitals, n_symbols, n_chars = counts_by_hand(text)
        duplicate_ids = [
            other_id
            for other_id, other_text, _ in rows
            if (other_text or "") == (text or "")
        ]
        is_duplicate = doc_id is not None and any(
            n is not None and n < doc_id for n in duplicate_ids
        )
        checks = (
            n_words < 200,
            2 * n_distinct < n_words,
            100 * n_capitals > 3 * n_chars,
            n_symbols,
            is_duplicate,
        )
        return {name for name, fails in zip("ABCDE", checks) if fails}

    flagged_ids = [
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    ]
    for partition in {lang or "" for _, _, lang in rows}:
        docs = [
            (n, get_failed_filters(n, text))
            for n, text, lang in rows
            if (lang or "") == partition
        ]
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed = [n for n, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant = sum(name in failed for _, failed in docs) - len(removed)
                unique = sum(failed == {name} for _, failed in docs)
                removed_by_label = [
                    sum(n in ids for n in removed) for ids in flagged_ids
                ]
                steps.append(
                    (
                        partition,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                shapley[name] += len(removed)
        yield from ((*row, shapley[row[1][row[2] - 1]]) for row in steps)


def make_docs_and_labels(spark, rows, labels):
    extra_columns = {
        name: F.lit("extra")
        for name in [*CONFLICTING_COLUMNS, "part", "digest", "failed", "good"]
    }
    return (
        make_df(spark, "doc_id long, text string, lang string", rows).withColumns(
            extra_columns
        ),
        make_df(spark, "doc_id long, quality long, toxic long", labels).withColumns(
            extra_columns
        ),
    )


@pytest.mark.parametrize("all_collide", [False, True])
def test_transducer_counts_are_exact_despite_hash_collisions(monkeypatch, all_collide):
    if all_collide:
        monkeypatch.setattr(
            WordSpans, "hashes", lambda spans: np.zeros_like(spans.tags)
        )
    rng = random.Random(1)
    transducer = Transducer.counting(SYMBOLS)
    fragments = [
        *"    \t\n\x0b\x0c\r\x00\x1c\x85\u00a0aAZÉ@[#|漢😀",
        "8 bytes.",
        "abcdefgh",
    ]
    for size in (1, 2, 300):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(size))) for _ in range(20)
        ]
        counts = transducer.count(pa.array(["unused", *texts])[1:])
        assert list(zip(*counts.values())) == list(map(counts_by_hand, texts))


def test_counts_edge_case_rows_without_shuffle(spark):
    rows = edge_case_rows(1)
    counts_df = compute_text_counts(documents(spark, rows))
    assert "Exchange" not in explain_plan(counts_df)
    assert list(map(tuple, counts_df.collect())) == [
        (n, *counts_by_hand(text)) for n, text in rows
    ]


@pytest.mark.usefixtures("as_if_large")
def test_audit_matches_reference_for_every_filter_order(spark):
    rng = random.Random(2)
    # Texts exactly at each threshold and just past it.
    texts = [
        random_text(1, 200),
        random_text(1, 199),
        "AAA" + "é" * 97,
        "AAA" + "é" * 96,
    ]
    texts += [
        f"{random_text(2, 100)} {random_text(2, 100)}",
        f"{random_text(2, 100)} {random_text(2, 100)} {random_text(2, 1)}",
    ]
    texts += [
        text + suffix for text in texts for suffix in ("#", "X" * 90, "X" * 90 + "|")
    ]
    doc_rows = [
        *enumerate(rng.choices(texts, k=90) + [texts[0]] * 40),
        *edge_case_rows(200),
    ]
    doc_rows += [(None, texts[0]), (3, texts[1]), (-1, "")]
    rows = [(*row, rng.choice(["en", "de", "", None])) for row in doc_rows]
    flags = [0, 1, 1, None]
    labels = [(rng.choice(rows)[0], *rng.choices(flags, k=2)) for _ in range(120)]
    labels += [(None, 1, 1), (999, 1, 1)]
    audit_df = audit_filters(*make_docs_and_labels(spark, rows, labels))
    assert values(audit_df) == sorted(compute_expected_audit(rows, labels))


def test_supports_custom_filters(spark):
    docs, labels = make_docs_and_labels(
        spark, [(1, "a", "en"), (2, "a", "de"), (3, "b c", "en")], []
    )
    audit_df = audit_filters(
        docs, labels, F.lit("all"), {"s": "n_words < 2", "c": "is_copy"}
    )
    assert values(audit_df, "filter_order", "step", "kept", "removed", "shapley") == [
        ("cs", 1, 2, 1, 1),
        ("cs", 2, 1, 1, 3),
        ("sc", 1, 1, 2, 3),
        ("sc", 2, 1, 0, 1),
    ]


def test_query_matches_reference_sql(spark, sample):
    expected_sql = queries.load_expected_sql("filter_interactions")
    assert_matches_sql(queries.filter_interactions(spark, sample), expected_sql, sample)


def test_handles_empty_input(spark):
    assert audit_filters(*make_docs_and_labels(spark, [], [(1, 1, 1)])).isEmpty()
