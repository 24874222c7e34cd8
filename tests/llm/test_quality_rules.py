import random
from collections import Counter
from itertools import permutations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimworks.llm import quality_rules
from claimworks.llm.quality_rules import (
    STANDARD_RULES,
    TOO_FEW_WORDS,
    Rule,
    apply_quality_rules,
    order_rules,
    profile_rules,
)
from tests.helpers import assert_same_rows, explain_plan
from tests.llm.corpora import (
    documents,
    random_words,
    edge_case_rows,
    random_text,
    split_words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "<é>", " ", " ", "\n", "\r\n", "\x0b"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    rows += [*edge_case_rows(200), (300, "again and " * 50_000)]
    result_df = apply_quality_rules(
        documents(spark, rows), [TOO_FEW_WORDS], METRIC_COLUMNS, sample_size=20
    )
    assert "Exchange" not in explain_plan(result_df)
    actual = [
        tuple(row) for row in result_df.select("doc_id", *METRIC_COLUMNS).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    )


def test_each_standard_rule_rejects_violating_text(spark):
    # Each synthetic text violates exactly one rule.
    words = random_words("junk", 60)
    lines = [random_text(n, 12) for n in range(6)]
    violations = {
        "too_few_words": random_text("short", 49),
        "repeated_phrases": " ".join(words + words[:25]),
        "repeated_lines": "\n".join(f"{line}\nmenu" for line in lines),
        "short_words": " ".join(word[:2] for word in words),
        "long_words": " ".join(word * 2 for word in words),
        "symbols": "# ".join(words),
        "capitals": " ".join(words).upper(),
        "letterless_words": " ".join(words + list(map(str, range(1000, 1020)))),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_lines": "...\n".join(lines),
    }
    boundary_texts = [
        random_text("enough", 50),
        " ".join(words + words[:20]),
        "######" + " ".join(words),
    ]
    rows = list(enumerate([*violations.values(), *boundary_texts]))
    actual = apply_quality_rules(documents(spark, rows)).collect()
    assert list(violations) == [rule.name for rule in STANDARD_RULES]
    assert [row["failed_rule"] for row in actual] == [*violations, None, None, None]
    assert [row["kept"] for row in actual] == [False] * 10 + [True] * 3


def test_orders_rules_by_marginal_rejections_per_cost():
    costs = {"slow": 10.0, "cheap": 1.0, "twin": 1.1, "rare": 2.0, "idle": 0.5}
    failures = {frozenset({"slow", "cheap", "twin"}): 20, frozenset({"slow"}): 30}
    failures |= {frozenset({"rare"}): 2, frozenset(): 48}
    assert order_rules(costs, failures) == ["cheap", "slow", "rare", "idle", "twin"]


def test_profiling_measures_costs_and_rejections(spark):
    slow_expr = F.expr(
        "aggregate(sequence(1, 200000 + id), 0L, (hash, n) -> xxhash64(hash, n))"
    )
    checks = {"slow": slow_expr == 1, "quick": F.col("id") < 30}
    sample_df = spark.range(0, 100, 1, 1).withColumn("text", F.lit(""))
    costs, failures = profile_rules(sample_df, checks)
    assert costs["slow"] > costs["quick"] > 0
    assert failures == {frozenset({"quick"}): 30, frozenset(): 70}


def test_profiling_ignores_timing_outlier(spark, monkeypatch):
    # The clock is read before and after each run: first the baseline scan, then the check.
    readings = iter([0, 1, 0, 50, 0, 9, 0, 3, 0, 1, 0, 4])
    monkeypatch.setattr(
        quality_rules, "time", SimpleNamespace(perf_counter=readings.__next__)
    )
    sample_df = spark.range(0, 10, 1, 1).withColumn("text", F.lit(""))
    assert profile_rules(sample_df, {"small": F.col("id") < 3})[0] == {"small": 2}


def test_failed_rule_follows_input_order_without_sampling(spark):
    docs = documents(spark, [(1, "again " * 10)])
    for rules in permutations([TOO_FEW_WORDS, quality_rules.REPEATED_PHRASES]):
        result_df = apply_quality_rules(docs, rules, sample_size=0)
        assert result_df.first()["failed_rule"] == rules[0].name


def test_rules_short_circuit_after_first_failure(spark, monkeypatch):
    profile = {"trap": 1.0, "too_few_words": 1.0}, {frozenset({"too_few_words"}): 1}
    monkeypatch.setattr(quality_rules, "profile_rules", lambda sample, checks: profile)
    raising_rule = Rule(
        "trap", lambda metrics: F.raise_error(metrics["text"]).cast("boolean")
    )
    result_df = apply_quality_rules(
        documents(spark, [(1, "short")]), [raising_rule, TOO_FEW_WORDS]
    )
    assert result_df.first()["failed_rule"] == "too_few_words"


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_keeps_no_rows_from_empty_or_null_input(spark, rows):
    result_df = apply_quality_rules(documents(spark, rows))
    assert [row["kept"] for row in result_df.collect()] == [False] * len(rows)
