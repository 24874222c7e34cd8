"""Quality rules evaluated as a short-circuit cascade, using only built-in Spark functions.

Each rule's cost and selectivity are profiled on a sample. The rules are then ordered greedily by
remaining sample rows rejected per second (Babu et al., 2004) and compiled into a single CASE
expression, so evaluation stops at a document's first failure. The order affects the cost and which
failure is reported, but never whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.llm.text import (
    SPACE,
    WORD,
    let,
    select_texts,
    normalize_whitespace,
    split_on_whitespace,
)
from claimworks.llm.workspace import workspace

_PHRASE_WORDS = 3
_SAMPLE_TASKS = 4

# Timing differences below _MIN_SECONDS are noise.
_TIMINGS = 3
_MIN_SECONDS = 0.005


def _char_counter(characters: str) -> Callable[[Column], Column]:
    return lambda text: F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.regexp_count(text, F.lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key is not unique. Sorting the values must also sort their keys."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, index - 1)),
                key(F.get(sorted_values, index + 1)),
            )

        return F.filter(sorted_values, has_duplicate_key)

    return let(F.sort_array(values), filter_duplicates)


def _count_repeated_words(text: Column) -> Column:
    """Count the words in repeated phrases, sorting to find duplicates in O(n log n).

    Integers sort fastest, so each phrase is first packed into a truncated hash plus its position.
    Only phrases with matching hashes are then compared word by word.
    """

    def count_repeated(words: Column) -> Column:
        def phrase_at(position: Column) -> Column:
            return F.slice(words, position + 1, _PHRASE_WORDS)

        def unpack(packed_value: Column) -> Column:
            position = packed_value.bitwiseAND((1 << 31) - 1).cast("int")
            return F.struct(
                phrase_at(position).alias("phrase"), position.alias("place")
            )

        def covered_positions(repeat: Column) -> Column:
            return F.array(
                *(repeat["place"] + offset for offset in range(_PHRASE_WORDS))
            )

        packed = F.transform(
            words, lambda _, i: F.shiftleft(F.xxhash64(phrase_at(i)), 31) + i
        )
        candidates = _values_with_duplicate_keys(
            packed, lambda value: F.shiftright(value, 31)
        )
        repeats = _values_with_duplicate_keys(
            F.transform(candidates, unpack), lambda repeat: repeat["phrase"]
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(repeats, covered_positions)))
        )

    return let(split_on_whitespace(text), count_repeated)


# Text metrics available to rules. Blank lines are not counted.
MEASURES: Mapping[str, Callable[[Column], Column]] = {
    "n_words": _match_counter(WORD),
    "word_chars": lambda text: F.length(
        F.replace(normalize_whitespace(text), F.lit(" "))
    ),
    "n_symbols": _char_counter("#*$%&|<>"),
    "n_capitals": _char_counter(r"\p{Lu}"),
    "n_letterless_words": lambda text: F.regexp_count(
        F.concat(F.lit(" "), text),
        F.lit(rf"{SPACE}[^\p{{L}}\x20\x09-\x0D]++(?!\p{{L}})"),
    ),
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_bullet_lines": _match_counter(r"(?md)^[\x20\t]*+[-*•‣◦]\x20"),
    "n_cut_lines": _match_counter(r"(?md)(?:\.\.\.|…)[\x20\t\r]*+$"),
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """A named rule. `rejects` takes the `MEASURES` and `text` columns; a null result passes."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


def _exceeds_percent(
    part: str, percent: int, whole: str
) -> Callable[[Mapping[str, Column]], Column]:
    return lambda metrics: 100 * metrics[part] > percent * metrics[whole]


TOO_FEW_WORDS = Rule("too_few_words", lambda metrics: metrics["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", _exceeds_percent("n_repeat_words", 50, "n_words")
)

# Most thresholds come from Rae et al., 2021.
STANDARD_RULES = (
    TOO_FEW_WORDS,
    REPEATED_PHRASES,
    Rule("repeated_lines", _exceeds_percent("n_dup_lines", 30, "n_lines")),
    Rule("short_words", lambda metrics: metrics["word_chars"] < 3 * metrics["n_words"]),
    Rule("long_words", lambda metrics: metrics["word_chars"] > 10 * metrics["n_words"]),
    Rule("symbols", _exceeds_percent("n_symbols", 10, "n_words")),
    Rule("capitals", _exceeds_percent("n_capitals", 40, "word_chars")),
    Rule("letterless_words", _exceeds_percent("n_letterless_words", 20, "n_words")),
    Rule("bullet_lines", _exceeds_percent("n_bullet_lines", 90, "n_lines")),
    Rule("cut_lines", _exceeds_percent("n_cut_lines", 30, "n_lines")),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = ("n_words",),
    sample_size: int = 1_000,
) -> DataFrame:
    """Return `doc_id`, the metrics in `report`, `failed_rule` and `kept` for every row.

    Reported metrics are computed for all rows, so rules reuse them at no extra cost. Rule order is
    chosen by profiling about `sample_size` rows. Because it depends on timings, a row that fails
    several rules may report a different one on each run. A size of 0 keeps the given order.

    Rows are evaluated independently, even with null or duplicate ids. Null text is treated as
    empty, with all metrics 0. A metric exactly at its threshold passes. Empty input yields no rows.
    """

    def build_metric(name: str) -> Column:
        return MEASURES[name](F.col("text")).cast("long")

    reported_metrics = {name: build_metric(name) for name in report}
    metrics = {
        name: F.col(name) if name in report else build_metric(name) for name in MEASURES
    }
    checks = {
        rule.name: rule.rejects({**metrics, "text": F.col("text")}).eqNullSafe(True)
        for rule in rules
    }
    docs = select_texts(docs)
    rule_order = list(checks)
    if sample_size:
        sampled_docs = docs.sample(min(sample_size / max(docs.count(), 1), 1.0), seed=0)
        with workspace(docs.sparkSession, "rule-sample") as materialize:
            sample = materialize(
                sampled_docs.repartition(_SAMPLE_TASKS).withColumns(reported_metrics)
            )
            rule_order = order_rules(*profile_rules(sample, checks))

    failed_rule = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in rule_order:
        failed_rule = failed_rule.when(checks[name], name)
    results = docs.withColumns(reported_metrics).select(
        "doc_id", *report, failed_rule.alias("failed_rule")
    )
    return results.withColumn("kept", F.isnull("failed_rule"))


def profile_rules(
    sample: DataFrame, checks: Mapping[str, Column]
) -> tuple[dict[str, float], dict[frozenset[str], int]]:
    """Return the seconds each check adds to a scan, and the row count per set of failed checks.

    Order matters most for checks that reject rows, so those are timed several times, round-robin.
    The minimum is used, since compilation and background load can only inflate a timing.
    """
    failed_checks = F.array(*(F.when(check, name) for name, check in checks.items()))
    # Run this first to warm up the code before timing it.
    outcomes = (
        sample.select(F.array_compact(failed_checks).alias("failed"))
        .groupBy("failed")
        .count()
    )
    failure_counts = {
        frozenset(names): row_count for names, row_count in outcomes.collect()
    }

    def time_check(check: Column) -> float:
        writer = (
            sample.select(check, F.isnull("text"))
            .write.format("noop")
            .mode("overwrite")
        )
        start_time = time.perf_counter()
        writer.save()
        return time.perf_counter() - start_time

    baseline, best_times = time_check(F.lit(True)), {
        name: time_check(check) for name, check in checks.items()
    }
    for _ in range(_TIMINGS - 1):
        baseline = min(baseline, time_check(F.lit(True)))
        for name in sorted(set().union(*failure_counts)):
            best_times[name] = min(best_times[name], time_check(checks[name]))
    return {
        name: max(elapsed - baseline, _MIN_SECONDS)
        for name, elapsed in best_times.items()
    }, failure_counts


def order_rules(
    costs: Mapping[str, float], failure_counts: Mapping[frozenset[str], int]
) -> list[str]:
    """Order rules greedily by remaining rows rejected per unit cost, cheapest first on ties."""
    rule_order: list[str] = []

    def sort_key(name: str) -> tuple[float, float, str]:
        remaining = (
            names
            for names in failure_counts
            if name in names and names.isdisjoint(rule_order)
        )
        return (
            -sum(failure_counts[names] for names in remaining) / costs[name],
            costs[name],
            name,
        )

    while len(rule_order) < len(costs):
        rule_order.append(min(costs.keys() - rule_order, key=sort_key))
    return rule_order
