"""Check mix targets against exact fractions and sampling thresholds against sorted draws."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from claimworks.llm import mixing, queries
from claimworks.llm.mixing import plan_mix
from tests.helpers import make_df, explain_plan, values
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    random_text,
    split_words,
)


def make_docs_with_source(spark, rows):
    extra_columns = {
        name: F.lit("extra")
        for name in [*CONFLICTING_COLUMNS, "draw", "copies", "share", "source_key"]
    }
    return make_df(spark, "doc_id long, text string, source string", rows).withColumns(
        extra_columns
    )


def compute_expected_targets(sizes, share):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(names, cycle((5, 2, 1)))), {}
    while True:
        remaining = Fraction(share) * sum(sizes.values()) - sum(targets.values())
        proportional = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name in proportional
            if proportional[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | proportional
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def compute_expected_sample(words_by_draw, target):
    """Sum word counts in draw order, for up to two passes, while the total gets closer to the target."""
    sampled_words = 0
    for draw in sorted(draw for draw, n_words in words_by_draw.items() if n_words) * 2:
        if 2 * (target - sampled_words) <= words_by_draw[draw]:
            break
        sampled_words += words_by_draw[draw]
    return sampled_words


@pytest.mark.usefixtures("as_if_large")
def test_nested_thresholds_match_sort_based_reference(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    rng = random.Random(3)
    names = ["hot"] * 8 + ["", "Z", "a", "~", "\uffff", "😀", None]
    rows = [
        (n, random_text(n, rng.randrange(40)), rng.choice(names)) for n in range(900)
    ]
    rows += [(*row, "hot") for row in edge_case_rows(1_000, long_words=20_000)] + [
        (2_000, None, "blank")
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))

    docs = make_docs_with_source(spark, rows)
    shares = (0.0, 0.25, 1.5, 3.0)
    mix = plan_mix(docs, (5, 2, 1), shares)
    draws = defaultdict(Counter)
    previous_copies = Counter()
    for row in mix.sizes.collect():
        draws[None if row.source_key == "~" else row.source_key[1:]][row.draw] += row[
            "size"
        ]
    for share in shares:
        targets, allocations = (
            compute_expected_targets(sizes, share),
            mix.allotment(share).collect(),
        )
        assert len(allocations) == len(rows)
        sampled_words, copies = Counter(), Counter()
        for row in allocations:
            assert row.source_size == sizes[row.source]
            assert row.target == pytest.approx(targets[row.source])
            assert row.taken == row["size"] * row.copies and 0 <= row.copies <= 2
            sampled_words[row.source] += row.taken
            copies[row.doc_id] += row.copies
        assert sampled_words == {
            name: compute_expected_sample(draws[name], targets[name]) for name in sizes
        }

        mixed_df = mix.documents(docs.repartition(5), share)
        assert mixed_df.columns == docs.columns
        assert (
            previous_copies
            <= Counter(doc_id for (doc_id,) in values(mixed_df, "doc_id"))
            == copies
        )
        previous_copies = copies


def test_handles_named_weights_and_boundary_tie(spark):
    rows = [
        (n, "four words of text", ["web", None, "left out"][n % 3]) for n in range(9)
    ]
    mix = plan_mix(
        make_docs_with_source(spark, rows), {"web": 5, None: 4}, shares=[0.5]
    )
    totals_df = mix.allotment(0.5).groupBy("source", "target").sum("taken")
    assert values(totals_df) == [(None, 8.0, 8), ("left out", 0.0, 0), ("web", 10.0, 8)]
    with pytest.raises(ValueError, match="planned for"):
        mix.allotment(0.6)


def test_query_approximates_targets_and_is_deterministic(spark, sample):
    allocations_df = queries.source_mix(spark, sample)
    assert "hashpartitioning" not in explain_plan(allocations_df)
    assert values(allocations_df) == values(queries.source_mix(spark, sample))
    per_source = allocations_df.groupBy("source", "source_size", "target")
    source_stats = per_source.agg(F.sum("taken"), F.max("size")).collect()
    targets = compute_expected_targets(
        {row.source: row.source_size for row in source_stats}, 1.5
    )
    for source, _, target, sampled_words, max_size in source_stats:
        assert (
            target == pytest.approx(targets[source])
            and abs(sampled_words - target) <= max_size / 2
        )


def test_handles_empty_input_and_blank_documents(spark):
    for rows in ([], [(1, None, None), (2, " ", "a")]):
        allocations_df = plan_mix(
            make_docs_with_source(spark, rows), (5, 2, 1)
        ).allotment(1)
        assert values(allocations_df) == [
            (n, 0, 0, 0.0, 0, 0, source) for n, _, source in rows
        ]
