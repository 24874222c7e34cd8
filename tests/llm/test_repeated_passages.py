import random

import pytest
from pyspark.sql import functions as F

from claimworks.llm import repeated_passages
from claimworks.llm.repeated_passages import difference_cover, remove_repeated_passages
from claimworks.session import temporary_settings
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    random_words,
    edge_case_rows,
    random_text,
    split_words,
)


def brute_force_deduplicate(rows, window):
    """Return each document's words after removing passages seen in earlier documents."""
    seen, retained_words = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        words = split_words(text)
        ngrams = [
            " ".join(words[n : n + window]) for n in range(len(words) - window + 1)
        ]
        removed = {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        retained_words[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
        seen.update(ngrams)
    return retained_words


@pytest.mark.parametrize(
    ("window", "period", "tasks", "sampled"),
    [(13, 7, 8, 0.005), (13, 7, 1, 0.005), (50, 31, 8, 0.005), (13, 7, 8, 0.5)],
)
def test_passage_removal_matches_brute_force_at_every_offset(
    spark, monkeypatch, window, period, tasks, sampled
):
    monkeypatch.setattr(repeated_passages, "SAMPLE_SHARE", sampled)
    rng = random.Random(window)
    source = random_words("source", 60 * window)
    texts = ["same " * 500, "same " * (window - 1), random_text("long", 30_000)]
    texts += [random_text("hot", window)] * 40
    for seed in range(200):
        start = rng.randrange(len(source))
        length = rng.randint(window - 1, 2 * window)
        padding = random_words(seed, rng.randrange(2 * period))
        texts.append(" ".join(padding + source[start : start + length] + padding))
    for offset in range(period):
        passage = random_text(("exact", offset), window)
        texts += [
            f"{random_text(('lead', offset), offset)} {passage}",
            f"one two {passage} three",
        ]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + edge_case_rows(1000)
    rng.shuffle(rows)

    docs = documents(spark, rows).repartition(tasks)
    actual = collect_by_doc_id(remove_repeated_passages(docs, window, period))
    expected = brute_force_deduplicate(rows, window)
    assert {
        doc_id: split_words(row["text"]) for doc_id, row in actual.items()
    } == expected
    assert all(
        row["n_words"] - row["n_removed"] == len(expected[n])
        for n, row in actual.items()
    )


def test_preserves_whitespace_and_within_document_repeats(spark):
    rows = [
        (1, "a b c d  a b c d"),
        (2, "Né\n\na b\tc d\nend\n"),
        (3, "A b c d"),
        (4, None),
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(documents(spark, rows), window=4, period=3)
    )
    assert [actual[n]["text"] for n in (1, 2, 3, 4)] == [
        rows[0][1],
        "Né\n\nend\n",
        "A b c d",
        "",
    ]
    assert [tuple(span) for span in actual[2]["spans"]] == [(1, 5)]


def test_passage_in_every_document_does_not_cause_key_skew(spark, monkeypatch):
    max_group_sizes = []
    places_where = repeated_passages._places_where

    def places_where_spy(occurrences, predicate):
        max_group_sizes.append(
            occurrences.groupBy("key").count().agg(F.max("count")).first()[0]
        )
        return places_where(occurrences, predicate)

    monkeypatch.setattr(repeated_passages, "_places_where", places_where_spy)
    monkeypatch.setattr(repeated_passages, "SAMPLE_SHARE", 0.2)
    rows = [
        (n, f"{random_text(n, 5)} {random_text('footer', 30)}") for n in range(1_000)
    ]
    # With one document per Arrow batch, only a sampled occurrence can resolve an n-gram locally.
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        actual = collect_by_doc_id(
            remove_repeated_passages(documents(spark, rows), 13, 7)
        )
    assert [actual[n]["n_removed"] for n in range(1_000)] == [0] + [30] * 999
    assert len(max_group_sizes) == 2 and max(max_group_sizes) < 50


def test_texts_are_shuffled_once(spark, sample):
    cleaned_df = remove_repeated_passages(
        spark.read.parquet(f"{sample}/documents.parquet"), 13, 7
    )
    cleaned_df.collect()
    plan = cleaned_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange [doc_id" in plan


def test_uses_max_text_for_duplicate_doc_id(spark):
    rows = [
        (1, "a b c d"),
        (1, "w x y z"),
        (2, "a b c d"),
        (3, "w x y z"),
        (None, "a b c d"),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows), window=4, period=3)
    actual = sorted((row["doc_id"], row["text"]) for row in cleaned_df.collect())
    assert actual == [(1, "w x y z"), (2, "a b c d"), (3, "")]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize("period", [1, 2, 3, 4, 7, 10, 13, 21, 31])
def test_difference_cover_is_small_and_complete(period):
    cover = difference_cover(period)
    assert {(left - right) % period for left in cover for right in cover} == set(
        range(period)
    )
    assert len(cover) <= (1.5 * period) ** 0.5 + 1
