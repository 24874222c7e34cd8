import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimworks.llm import near_duplicates
from claimworks.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from claimworks.llm.part_signatures import build_signature_index
from claimworks.llm.sketches import SimilarityConfig, estimate_jaccard
from claimworks.llm.workspace import workspace
from tests.helpers import make_df, values
from tests.llm.corpora import (
    documents,
    random_words,
    edge_case_rows,
    random_text,
    split_words,
)


def brute_force_clusters(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, 1))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        } - {()}
    shingles.pop(None, None)
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            lower, higher = sorted((cluster_ids[left], cluster_ids[right]))
            if lower != higher:
                cluster_ids = {
                    key: lower if old == higher else old
                    for key, old in cluster_ids.items()
                }
    return sorted(
        (key, len(shingles[key]), cluster_ids[key], cluster_ids[key] == key)
        for key in shingles
    )


def apply_random_edits(words, n_edits, rng):
    edited = list(words)
    for _ in range(n_edits):
        edited[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return edited


def test_clusters_transitive_chains_threshold_ties_and_edge_cases(spark):
    words = random_words("chain", 300)
    chain = [
        (100 - step, " ".join(words[5 * step : 5 * step + 100])) for step in range(20)
    ]
    # Sharing 17 of 20 shingles exactly meets the threshold; 16 falls below it.
    ties = [
        (1, random_text("a", 22)),
        (2, random_text("a", 19)),
        (3, random_text("b", 22)),
        (4, random_text("b", 18)),
    ]
    short_rows = [
        (5, "Two words"),
        (6, "two\n\tWORDS"),
        (7, "words two"),
        (8, "É"),
        (9, "é"),
    ]
    rows = [
        *chain,
        *ties,
        *short_rows,
        *edge_case_rows(200),
        (300, random_text("long", 59_000)),
    ]
    actual = values(
        group_near_duplicates(documents(spark, rows), SimilarityConfig(3, 0.85))
    )
    assert actual == brute_force_clusters(rows, 3, 85)
    assert [row[2] for row in actual[:10]] == [1, 1, 3, 4, 5, 5, 7, 8, 9, 81]


@pytest.mark.usefixtures("as_if_large")
def test_clusters_spanning_many_tiles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(2)
    base = random_words("base", 200)
    footer = random_text("footer", 100)
    variants = [apply_random_edits(base, rng.randrange(12), rng) for _ in range(250)]
    variants += [apply_random_edits(words, 1, rng) for words in variants[:60]]
    texts = [" ".join(words) for words in variants] + [" ".join(base)] * 50
    texts += [f"{random_text(n, rng.randint(8, 40))} {footer}" for n in range(150)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert values(
        group_near_duplicates(documents(spark, rows))
    ) == brute_force_clusters(rows, 5, 80)


@pytest.fixture
def tiled_rows(monkeypatch):
    """Set the block size to eight documents and record each tiling round's input row count."""
    counts = []
    link_tiles = near_duplicates._link_tiles

    def link_tiles_spy(docs, tiled, similarity):
        counts.append(tiled.count())
        return link_tiles(docs, tiled, similarity)

    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(near_duplicates, "_link_tiles", link_tiles_spy)
    return counts


def test_cross_cluster_comparison_prunes_members_that_cannot_match(spark, tiled_rows):
    bases = [
        f"{random_text(prefix, 104)} {random_text((prefix, suffix), 12)}"
        for prefix in "xy"
        for suffix in "ab"
    ]
    # Across two clusters with the same prefix, similarity is 0.78 for members and 0.81 for base texts.
    texts = [
        f"{base} {random_text((base, n), 2)}" for base in bases for n in range(150)
    ]
    # Each outlier contains all of a cluster's common shingles but matches none of its members.
    outliers = [f"{base} {random_text(base, 60)}" for base in bases]
    # These ids put the two base texts in blocks that are not compared in the ring pass.
    rows = list(enumerate([*texts, bases[2], *outliers, bases[3]]))

    actual = values(group_near_duplicates(documents(spark, rows)))
    assert actual == brute_force_clusters(rows, 5, 80)
    assert {row[2] for row in actual} == {0, 150, 300, 601, 602, 603, 604}
    _, outlier_round_rows, cross_cluster_rows = tiled_rows
    assert outlier_round_rows < 3 * len(rows)
    assert 0 < cross_cluster_rows < 10


def make_templated_docs(count, rng):
    """Generate word lists from a 200-word template with 20 slots of 10 possible values each."""
    template = list(enumerate(random_words("form", 200)))
    return [
        [
            f"{word}{rng.randrange(10)}" if position % 10 == 5 else word
            for position, word in template
        ]
        for _ in range(count)
    ]


def test_signatures_partition_templated_docs_without_losing_matches(spark, tiled_rows):
    rng = random.Random(4)
    docs = make_templated_docs(700, rng)
    # Add variants on both sides of the threshold: different slot values, edits and truncation.
    docs += [
        words[:offset] + docs[-1][offset:]
        for words, offset in zip(docs, range(120, 170))
    ]
    docs += [
        apply_random_edits(words, rng.randint(4, 7), rng) for words in docs[100:150]
    ]
    docs += [words[offset:] for words, offset in zip(docs[200:], range(20, 40))]
    docs += [apply_random_edits(docs[300], 1, rng) for _ in range(30)]
    rng.shuffle(docs)
    rows = list(enumerate(map(" ".join, docs)))

    actual = values(
        group_near_duplicates(documents(spark, rows), SimilarityConfig(3, 0.85))
    )
    assert actual == brute_force_clusters(rows, 3, 85)
    assert 60 < sum(not is_kept for *_, is_kept in actual) < 140
    # Comparing all block pairs would replicate each document to 100 tiles per candidate bucket.
    assert sum(tiled_rows[1:]) < 30 * len(rows)


@pytest.mark.usefixtures("as_if_large")
def test_all_similar_pairs_share_a_signature(spark):
    rng = random.Random(5)
    similarity = SimilarityConfig(threshold=0.7)
    hashes = [rng.getrandbits(63) for _ in range(16)]
    shingle_sets = [rng.sample(hashes, rng.randint(1, 14)) for _ in range(260)]
    rows = [
        (0, doc_id, len(shingles), shingles)
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    members_df = make_df(
        spark, "family long, doc_id long, n_shingles long, shingles array<long>", rows
    )
    with workspace(spark, "test") as materialize:
        index_df = build_signature_index(
            members_df, members_df, similarity, materialize
        )
        signatures = dict(
            index_df.groupBy("doc_id").agg(F.collect_set("signature")).collect()
        )
    similar_pairs = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(map(set, shingle_sets)), 2
        )
        if similarity.is_met(len(left & right), len(left) + len(right))
    ]
    assert len(similar_pairs) > 300
    assert all(
        set(signatures[left_id]) & set(signatures[right_id])
        for left_id, right_id in similar_pairs
    )


def test_keeps_one_row_per_cluster_with_duplicate_ids(spark):
    text = random_text("copy", 50)
    expected = [
        (None, text),
        (2, f"{text} too"),
        (3, "c"),
        (4, "a"),
        (4, "b"),
        (5, None),
        (6, None),
    ]
    docs = documents(spark, [(3, text), (4, "a"), (5, None), (7, "a"), *expected])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "text") == expected


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_jaccard_estimate_is_shared_fraction_of_union_sketch(seed):
    rng, size = random.Random(seed), 8
    left, right = (set(rng.sample(range(-9, 9), rng.randint(1, 14))) for _ in range(2))

    def make_sketch(hashes):
        return np.array([*sorted(hashes), *[np.iinfo(np.int64).max] * size][:size])

    union = set(sorted(left | right)[:size])
    expected = len(union & left & right) / len(union)
    assert estimate_jaccard(make_sketch(left), make_sketch(right)[None]) == [expected]
