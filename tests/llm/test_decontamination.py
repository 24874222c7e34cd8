import random
import re
from collections import Counter
from math import inf

import pytest

from claimworks.llm import decontamination
from claimworks.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.helpers import assert_same_rows, make_df, values
from tests.llm.corpora import documents, random_words, edge_case_rows, random_text


def make_items_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def tokenize(text):
    return tuple(re.findall(r"[^\W_]+", (text or "").lower()))


def shingles(words, width):
    return frozenset(
        words[start : start + width] for start in range(len(words) - width + 1)
    )


def brute_force_contamination(rows, items):
    """Return the expected contamination flags per row and all (document, leaked item) ID pairs."""
    tokenized = [
        (inf if n is None else n, tokenize(text)) for n, text in items if tokenize(text)
    ]
    shingle_sets = {
        words: shingles(words, min(len(words), 5)) for _, words in tokenized
    }
    shingle_freq = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    canonical_ids = {
        shingle_sets[words]: n for n, words in sorted(tokenized, reverse=True)
    }
    flags, pairs = [], []
    for doc_id, text in rows:
        doc_shingles = set().union(
            *(shingles(tokenize(text), width) for width in range(1, 6))
        )
        scores = [
            (
                -len(shingle_sets[w] & doc_shingles) / len(shingle_sets[w]),
                n,
                shingle_sets[w],
            )
            for n, w in tokenized
        ]
        matches = sorted(entry for entry in scores if entry[0] <= -0.5)
        ids = [None if n == inf else n for _, n, _ in matches]
        non_template = [
            s
            for _, _, s in matches
            if 2 * sum(shingle_freq[x] > 8 for x in s & doc_shingles) < len(s)
        ]
        closest = (-matches[0][0], ids[0]) if matches else (0.0, None)
        reported_ids = sorted({canonical_ids[item] for item in non_template} - {inf})
        flags.append((doc_id, bool(matches), *closest, len(matches), reported_ids))
        pairs += [(doc_id, n) for n in ids]
    return flags, pairs


def assert_matches_brute_force(spark, monkeypatch, rows, items):
    docs, (flags, pairs) = documents(spark, rows), brute_force_contamination(
        rows, items
    )
    leaks = find_leaks(docs, make_items_df(spark, items))
    assert_same_rows([tuple(row) for row in leaks.pairs().collect()], pairs)
    monkeypatch.setattr(decontamination, "find_leaks", lambda *_: leaks)
    flagged = flag_contaminated(docs, make_items_df(spark, items))
    assert_same_rows([tuple(row) for row in flagged.collect()], flags)


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_across_item_sizes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_VALUES", 0)
    rng = random.Random(1)
    sizes = [2, 5, 6, 7, 8, 12, 14, 20, 21, 36, 70, 300, 1, 3, 4]
    items = [(size, random_text(size, size)) for size in sizes]
    rows = edge_case_rows(1000) + [
        (1, items[0][1]),
        (None, items[5][1]),
        (1005, items[6][1]),
    ]
    for doc_id in range(2, 200):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: rng.randint(len(words) // 2, len(words))])
        rows.append(
            (
                doc_id,
                f"{random_text(-doc_id, 30)} {excerpt} {rng.choice(['', items[4][1]])}",
            )
        )
    rows.append(
        (
            200,
            f"{random_text('before', 40_000)} {items[3][1]} {random_text('after', 40_000)}",
        )
    )
    items += [
        items[4],
        (None, random_text("nameless", 20)),
        (400, None),
        (401, "..."),
        (8, items[5][1]),
    ]

    assert_matches_brute_force(spark, monkeypatch, rows, items)


def test_drops_documents_at_half_containment_ignoring_case_and_punctuation(spark):
    words = random_words("item", 24)
    rows = [
        (1, "!\n".join(words[:14]).upper()),
        (2, " ".join(words[:13])),
        (3, None),
        (None, ""),
    ]
    docs = documents(spark, rows)
    clean = drop_contaminated(docs, make_items_df(spark, [(7, " ".join(words))]))
    assert clean.columns == docs.columns
    assert {row["doc_id"] for row in clean.collect()} == {2, 3, None}


def test_matches_brute_force_for_templated_and_duplicate_items(spark, monkeypatch):
    template = random_text("template", 30)
    suffixes = {size: random_words(size, size) for size in (*range(0, 60, 4), 400)}
    items = [(size, " ".join([template, *words])) for size, words in suffixes.items()]
    items += [(item_id, random_text("copied", 20)) for item_id in range(1000, 1020)]
    # A second template, shared by more items, that is the first half of the one above.
    items += [
        (n, f"{random_text('template', 15)} {random_text(n, n % 20)}")
        for n in range(2000, 2070)
    ]
    excerpts = (
        " ".join([prefix, *words[: len(words) * tenths // 10]])
        for prefix in ("", random_text("template", 15), template)
        for words in suffixes.values()
        for tenths in (0, 1, 2, 4, 5, 6, 10)
    )
    rows = list(
        enumerate([*excerpts, random_text("copied", 13), random_text("copied", 14)])
    )

    assert_matches_brute_force(spark, monkeypatch, rows, items)


def test_detects_short_and_cjk_items_anywhere_in_document(spark):
    items = [
        (1, "Who wrote Moby Dick?"),
        (2, "ambergris"),
        (3, "谁写了白鲸这本小说"),
        (4, "白鲸"),
    ]
    texts = [
        "So who wrote 'Moby-Dick', then, and when?",
        f"{random_text(1, 50)} Ambergris",
        "他问我谁写了白鲸这本小说然后就走了",
        "Who wrote Moby? Dick did not, nor ambergrises.",
        "Who wrote about Moby Dick?",
    ]
    flagged = flag_contaminated(
        documents(spark, list(enumerate(texts))), make_items_df(spark, items)
    )
    assert [ids for _, ids in values(flagged, "doc_id", "item_ids")] == [
        [1],
        [2],
        [3, 4],
        [1],
        [],
    ]


def test_shared_template_does_not_cause_candidate_explosion(spark, monkeypatch):
    find_candidates = decontamination._candidates
    candidate_counts = []

    def candidates_spy(*args):
        candidate_counts.append(find_candidates(*args).count())
        return find_candidates(*args)

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    texts = [
        f"{random_text('template', 30)} {random_text(n % 10, 1)} {random_text(-n, 9)}"
        for n in range(9_999)
    ]
    items = list(enumerate(texts[:5_000]))
    rows = list(enumerate(texts[-5_000:]))
    flagged = flag_contaminated(documents(spark, rows), make_items_df(spark, items))
    assert values(flagged.groupBy("n_items").count()) == [(5_000, 5_000)]
    assert values(flagged.filter("containment = 1"), "doc_id", "closest_item") == [
        (0, 4_999)
    ]
    assert candidate_counts == [2 * 5_000 + 1]


@pytest.mark.parametrize(("miss_chance", "is_found"), [(0.0, True), (1e-9, False)])
def test_only_lossless_signature_detects_worst_case_overlap(
    spark, miss_chance, is_found
):
    words = make_df(
        spark, "word string", [(word,) for word in random_words("worst", 200)]
    )
    hash_ordered = [
        word for _, word in values(words.selectExpr("xxhash64(word)", "word"))
    ]
    docs = documents(
        spark, [(1, " ".join(hash_ordered[100:])), (2, " ".join(hash_ordered[::2]))]
    )
    items = make_items_df(spark, [(7, " ".join(hash_ordered))])
    leaks = find_leaks(
        docs, items, ContainmentConfig(shingle_words=1, miss_chance=miss_chance)
    )
    assert values(leaks.pairs()) == [(1, 7)] * is_found + [(2, 7)]


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "a b")])
    items = make_items_df(spark, [(1, "a b")])
    assert flag_contaminated(docs.limit(0), items).count() == 0
    assert tuple(flag_contaminated(docs, items.limit(0)).first()) == (
        1,
        False,
        0.0,
        None,
        0,
        [],
    )
