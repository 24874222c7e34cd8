import math
import random
from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest

from claimworks.llm import class_model, word_classes
from claimworks.llm.class_model import train_class_model
from claimworks.llm.word_classes import (
    END,
    END_CLASS,
    RARE_CLASS,
    ClusteringConfig,
    find_best_classes,
    log_likelihood,
)
from tests.helpers import make_df
from tests.llm.corpora import collect_by_doc_id, documents, edge_case_rows, split_words

WORD_CLASSES = ("article", "noun", "verb")


def random_sentence(rng: random.Random) -> str:
    """Generate a synthetic sentence that cycles through the three word classes."""
    word_ids = rng.choices(range(8), weights=range(8, 0, -1), k=12)
    return " ".join(
        f"{WORD_CLASSES[pos % 3].title()}{n}" for pos, n in enumerate(word_ids)
    )


RNG = random.Random(0)
ROWS = [(doc_id, random_sentence(RNG)) for doc_id in range(300)] + edge_case_rows(
    300, long_words=20_000
)


@pytest.fixture(scope="module")
def model(spark):
    config = ClusteringConfig(classes=8, min_count=5, sweeps=2, swept_words=16)
    return train_class_model(documents(spark, ROWS), config)


def tokenize(text):
    return [*split_words(text, lower=True), END]


def test_clusters_swept_and_unswept_words_by_part_of_speech(model):
    tags_by_class = {}
    for word, _, word_class in model.lexicon.filter("count >= 5").collect():
        tags_by_class.setdefault(word_class, set()).add(word[:-1])
    assert RARE_CLASS not in tags_by_class
    assert all(len(tags) == 1 for tags in tags_by_class.values())


@pytest.mark.usefixtures("as_if_large")
def test_scores_match_formula_for_broadcast_and_joined_words(spark, model, monkeypatch):
    train_docs = [tokenize(text) for doc_id, text in set(ROWS) if doc_id is not None]
    counts = Counter(token for tokens in train_docs for token in tokens)
    lexicon = model.lexicon.collect()
    assert {word: count for word, count, _ in lexicon} == counts
    classes = {word: word_class for word, _, word_class in lexicon}
    assert classes[END] == END_CLASS
    bigrams = Counter(pairwise(map(classes.get, chain([END], *train_docs))))
    class_counts = Counter()
    mass = Counter({RARE_CLASS: 0.5})
    for word, count in counts.items():
        class_counts[classes[word]] += count
        mass[classes[word]] += count + 0.5

    def bigram_prob(prev_word, word):
        prev = classes.get(prev_word, RARE_CLASS)
        curr = classes.get(word, RARE_CLASS)
        transition = (bigrams[prev, curr] + 100 * mass[curr] / mass.total()) / (
            class_counts[prev] + 100
        )
        return transition * (counts[word] + 0.5) / mass[curr]

    assert sum(
        bigram_prob("noun1", word) for word in [*counts, "unknown"]
    ) == pytest.approx(1)

    monkeypatch.setattr(class_model, "BROADCAST_WORDS", 10)
    rows = [*ROWS, (900, "article7 unheard of noun7 verb7"), (901, "a"), (901, "b")]
    scored = collect_by_doc_id(model.score(documents(spark, rows)))
    assert scored.keys() == dict(rows).keys() - {None}
    for doc_id, row in scored.items():
        tokens = tokenize(dict(rows)[doc_id])
        expected = sum(
            math.log10(bigram_prob(*pair)) for pair in pairwise([END, *tokens])
        )
        assert row["score"] == pytest.approx(expected)
        assert row["perplexity"] == pytest.approx(10 ** (-expected / len(tokens)))
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )


def test_score_depends_on_word_order(spark, model):
    rows = [(1, "article0 noun1 verb2"), (2, "verb2 noun1 article0")]
    scored = collect_by_doc_id(model.score(documents(spark, rows)))
    assert scored[1]["unigram_score"] == pytest.approx(scored[2]["unigram_score"])
    assert scored[1]["score"] > scored[2]["score"] + 5


@pytest.mark.parametrize("seed", range(5))
def test_exchange_step_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    token_ids = rng.zipf(1.5, 400) % 12
    classes = rng.integers(0, 6, 12)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)

    def count_class_bigrams(assignment):
        return np.eye(6)[assignment].T @ bigrams @ np.eye(6)[assignment]

    contexts = np.stack(
        [bigrams.T @ np.eye(6)[classes], bigrams @ np.eye(6)[classes]], axis=1
    )
    for word, best in enumerate(
        find_best_classes(
            count_class_bigrams(classes), classes, contexts, bigrams.diagonal()
        )
    ):
        candidates = [
            np.where(np.arange(12) == word, target, classes) for target in range(6)
        ]
        likelihoods = [
            log_likelihood(count_class_bigrams(assignment)) for assignment in candidates
        ]
        assert likelihoods[best] == pytest.approx(
            max(likelihoods[n] for n in classes if n >= 2)
        )


def test_counts_left_and_right_neighbours_per_word(spark):
    texts = [text or "" for _, text in ROWS] + ["noun0 noun0 noun0"]
    vocab = [END, "", *(f"{tag}{n}" for tag in WORD_CLASSES for n in range(7))]
    word_to_id = {word: word_id for word_id, word in enumerate(vocab)}
    token_ids = [
        word_to_id.get(token, RARE_CLASS) for text in texts for token in tokenize(text)
    ]
    bigrams = Counter(pairwise([END_CLASS, *token_ids]))
    expected = {(curr, prev): count for (prev, curr), count in bigrams.items()}
    expected |= {
        (prev, len(vocab) + curr): count for (prev, curr), count in bigrams.items()
    }

    docs = documents(spark, list(enumerate(texts))).repartition(3)
    actual = {}
    for word, repeats, neighbours, counts in word_classes._count_bigrams(
        docs, pa.array(vocab)
    ).collect():
        assert repeats == bigrams[word, word]
        unpacked = zip(
            np.frombuffer(neighbours, np.uint32), np.frombuffer(counts, np.int64)
        )
        actual |= {(word, neighbour): count for neighbour, count in unpacked}
    assert actual == expected


def test_hot_word_does_not_skew_bigram_blocks(spark):
    rare_words = [f"word{i}" for i in range(4_000)]
    vocab = pa.array([END, "", "the", *rare_words])
    docs = documents(spark, [(1, " the ".join(rare_words))])
    blocks = word_classes._count_bigrams_by_block(
        docs, vocab, word_classes._BigramPartitioner(len(vocab), 32)
    )
    sizes = [len(row["keys"]) for row in blocks.collect()]
    assert len(sizes) == 32
    assert max(sizes) < 1.25 * np.mean(sizes)


def test_empty_training_set_yields_zero_scores(spark):
    model = train_class_model(documents(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    assert tuple(model.score(documents(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0,
        0,
        1,
    )


@pytest.mark.parametrize("limit", [0, 1, 3, 5, 9])
def test_most_frequent_words_break_ties_lexicographically(spark, limit):
    counts = [("e", 9), ("d", 5), ("b", 5), ("c", 5), ("a", 1)]
    top_words = word_classes.get_most_frequent_words(
        make_df(spark, "word string, count long", counts), limit
    )
    assert top_words["word"].to_pylist() == list("ebcda")[:limit]


def test_long_words_are_shortened_to_distinct_tokens():
    prefix = "é" * 40
    tokens = word_classes.split_tokens(
        pa.array([f"{prefix}A short {prefix}b {prefix}a"])
    )
    assert tokens.codes.tolist() == [0, 1, 2, 0, 3]
    assert len({token.encode()[:65] for token in tokens.distinct.to_pylist()}) == 4
