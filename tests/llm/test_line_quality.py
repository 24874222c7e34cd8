import random
from itertools import pairwise, product

import numpy as np
import pytest

from claimworks.llm.line_quality import LineQualityModel, train_line_quality
from tests.helpers import make_df
from tests.llm.corpora import collect_by_doc_id, documents, random_words, edge_case_rows


def make_clean_line(seed):
    words = random_words(seed, random.Random(str(seed)).randint(4, 30))
    return " ".join(words).capitalize() + "."


def make_junk_line(seed, kind):
    """Return a synthetic low-quality line: all caps, a navigation menu or repeated words."""
    words = make_clean_line(seed).split()
    repetitive_line = " ".join(word for word in words[:3] for _ in range(8)) + "."
    return ["!! ".join(words).upper(), " | ".join(words), repetitive_line][kind % 3]


def make_document_text(doc_id):
    seeds = [(doc_id, line_index) for line_index in range(1 + doc_id % 7)]
    return "\n".join(
        make_clean_line(seed) if doc_id % 4 else make_junk_line(seed, doc_id)
        for seed in seeds
    )


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, make_document_text(doc_id)) for doc_id in range(300)
    ] + edge_case_rows(300)
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    edge_case_labels = [(300, 0), (301, None), (None, 1), (5, 1), (999, 0)]
    return train_line_quality(
        documents(spark, rows), make_labels_df(spark, labels + edge_case_labels)
    )


def test_classifies_unseen_documents(spark, model):
    scored = collect_by_doc_id(
        model.score(
            documents(spark, [(n, make_document_text(n)) for n in range(1000, 1200)])
        )
    )
    assert all(
        (row["score"] >= 0.5) == (doc_id % 4 > 0) for doc_id, row in scored.items()
    )


def test_detects_junk_lines_and_weights_score_by_line_length(spark, model):
    lines = [
        make_junk_line(n, 0) if 4 <= n < 8 else make_clean_line(n) for n in range(12)
    ]
    row = model.score(documents(spark, [(1, "\n".join(lines))])).first()
    assert [round(score) for score in row["line_scores"]] == [1] * 4 + [0] * 4 + [1] * 4
    weights = [len(line) + 1 for line in lines]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=weights)
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    model = LineQualityModel(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
    features = rng.normal(size=(15, 2))
    offsets = np.array([0, 1, 9, 11, 15])
    expected_marginals = []
    expected_log_partition = 0.0
    for start, stop in pairwise(offsets):
        padded = np.pad(features[start:stop], [(1, 1), (0, 0)])
        emission_scores = [
            (model.weights * padded[n : n + 3]).sum() for n in range(stop - start)
        ]
        paths = np.array(list(product([0, 1], repeat=stop - start)))
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(paths @ emission_scores + transition_scores)
        expected_marginals += list(weights @ paths / weights.sum())
        expected_log_partition += np.log(weights.sum())
    pair_marginals, log_partition = model.marginals(features, offsets)
    assert pair_marginals[:, 1].sum(axis=0) == pytest.approx(expected_marginals)
    assert log_partition == pytest.approx(expected_log_partition)


def test_scores_every_edge_case_row(spark, model):
    rows = [*edge_case_rows(1), (50, "A short line.\n" * 100_000)]
    scored = model.score(documents(spark, rows)).collect()
    assert [row["doc_id"] for row in scored] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert scored[0]["score"] == pytest.approx(scored[1]["score"])
    assert len(scored[-1]["line_scores"]) == 100_001


def test_score_is_one_half_without_training_labels(spark):
    model = train_line_quality(documents(spark, []), make_labels_df(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    assert model.score(documents(spark, [(1, "a\nb")])).first()["score"] == 0.5
