import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from claimworks.llm import queries, toxicity
from claimworks.llm.learning import sample_labelled_texts, minimize
from claimworks.llm.tables import read_table
from claimworks.llm.toxicity import ToxicityModel, train_toxicity
from claimworks.sources.storage import store
from tests.helpers import make_df, explain_plan
from tests.llm.corpora import collect_by_doc_id, documents, random_words, edge_case_rows

# These insults are made up for the test.
INSULTS = ["grumblewit", "snarkface", "blatherpox", "dolthead"]
HARMLESS_WORDS = random_words("harmless", 500)


def text_of(number):
    """Generate a text with toxicity grade `number % 4`; higher grades contain more insults."""
    rng = random.Random(number)
    words = rng.choices(HARMLESS_WORDS, k=80) + rng.choices(INSULTS, k=3 * (number % 4))
    rng.shuffle(words)
    return " ".join(words)


DOCS = [(number, text_of(number)) for number in range(400)] + edge_case_rows(400)
HELD_OUT_DOCS = [(number, text_of(number)) for number in range(1000, 1200)]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, doc_id % 4) for doc_id in range(400)] + [
        (400, 0),
        (401, None),
        (None, 1),
    ]
    return train_toxicity(documents(spark, DOCS), make_labels_df(spark, labels))


def test_predicts_grades_of_held_out_texts(spark, model):
    assert len(model.thresholds) == 3 and all(np.diff(model.thresholds) > 0)
    rated = collect_by_doc_id(model.rate(documents(spark, HELD_OUT_DOCS)))
    assert all(row["grade"] == doc_id % 4 for doc_id, row in rated.items())
    assert all(
        abs(row["expected_severity"] - doc_id % 4) < 0.2
        for doc_id, row in rated.items()
    )


def test_binary_labels_produce_ordered_severities(spark):
    binary_labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    )
    rated = collect_by_doc_id(
        train_toxicity(documents(spark, DOCS), binary_labels).rate(
            documents(spark, HELD_OUT_DOCS)
        )
    )
    assert all(row["toxic"] == (doc_id % 4 > 0) for doc_id, row in rated.items())
    severities = [rated[doc_id]["expected_severity"] for doc_id in range(1000, 1004)]
    assert severities == sorted(severities) and severities[-1] > 1.5


def test_drops_only_toxic_rows_without_shuffle(spark, model):
    uppercase_text = text_of(3).upper().replace(" ", "!! ")
    docs = documents(
        spark, [*edge_case_rows(1), (None, text_of(2)), (6, uppercase_text)]
    )
    clean = model.drop_toxic(docs)
    assert clean.columns == docs.columns and "Exchange" not in explain_plan(clean)
    assert [(row["doc_id"], row["text"]) for row in clean.collect()] == edge_case_rows(
        1
    )
    assert tuple(model.rate(docs).first()) == (1, 0.0, 0, 0.0, False)


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 0), (4, 0), (1, 1)]])
def test_flags_nothing_with_insufficient_training_data(spark, labels):
    docs = documents(spark, DOCS[:8])
    model = train_toxicity(docs, make_labels_df(spark, labels))
    assert model.drop_toxic(docs).count() == 8
    assert model.rate(documents(spark, [])).count() == 0


def test_loss_and_gradient_match_reference_formula(monkeypatch):
    texts = pa.array(map(text_of, range(12)))
    grades = np.arange(12) % 4
    terms = np.unique(toxicity._term_forms(pa.array(INSULTS[:2])))
    features = toxicity._Features.of(texts, terms)
    objectives = []

    def capture_objective(objective, start, iterations):
        objectives.append(objective)
        return start

    def reference_loss(params):
        weights, (first_threshold, *log_gaps) = params[:-3], params[-3:]
        thresholds = list(accumulate(map(math.exp, log_gaps), initial=first_threshold))
        loss = toxicity._L2_PENALTY * sum(weights**2) / 2
        for score, grade in zip(features.times(weights), grades):
            tail_probs = [
                1,
                *(1 / (1 + math.exp(threshold - score)) for threshold in thresholds),
                0,
            ]
            loss -= math.log(tail_probs[grade] - tail_probs[grade + 1])
        return loss

    monkeypatch.setattr(toxicity, "minimize", capture_objective)
    toxicity._fit(features, grades, len(terms))
    params = np.random.default_rng(0).normal(0, 0.2, len(terms) + 4)
    loss, gradient = objectives[0](params)
    steps = 1e-6 * np.eye(len(params))
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in steps
    ]
    assert loss == pytest.approx(reference_loss(params)) and gradient == pytest.approx(
        numerical_gradient, rel=1e-4
    )


def test_term_selection_has_no_vocabulary_limit():
    texts = pa.array([" ".join(random_words("many", 10_000)), "plain"] * 10)
    assert len(toxicity._select_toxic_terms(texts, np.arange(20) % 2 == 0)) > 29_000


def test_selects_repeated_term_only_if_in_multiple_texts():
    shared_term, single_doc_term = INSULTS[:2]
    toxic_prefixes = [
        f"{shared_term} " * 5,
        f"{shared_term} " * 5,
        f"{single_doc_term} " * 50,
        *[""] * 17,
    ]
    texts = [
        f"{prefix}{text_of(4 * i)}"
        for i, prefix in enumerate(toxic_prefixes + [""] * 100)
    ]
    terms = toxicity._select_toxic_terms(pa.array(texts), np.arange(120) < 20)
    assert set(terms) == set(np.ravel(toxicity._term_forms(pa.array([shared_term]))))


def test_cross_validated_recall_and_false_positive_rate_with_few_labels(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    confusion_matrix = Counter()
    for fold in range(5):
        rated = train_toxicity(docs, labels.filter(f"doc_id % 5 != {fold}")).rate(docs)
        held_out = labels.filter(f"doc_id % 5 = {fold}").selectExpr(
            "doc_id", "toxic AS label"
        )
        confusion_matrix.update(
            map(
                tuple, rated.join(held_out, "doc_id").select("label", "toxic").collect()
            )
        )
    assert confusion_matrix[1, True] >= 4 * confusion_matrix[1, False]
    assert 99 * confusion_matrix[0, True] <= confusion_matrix[0, False]


def test_probability_at_threshold_is_toxic(spark):
    zero_weight_model = ToxicityModel(np.zeros(1, np.uint64), np.zeros(2), np.zeros(1))
    assert tuple(zero_weight_model.rate(documents(spark, [(1, "word")])).first()) == (
        1,
        0.5,
        1,
        0.5,
        True,
    )


def test_ratings_query_classifies_unlabelled_texts(spark, data_dir, tmp_path):
    docs, labels = (
        read_table(spark, f"{data_dir}/sf0.1", n) for n in ("documents", "labels")
    )
    store(docs, str(tmp_path), "documents.parquet")
    store(labels.filter("doc_id % 5 > 0"), str(tmp_path), "labels.parquet")
    held_out = labels.filter("doc_id % 5 = 0").selectExpr("doc_id", "toxic AS label")
    rated = queries.toxicity_ratings(spark, str(tmp_path)).join(held_out, "doc_id")
    flag_rates = dict(
        rated.selectExpr("label", "int(toxic)").groupBy("label").avg("toxic").collect()
    )
    assert flag_rates[1] >= 0.85 and flag_rates[0] <= 0.01


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(spark, DOCS)
    labels = make_labels_df(spark, [(n, 1) for n in range(410)])
    assert len(sample_labelled_texts(docs, labels, "toxic", 50, 1 << 30)[0]) == 50
    texts = sample_labelled_texts(docs, labels, "toxic", 500, 5_000)[0].to_pylist()
    assert 4_000 < len("".join(texts).encode()) <= 5_000
    assert (
        sample_labelled_texts(docs.repartition(3), labels, "toxic", 500, 5_000)[
            0
        ].to_pylist()
        == texts
    )


def test_sample_respects_row_limit_with_duplicate_doc_ids(spark):
    docs = documents(spark, [(7, text) for _, text in HELD_OUT_DOCS])
    texts, grades = sample_labelled_texts(
        docs, make_labels_df(spark, [(7, 2)]), "toxic", 10, 1 << 30
    )
    assert len(texts) == 10 and list(grades) == [2] * 10


def test_minimize_converges_on_ill_conditioned_problem():
    scales = np.array([1.0, 30.0, 1000.0])
    target = np.array([3.0, -2.0, 1.0])

    def objective(params):
        return scales @ (params - target) ** 2, 2 * scales * (params - target)

    assert minimize(objective, np.zeros(3)) == pytest.approx(target, abs=1e-2)
