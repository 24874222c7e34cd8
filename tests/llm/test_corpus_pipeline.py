import pytest

import corpus_pipeline
from claimworks.llm.pieces import decode_pieces, load_vocabulary
from claimworks.llm.tables import SCHEMAS
from claimworks.sources.storage import store
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import documents, edge_case_rows, random_text

# The toxic term and the token are synthetic test values.
TOXIC_TEXT = "grumblewit " * 4
TOKEN = "0123456789abcdef" * 2


def write_corpus(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        store(
            make_df(spark, SCHEMAS[name], tables.get(name, [])),
            str(data_dir),
            f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture
def corpus(spark, tmp_path):
    return write_corpus(
        spark,
        tmp_path,
        documents=[
            (n, f"{TOXIC_TEXT * (n % 2)}{random_text(n, 60)}") for n in range(80)
        ],
        labels=[(n, 1, n % 2) for n in range(80)],
        benchmark=[(1, random_text("item", 20))],
    )


def test_each_stage_drops_only_expected_documents(spark, corpus, tmp_path):
    original = random_text("original", 100)
    rows = [
        (1, original),
        (2, f"{random_text('rude', 60)} {TOXIC_TEXT}"),
        (3, original),
        (4, f"{original} and a little more"),
        (5, f"{random_text('host', 500)} {random_text('item', 20)}"),
        (6, f"token = {TOKEN} here"),
        *edge_case_rows(10, long_words=20_000),
    ]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row["doc_id"] for row in docs.collect()}
        docs = store(stage(spark, docs, corpus), str(tmp_path), name)
        assert docs.dtypes == input_dtypes
        dropped_ids.append(input_ids - {row["doc_id"] for row in docs.collect()})
    assert dropped_ids == [{2}, {3, 4}, {5}, set()]
    assert docs.filter("NOT n_chars <=> length(text)").count() == 0

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    expected = {
        rows[0],
        (6, "token = [REDACTED] here"),
        *((key, text or "") for key, text in rows[6:]),
    }
    decoded = decode_pieces(encoded, load_vocabulary())
    assert_same_rows([tuple(row) for row in decoded.collect()], list(expected))


def test_documents_with_duplicate_ids_are_filtered_independently(
    spark, corpus, tmp_path
):
    clean = [random_text("one", 60), random_text("other", 60)]
    dirty = [
        f"{random_text('rude', 60)} {TOXIC_TEXT}",
        random_text("item", 20),
        f"token = {TOKEN}",
        clean[0],
    ]
    docs = documents(spark, [(1, text) for text in clean + dirty])
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, corpus), str(tmp_path), name)
    decoded = [row["text"] for row in decode_pieces(docs, load_vocabulary()).collect()]
    assert sorted(decoded) == sorted([*clean, "token = [REDACTED]"])


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"]
    assert result.count() == 0
