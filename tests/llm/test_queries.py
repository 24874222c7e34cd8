"""Check query results on the sample corpus against SQL and labels, and inspect their plans."""

import re

import pytest
from pyspark.sql import functions as F

from claimworks.llm import queries
from claimworks.llm.tables import read_table
from tests.helpers import explain_plan
from tests.llm.corpora import assert_matches_sql

PYTHON_NODE = re.compile("Python|Pandas|Arrow")


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the plans of written or checkpointed DataFrames, which downstream plans omit."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(explain_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    return plans


@pytest.mark.parametrize("name", ["near_duplicate_groups", "deduplicated_passages"])
def test_deduplication_matches_reference_sql(spark, sample, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample), queries.load_expected_sql(name), sample
    )


@pytest.mark.parametrize("name", ["benchmark_leaks", "quality_rule_verdicts"])
def test_filters_match_reference_sql_without_python_udfs(
    spark, sample, name, stored_plans
):
    result_df = getattr(queries, name)(spark, sample)
    assert not PYTHON_NODE.search("".join([*stored_plans, explain_plan(result_df)]))
    assert_matches_sql(result_df, queries.load_expected_sql(name), sample)


def test_credential_detection_uses_no_python_udfs(spark, sample, stored_plans):
    final_plan = explain_plan(queries.credential_spans(spark, sample))
    assert "regexp" in "".join(stored_plans)
    assert not PYTHON_NODE.search("".join([*stored_plans, final_plan]))


def test_class_model_outperforms_unigram_baseline_on_held_out_docs(spark, sample):
    scores_df = queries.class_model_scores(spark, sample)
    expected_sql = queries.load_expected_sql("unigram_scores")
    assert_matches_sql(scores_df.drop("score", "perplexity"), expected_sql, sample)
    gain = F.expr("sum(score - base_score) / sum(n_tokens)")
    assert scores_df.where("held_out").agg(gain).first()[0] > 0.1


def test_line_quality_predicts_held_out_labels(spark, sample):
    scores_df = queries.line_quality_scores(spark, sample)
    assert "Exchange" not in explain_plan(scores_df)
    labeled_df = scores_df.where("held_out").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    assert labeled_df.agg(F.expr("avg(int(predicted = quality))")).first()[0] >= 0.9


def test_all_sample_documents_round_trip(spark, sample):
    encoded_df = queries.piece_ids(spark, sample)
    assert "Exchange" not in explain_plan(encoded_df)
    assert (
        encoded_df.where("round_trip").count()
        == read_table(spark, sample, "documents").count()
    )


def test_all_sample_turns_match_turn_layout(spark, sample):
    formatted_df = queries.formatted_conversations(spark, sample)
    assert "Exchange" not in explain_plan(formatted_df)
    turns_df = read_table(spark, sample, "conversations")
    assert formatted_df.where("layout = 'turn'").count() == turns_df.count()
