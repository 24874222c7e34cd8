"""Queries that run the operators on a corpus folder. Each query takes `(spark, folder)`.

Where a result, or its exactly reproducible columns, can be expressed in SQL, `sql/<name>.sql` holds
a DuckDB reference query that the tests compare against.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.llm.chat_layouts import to_json_records
from claimworks.llm.chat_template import format_conversations
from claimworks.llm.class_model import train_and_score
from claimworks.llm.credentials import DETECTORS, find_credentials
from claimworks.llm.decontamination import flag_contaminated
from claimworks.llm.filter_audit import audit_filters
from claimworks.llm.line_quality import train_line_quality
from claimworks.llm.mixing import plan_mix
from claimworks.llm.near_duplicates import group_near_duplicates
from claimworks.llm.pieces import encode_pieces, load_vocabulary
from claimworks.llm.quality_rules import (
    REPEATED_PHRASES,
    TOO_FEW_WORDS,
    apply_quality_rules,
)
from claimworks.llm.repeated_passages import remove_repeated_passages
from claimworks.llm.sketches import SimilarityConfig
from claimworks.llm.tables import read_table
from claimworks.llm.text import split_on_whitespace
from claimworks.llm.token_alignment import align_tokens, load_tokenizers
from claimworks.llm.token_pairs import rate_links
from claimworks.llm.toxicity import train_toxicity

_FOLDS = 5
_GOOD_SCORE = 0.3


def load_expected_sql(name: str) -> str:
    """Load a query's DuckDB reference SQL, which expects views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _in_fold(number: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS == number


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a class bigram model trained on an 80% split."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1)
    return train_and_score(docs, ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items)


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality model trained on 80% of the labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = _in_fold(0)
    scores = train_line_quality(docs, labels.filter(~held_out)).score(docs)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= _GOOD_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.85 or more."""
    docs = read_table(spark, folder, "documents")
    return group_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation turn as training text with its loss mask."""
    turns = read_table(spark, folder, "conversations")
    return format_conversations(to_json_records(turns, "conv_id", "turn"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and its outcome for the two base rules and for all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(
        read_table(spark, folder, "documents"), report=metric_names
    )
    metrics = {name: F.col(name) for name in metric_names}
    base_failed = TOO_FEW_WORDS.rejects(metrics) | REPEATED_PHRASES.rejects(metrics)
    return results.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's credential spans, with counts and a digest of the strong matches.

    A strong span covers the full regex match, so an assignment's span starts at its keyword.
    """
    strong_kinds = [detector.kind for detector in DETECTORS if detector.is_strong]

    def to_output_span(span: Column) -> Column:
        kind = span["kind"]
        start = F.when(kind.isin(*strong_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        rank = F.array_position(F.lit([detector.kind for detector in DETECTORS]), kind)
        return F.struct(
            *alias_columns(start=start, rank=rank, end=span["end"], kind=kind)
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    detections = find_credentials(read_table(spark, folder, "documents"))
    return detections.withColumn(
        "spans", F.sort_array(F.transform("spans", to_output_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        *alias_columns(
            base_sha256=F.sha2(serialize_spans(filter_spans(*strong_kinds)), 256),
            spans=serialize_spans(F.col("spans")),
        ),
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, and hash the remaining words."""
    docs = read_table(spark, folder, "documents")
    remaining_text = F.array_join(split_on_whitespace(F.col("text")), " ")
    return remove_repeated_passages(docs, window=13, period=7).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def toxicity_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate every document's toxicity severity with a model trained on the labelled documents."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return train_toxicity(docs, labels).rate(docs)


def piece_ids(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model and check that it round-trips."""
    return encode_pieces(
        read_table(spark, folder, "documents"), load_vocabulary(model_path)
    )


def token_alignments(
    spark: SparkSession,
    folder: str,
    byte_path: str | None = None,
    piece_path: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score links with corpus statistics."""
    docs = read_table(spark, folder, "documents")
    tokenizers = load_tokenizers(byte_path, piece_path)
    aligned = align_tokens(
        docs, tokenizers, outputs=("groups_text", "pairs", "pair_links")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups_text", 256)).otherwise("")
    scored = rate_links(aligned.withColumn("groups_sha256", digest).drop("groups_text"))
    return scored.selectExpr("* EXCEPT (groups_sha256)", "groups_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources to 150% of the word count, cycling weights 5, 2, 1, with at most two epochs."""
    docs = read_table(spark, folder, "documents")
    budget_ratio = 1.5
    return plan_mix(
        docs, weights=(5, 2, 1), shares=[budget_ratio], max_repeats=2
    ).allotment(budget_ratio)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count removals per language at each step of every permutation of the five filters."""
    return audit_filters(
        *(read_table(spark, folder, name) for name in ("documents", "labels"))
    )
