"""Clean and tokenize raw documents: `spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER`.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus folder with `documents`,
`labels` and `benchmark`. All stages but the last preserve their input columns. Empty or null text
passes through every stage and produces no token ids. Rows without an id are never treated as near
duplicates, and rows with the same id and text are deduplicated. Different texts that share an id
are separate documents. Every stage returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimworks.llm.credentials import redact_credentials
from claimworks.llm.decontamination import drop_contaminated
from claimworks.llm.near_duplicates import drop_near_duplicates
from claimworks.llm.pieces import encode_pieces, load_vocabulary
from claimworks.llm.tables import read_table
from claimworks.llm.toxicity import train_toxicity
from claimworks.session import build_session
from claimworks.sources.storage import scratch_folder, store, temporary_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity(corpus, labels).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, and recompute `n_chars` if present."""
    redacted = redact_credentials(docs)
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", F.coalesce(length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, and verify that they decode to the original text."""
    return encode_pieces(docs, load_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, storing each result under `spark.checkpoint.dir`.

    Only the last result is kept. A missing tokenizer fails the run before any stage has started.
    """
    load_vocabulary()
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_folder(spark, "corpus-stages") as scratch_dir:
        for name, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir), scratch_dir, name)
        return store(
            last_stage(spark, docs, sf_dir), scratch_folder(spark, "corpus"), last_name
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder to read")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
