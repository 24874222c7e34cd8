"""Perplexity scoring with a class-based bigram model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Text is tokenized into
ASCII-lowercased words followed by an end-of-text token. Emissions use add-0.5 smoothing over the
vocabulary plus one unknown word in the rare class. Transitions are smoothed towards the class
unigram distribution.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.llm.chunks import (
    count_per_row,
    list_column,
    map_chunks,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from claimworks.llm.text import deduplicate_texts_by_id
from claimworks.llm.word_classes import (
    RARE_CLASS,
    ClusteringConfig,
    cluster_words,
    get_most_frequent_words,
    split_tokens,
    sum_cells,
)
from claimworks.llm.workspace import Materializer, workspace
from claimworks.operators.skew import skew_join
from claimworks.sources.storage import checkpoint

# Number of most frequent words to broadcast for map-side lookup. The remaining words are resolved
# with a join, so this setting does not affect the results.
BROADCAST_WORDS = 400_000

_COUNT_SMOOTHING = 0.5
_TRANSITION_SMOOTHING = 100.0


@dataclass(frozen=True)
class ClassModel:
    """The full `(word, count, word_class)` lexicon, class bigram counts and words per class."""

    lexicon: DataFrame
    pairs: np.ndarray
    class_words: np.ndarray

    @property
    def token_count(self) -> int:
        return int(self.pairs.sum())

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return `(doc_id, n_tokens, n_known, unigram_score, score, perplexity)` per document.

        `score` is the log10 probability of the text. `unigram_score` is the same metric under a
        smoothed unigram baseline. Empty or null text has only the end-of-text token. Rows with a
        null ID are dropped, and duplicate IDs keep the lexicographically greatest text.
        """
        with workspace(docs_df.sparkSession, "class-scores") as keep:
            return self._score(
                _look_up_tokens(deduplicate_texts_by_id(docs_df), self.lexicon, keep)
            )

    def _score(self, encoded_df: DataFrame) -> DataFrame:
        transition_scores = self._step_scores()
        unigram_mass = self.token_count + _COUNT_SMOOTHING * (
            self.class_words.sum() + 1
        )

        def score_chunk(chunk: pa.RecordBatch) -> dict:
            classes, offsets = _token_classes(chunk)
            lengths = np.diff(offsets)
            log_counts = chunk["log_counts"].to_numpy()
            bigram_scores = transition_scores[np.roll(classes, 1), classes]
            score = log_counts + np.bincount(
                offsets_to_row_indices(offsets), bigram_scores
            )
            return {
                "doc_id": chunk["doc_id"],
                "n_tokens": lengths,
                "n_known": lengths - chunk["n_unknown"].to_numpy(),
                "unigram_score": log_counts - lengths * np.log10(unigram_mass),
                "score": score,
                "perplexity": 10 ** (-score / lengths),
            }

        ddl = """doc_id long, n_tokens long, n_known long,
            unigram_score double, score double, perplexity double"""
        return checkpoint(map_chunks(encoded_df, score_chunk, ddl, "classes"))

    def _step_scores(self) -> np.ndarray:
        """Return the matrix of log10(P(class | previous class) / smoothed class token count)."""
        mass = self.pairs.sum(axis=0) + _COUNT_SMOOTHING * self.class_words
        mass[RARE_CLASS] += _COUNT_SMOOTHING
        smoothed = self.pairs + _TRANSITION_SMOOTHING * mass / mass.sum()
        transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
        return np.log10(
            np.divide(transitions, mass, out=np.ones_like(smoothed), where=mass > 0)
        )


def train_class_model(
    docs_df: DataFrame, clustering: ClusteringConfig = ClusteringConfig()
) -> ClassModel:
    """Train a model by clustering the words in `docs_df` and counting tokens and class bigrams.

    Null and duplicate IDs are handled as in `ClassModel.score`. With no training rows, the unknown
    word has probability 1, so every text scores 0.
    """
    with workspace(docs_df.sparkSession, "class-model") as keep:
        docs_df = deduplicate_texts_by_id(docs_df)
        lexicon = keep(cluster_words(docs_df, clustering, keep))
        model = _count_classes(
            lexicon, _look_up_tokens(docs_df, lexicon, keep), clustering.classes
        )
        return replace(model, lexicon=checkpoint(lexicon))


def train_and_score(
    docs_df: DataFrame,
    is_training: Column,
    clustering: ClusteringConfig = ClusteringConfig(),
) -> DataFrame:
    """Train on the rows matching `is_training`, a predicate on `doc_id`, and score all documents.

    Returns the `ClassModel.score` columns plus the `train_tokens` count. Training and scoring
    share one token lookup, which saves a pass over the corpus and a join.
    """
    with workspace(docs_df.sparkSession, "class-model") as keep:
        docs_df = deduplicate_texts_by_id(docs_df)
        lexicon = keep(cluster_words(docs_df.filter(is_training), clustering, keep))
        encoded_df = keep(_look_up_tokens(docs_df, lexicon, keep))
        model = _count_classes(
            lexicon, encoded_df.filter(is_training), clustering.classes
        )
        scores_df = model._score(encoded_df)
    return scores_df.withColumn("train_tokens", F.lit(model.token_count).cast("long"))


def _count_classes(lexicon: DataFrame, encoded_df: DataFrame, size: int) -> ClassModel:
    def count_bigrams(chunk: pa.RecordBatch) -> dict:
        classes, _ = _token_classes(chunk)
        counts = np.bincount(np.roll(classes, 1) * size + classes)
        return {"cell": np.arange(len(counts)), "count": counts}

    bigram_counts = sum_cells(
        map_chunks(encoded_df, count_bigrams, "cell long, count long", "classes"), size
    )
    words_per_class = np.zeros(size)
    for word_class, word_count in lexicon.groupBy("word_class").count().collect():
        words_per_class[word_class] = word_count
    return ClassModel(lexicon, bigram_counts, words_per_class)


def _look_up_tokens(
    docs_df: DataFrame, lexicon: DataFrame, keep: Materializer
) -> DataFrame:
    """Encode each document as one class byte per token, and sum its log10 smoothed token counts.

    Classes of tokens missing from the broadcast lookup are resolved with a join and returned
    separately in `joined`. `_token_classes` merges them back in.
    """
    broadcast_words = docs_df.sparkSession.sparkContext.broadcast(
        get_most_frequent_words(lexicon, BROADCAST_WORDS)
    )

    def look_up_frequent_words(chunk: pa.RecordBatch) -> dict:
        tokens = split_tokens(chunk["text"])
        top_words = broadcast_words.value
        indices = pc.index_in(top_words["word"], tokens.distinct)
        top_words = top_words.filter(indices.is_valid())
        codes = indices.drop_null().to_numpy()
        classes = np.full(len(tokens.distinct), -1)
        log_counts = np.zeros(len(tokens.distinct))
        classes[codes] = top_words["word_class"].to_numpy()
        log_counts[codes] = np.log10(top_words["count"].to_numpy() + _COUNT_SMOOTHING)

        classes = classes[tokens.codes]
        row_indices = offsets_to_row_indices(tokens.offsets)
        unmatched_indices = np.flatnonzero(classes < 0)
        positions = unmatched_indices - tokens.offsets[row_indices[unmatched_indices]]
        words = tokens.distinct.take(tokens.codes[unmatched_indices])
        unmatched = pa.StructArray.from_arrays([positions, words], ["place", "word"])
        classes_per_doc = np.split(classes.astype(np.uint8), tokens.offsets[1:-1])
        return {
            "doc_id": chunk["doc_id"],
            "classes": [doc_classes.tobytes() for doc_classes in classes_per_doc],
            "log_counts": np.bincount(row_indices, log_counts[tokens.codes]),
            "others": list_column(
                unmatched, sizes_to_offsets(count_per_row(classes < 0, tokens.offsets))
            ),
        }

    ddl = """doc_id long, classes binary, log_counts double,
        others array<struct<place long, word string>>"""
    encoded_df = keep(map_chunks(docs_df, look_up_frequent_words, ddl))
    word_class = F.coalesce("word_class", F.lit(RARE_CLASS)).alias("word_class")
    joined_df = (
        skew_join(
            encoded_df.select("doc_id", F.inline("others")),
            lexicon,
            "word",
            "doc_id",
            "left",
        )
        .groupBy("doc_id")
        .agg(
            *alias_columns(
                joined=F.collect_list(F.struct("place", word_class)),
                more_log_counts=F.sum(
                    F.log10(F.zeroifnull("count") + _COUNT_SMOOTHING)
                ),
                n_unknown=F.count_if(F.isnull("count")),
            )
        )
    )
    return encoded_df.join(joined_df, "doc_id", "left").select(
        "doc_id",
        "classes",
        "joined",
        (F.col("log_counts") + F.zeroifnull("more_log_counts")).alias("log_counts"),
        F.zeroifnull("n_unknown").alias("n_unknown"),
    )


def _token_classes(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token classes of a chunk and the offset of each document."""
    classes = np.frombuffer(b"".join(chunk["classes"].to_pylist()), np.uint8).astype(
        np.int32
    )
    offsets = sizes_to_offsets(pc.binary_length(chunk["classes"]).to_numpy())
    positions, joined_classes = (
        field.to_numpy() for field in chunk["joined"].flatten().flatten()
    )
    classes[offsets[pc.list_parent_indices(chunk["joined"]).to_numpy()] + positions] = (
        joined_classes
    )
    return classes, offsets
