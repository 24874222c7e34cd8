"""Grade toxicity severity with cumulative-link ordinal regression (McCullagh, 1980).

Each text is scored with one weight per term, and ordered thresholds map the score to a grade:
P(grade > g) = sigmoid(score - threshold[g]). The model is fitted on a bounded sample. Scoring a
corpus takes a single pass with no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import ColumnOrName
from claimworks.llm.chunks import (
    chunk_slices,
    hash_strings,
    offsets_to_row_indices,
    split_words,
)
from claimworks.llm.learning import sample_labelled_texts, minimize, sigmoid
from claimworks.llm.text import sanitize_text

# Terms are hashes of words and of their prefixes, which approximate stems.
_STEM_LENGTHS = (5, 7)

# A term is selected if its lift in toxic texts exceeds this and it passes a G-test at p = 0.0001.
_MIN_LIFT = 8
_MIN_G_STATISTIC = 15.0
_L2_PENALTY = 0.1

_RATING_SCHEMA = (
    "expected_severity double, grade int, toxic_probability double, toxic boolean"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with sorted terms, their weights plus a length weight, and sorted thresholds."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def rate(self, docs: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Return `(doc_id, expected_severity, grade, toxic_probability, toxic)` for each row.

        `grade` is the median grade. A text is toxic if P(grade > 0) is at least `cutoff`. Rows are
        scored independently, even if their ids are null or duplicated. Null texts and texts with
        no words have severity 0.
        """
        rated = docs.select("doc_id", self.rating("text", cutoff).alias("rating"))
        return rated.select("doc_id", "rating.*")

    def drop_toxic(self, docs: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Filter out the rows that `rate` classifies as toxic, preserving all columns."""
        return docs.filter(~self.rating("text", cutoff)["toxic"])

    def rating(self, text: ColumnOrName, cutoff: float = 0.5) -> Column:
        """Return a struct column with the rating fields described in `rate`."""

        def rate_batch(texts: pa.Array) -> pa.Array:
            exceedance_probs = np.vstack(
                [self.chances_above(texts[chunk]) for chunk in chunk_slices(texts)]
            )
            toxic_probs = exceedance_probs.max(axis=1, initial=0)
            return pa.record_batch(
                {
                    "expected_severity": exceedance_probs.sum(axis=1),
                    "grade": (exceedance_probs >= 0.5).sum(axis=1, dtype=np.int32),
                    "toxic_probability": toxic_probs,
                    "toxic": toxic_probs >= cutoff,
                }
            ).to_struct_array()

        return F.arrow_udf(rate_batch, _RATING_SCHEMA)(sanitize_text(text))

    def chances_above(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > g), with one row per text and one column per threshold."""
        features = _Features.of(texts, self.terms)
        exceedance_probs = sigmoid(
            features.times(self.weights)[:, None] - self.thresholds
        )
        return exceedance_probs * (features.lengths > 0)[:, None]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    num_toxic_grades: int = 3,
    max_documents: int = 20_000,
    max_bytes: int = 48 << 20,
) -> ToxicityModel:
    """Train a model on the grades 0 (non-toxic), 1, 2, ... in the `label_col` column of `labels`.

    Binary labels carry no severity information. In that case, positive texts are ranked by their
    use of the selected toxic terms and binned into `num_toxic_grades` grades of equal size.

    Training uses at most `max_documents` labelled texts and `max_bytes` in total; see
    `sample_labelled_texts`. With no toxic examples, the model classifies nothing as toxic.
    """
    texts, grades = sample_labelled_texts(
        docs, labels, label_col, max_documents, max_bytes
    )
    if not grades.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(1), np.zeros(0))
    terms = _select_toxic_terms(texts, grades > 0)
    features = _Features.of(texts, terms)
    if grades.max() == 1:
        term_usage = features.times(np.append(np.ones(len(terms)), 0))
        bin_edges = np.quantile(
            term_usage[grades > 0], np.arange(1, num_toxic_grades) / num_toxic_grades
        )
        grades = grades * (1 + np.searchsorted(np.unique(bin_edges), term_usage))
    return ToxicityModel(terms, *_fit(features, grades, len(terms)))


def _term_forms(words: pa.Array) -> list[np.ndarray]:
    """Return the hashes of the normalized words, followed by one hash array per stem length."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), string.punctuation)
    forms = [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, length) for length in _STEM_LENGTHS),
    ]
    return [hash_strings(form, seed) for seed, form in enumerate(forms)]


def _count_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sparse (text index, term index, count) arrays and each text's word count."""
    words = split_words(texts)
    forms = _term_forms(words.distinct)
    term_indices = pc.index_in(np.concatenate(forms), pa.array(terms)).fill_null(-1)
    columns = term_indices.to_numpy().reshape(len(forms), -1)[:, words.codes]
    flat_indices = (offsets_to_row_indices(words.offsets) * len(terms) + columns)[
        columns >= 0
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return *np.divmod(flat_indices, len(terms)), counts, np.diff(words.offsets)


def _length_scale(lengths: np.ndarray) -> np.ndarray:
    """Return length normalization factors, typically near 1 and damped for very short texts."""
    return np.sqrt(300 / (lengths + 20))


@dataclass(frozen=True)
class _Features:
    """Sparse feature matrix of term counts normalized by sqrt(length), plus a log-length column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, terms: np.ndarray) -> _Features:
        parts = []
        for chunk in chunk_slices(texts):
            rows, columns, counts, lengths = _count_terms(texts[chunk], terms)
            values = counts * _length_scale(lengths[rows])
            parts.append((rows + chunk.start, columns, values, np.log1p(lengths) / 5))
        return cls(*map(np.concatenate, zip(*parts)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        term_scores = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.lengths)
        )
        return term_scores + self.lengths * weights[-1]

    def transposed_times(self, vector: np.ndarray, term_count: int) -> np.ndarray:
        term_sums = np.bincount(
            self.columns, self.values * vector[self.rows], term_count
        )
        return np.append(term_sums, self.lengths @ vector)


def _select_toxic_terms(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Select the terms associated with toxic texts, excluding the rest to avoid overfitting.

    A term qualifies by document frequency or by term frequency. The latter needs fewer labels,
    since toxic texts tend to repeat their terms. A term must occur in at least two toxic texts.
    """
    toxic = texts.filter(is_toxic)
    non_toxic = texts.filter(~is_toxic)
    terms = np.zeros(0, np.uint64)
    for chunk in chunk_slices(toxic):
        terms = np.union1d(terms, _term_forms(split_words(toxic[chunk]).distinct))
    doc_table, word_table = map(
        np.array,
        zip(_count_term_usage(toxic, terms), _count_term_usage(non_toxic, terms)),
    )
    return terms[
        (_is_significant(doc_table) | _is_significant(word_table))
        & (doc_table[0, 0] > 1)
    ]


def _count_term_usage(
    texts: pa.Array, terms: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return each term's [matching, non-matching] counts, first of texts and then of words.

    Words in long texts are down-weighted, so a text's influence grows with sqrt(length).
    """
    doc_freq = np.zeros(len(terms))
    term_freq = np.zeros(len(terms))
    total_words = 0.0
    for chunk in chunk_slices(texts):
        rows, columns, counts, lengths = _count_terms(texts[chunk], terms)
        doc_weights = np.minimum(_length_scale(lengths), 1)
        doc_freq += np.bincount(columns, minlength=len(terms))
        term_freq += np.bincount(columns, counts * doc_weights[rows], len(terms))
        total_words += lengths @ doc_weights
    return [doc_freq, len(texts) - doc_freq], [
        term_freq,
        np.maximum(total_words - term_freq, 0),
    ]


def _is_significant(table: np.ndarray) -> np.ndarray:
    """Apply a G-test and lift check to each term's `table[toxic or non-toxic, with or without]`."""
    class_totals = table.sum(axis=1, keepdims=True)
    expected = (
        table.sum(axis=0, keepdims=True)
        * class_totals
        / np.maximum(class_totals.sum(axis=0), 1)
    )
    ratio = np.divide(table, expected, out=np.ones_like(table), where=table > 0)
    g_statistic = 2 * (table * np.log(ratio)).sum(axis=(0, 1))
    has_high_lift = (
        table[0, 0] * class_totals[1, 0] > _MIN_LIFT * table[1, 0] * class_totals[0, 0]
    )
    return has_high_lift & (g_statistic >= _MIN_G_STATISTIC)


def _fit(
    features: _Features, grades: np.ndarray, term_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by maximum likelihood, with an L2 penalty on the weights.

    Thresholds are parameterized as the first threshold and the log gaps, which keeps them ordered.
    """
    max_grade = grades.max()

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            params, [term_count + 1, term_count + 2]
        )
        return weights, np.cumsum(
            np.append(first_threshold, np.exp(log_gaps.clip(-20, 5)))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = features.times(weights)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low, high = bounds[grades], bounds[grades + 1]
        # P(grade) = sigmoid(score - low) * sigmoid(high - score) * (1 - exp(low - high))
        width_factor = -np.expm1(low - high)
        loss = (
            np.logaddexp(0, low - scores)
            + np.logaddexp(0, scores - high)
            - np.log(width_factor)
        )
        low_grad = sigmoid(low - scores)
        high_grad = sigmoid(scores - high)
        width_grad = 1 / width_factor - 1
        threshold_grad = (
            np.bincount(grades, low_grad + width_grad)[1:]
            - np.bincount(grades, high_grad + width_grad)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        weight_grad = (
            features.transposed_times(high_grad - low_grad, term_count)
            + _L2_PENALTY * weights
        )
        return loss.sum() + _L2_PENALTY * weights @ weights / 2, np.append(
            weight_grad, gap_grad
        )

    return unpack(
        minimize(objective, np.zeros(term_count + 1 + max_grade), iterations=200)
    )
