"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

The CRF (Lafferty, McCallum and Pereira, 2001) labels each line bad (0) or good (1) from its own
features and those of the previous and next lines. A document's score is the length-weighted mean of
its lines' probabilities of being good. The model is trained on a bounded sample. Scoring a corpus
takes a single pass with no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimworks.llm.chunks import (
    chunk_slices,
    count_per_row,
    list_column,
    map_chunks,
    sizes_to_offsets,
    offsets_to_row_indices,
    split_words,
)
from claimworks.llm.learning import sample_labelled_texts, minimize
from claimworks.llm.text import select_texts

# Byte classes. The fraction of a line's bytes in each class is used as a feature.
_BYTE_KINDS = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_LINE_FEATURES = len(_BYTE_KINDS) + 6

_DOCUMENTS_PER_CHAIN = 4
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class LineQualityModel:
    """CRF with emission weights for the previous, current and next line, and transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, score, line_scores)` per row, with all scores between 0 and 1.

        Rows are scored independently, even with null or duplicate ids. Empty or null text is
        treated as one empty line. A line's weight is its character count plus one for the newline.
        """

        def score_chunk(chunk: pa.RecordBatch) -> dict:
            features, lengths, line_counts = _extract_line_features(chunk["text"])
            offsets = sizes_to_offsets(line_counts)
            line_scores = (
                self.marginals(features, offsets)[0][:, 1].sum(axis=0).clip(0, 1)
            )
            row_indices = offsets_to_row_indices(offsets)
            return {
                "doc_id": chunk["doc_id"],
                "score": np.bincount(row_indices, line_scores * lengths)
                / np.bincount(row_indices, lengths),
                "line_scores": list_column(line_scores, offsets),
            }

        schema = "doc_id long, score double, line_scores array<double>"
        return map_chunks(select_texts(docs), score_chunk, schema)

    def marginals(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return P(previous label, current label) with shape `[2, 2, lines]`, and the sum of log Z.

        `offsets` splits the lines into chains, which are all processed in one batch.
        """
        starts = offsets[:-1]
        potentials = np.repeat(
            np.exp(self.transitions)[:, :, None], len(features), axis=2
        )
        potentials[:, :, starts] = 1
        potentials[:, 1] *= np.exp(self.evidence(features, offsets))
        max_chain_length = np.diff(offsets).max()
        forward = np.roll(
            _compute_forward_messages(potentials, max_chain_length), 1, axis=1
        )
        backward = _compute_forward_messages(
            potentials.transpose(1, 0, 2)[:, :, ::-1], max_chain_length
        )[:, ::-1]
        forward_scores = forward[:, None] * potentials
        pair_scores = forward_scores * np.roll(backward, -1, axis=1)
        return (
            pair_scores / pair_scores.sum(axis=(0, 1)),
            np.log(forward_scores.sum(axis=(0, 1))).sum(),
        )

    def evidence(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each line's emission score for the good label, using it and its two neighbours."""
        prev_scores, current_scores, next_scores = self.weights @ features.T
        total = (
            _lag(prev_scores, offsets) + current_scores + _lead(next_scores, offsets)
        )
        return total.clip(-100, 100)


def train_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 4_000,
    max_bytes: int = 16 << 20,
) -> LineQualityModel:
    """Train the CRF on document-level labels of 0 (bad) or 1 (good).

    Lines inherit their document's label. Several documents are concatenated into each chain, so the
    model sees label transitions and can detect a low-quality section inside a good document.

    Training uses up to `max_documents` labelled texts totalling at most `max_bytes`; see
    `sample_labelled_texts`. If the sample is empty, every score is 0.5.
    """

    def build_model(params: np.ndarray) -> LineQualityModel:
        return LineQualityModel(
            params[4:].reshape(3, -1), params[:4].reshape(2, 2).clip(-30, 30)
        )

    initial_params = np.zeros(4 + 3 * _LINE_FEATURES)
    texts, doc_labels = sample_labelled_texts(
        docs, labels, label_col, max_documents, max_bytes
    )
    if not len(texts):
        return build_model(initial_params)
    chunk_features = (
        _extract_line_features(texts[chunk]) for chunk in chunk_slices(texts)
    )
    features, _, line_counts = map(np.concatenate, zip(*chunk_features))
    line_labels = np.repeat(doc_labels > 0, line_counts).astype(int)
    chain_offsets = np.union1d(
        sizes_to_offsets(line_counts)[::_DOCUMENTS_PER_CHAIN], [len(line_labels)]
    )
    has_previous = _lag(np.ones(len(line_labels)), chain_offsets)
    transition_counts = np.bincount(
        2 * np.roll(line_labels, 1) + line_labels, has_previous, 4
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        pair_marginals, log_partition = model.marginals(features, chain_offsets)
        gold_score = (
            model.evidence(features, chain_offsets) @ line_labels
            + model.transitions.ravel() @ transition_counts
        )
        error = pair_marginals[:, 1].sum(axis=0) - line_labels
        context_errors = np.array(
            [_lead(error, chain_offsets), error, _lag(error, chain_offsets)]
        )
        gradient = np.append(
            (pair_marginals @ has_previous).ravel() - transition_counts,
            context_errors @ features,
        )
        return (
            log_partition - gold_score + _L2_PENALTY * params @ params / 2,
            gradient + _L2_PENALTY * params,
        )

    return build_model(minimize(objective, initial_params))


def _lag(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = 0
    return shifted


def _lead(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, -1)
    shifted[offsets[1:] - 1] = 0
    return shifted


def _compute_forward_messages(
    potentials: np.ndarray, max_chain_length: int
) -> np.ndarray:
    """Compute normalised forward messages from 2-by-2 `potentials`.

    The prefix scan doubles its span on each pass, so the number of passes is logarithmic. The
    potential at a chain boundary has rank one, so no information propagates between chains.
    """
    products = potentials / potentials.sum(axis=(0, 1))
    span = 1
    while span < max_chain_length:
        combined = np.einsum(
            "ijn,jkn->ikn", products[:, :, :-span], products[:, :, span:]
        )
        products[:, :, span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products.sum(axis=0)


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and weight of each line, and the line count of each text."""
    lines_by_doc = pc.split_pattern(texts.cast(pa.string()), "\n")
    lines = lines_by_doc.values
    line_offsets = lines_by_doc.offsets.to_numpy()
    byte_lengths = pc.binary_length(lines).to_numpy()
    byte_offsets = sizes_to_offsets(byte_lengths)
    kind_lookup = np.zeros(256, np.uint8)
    for kind, byte_values in enumerate(_BYTE_KINDS, start=1):
        kind_lookup[list(byte_values)] = kind
    byte_kinds = kind_lookup[
        np.frombuffer(lines.buffers()[2], np.uint8, byte_offsets[-1])
    ]

    words = split_words(lines)
    line_word_keys = (
        offsets_to_row_indices(words.offsets) * len(words.distinct) + words.codes
    )
    line_codes = lines.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(
        offsets_to_row_indices(line_offsets) * len(lines) + line_codes,
        return_index=True,
    )

    def compute_ratio(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return count_per_row(flags, offsets) / (np.diff(offsets) + 1)

    features = [
        *(
            np.sqrt(compute_ratio(byte_kinds == kind + 1, byte_offsets))
            for kind in range(len(_BYTE_KINDS))
        ),
        np.ones(len(lines)),
        np.log1p(byte_lengths) / 5,
        pc.ends_with(pc.utf8_rtrim_whitespace(lines), ".").to_numpy(
            zero_copy_only=False
        ),
        # First occurrence of the line in its text, then consecutive and overall word repeat ratios.
        np.bincount(first_indices, minlength=len(lines)),
        compute_ratio(np.diff(line_word_keys, prepend=-1) == 0, words.offsets),
        compute_ratio(np.diff(np.sort(line_word_keys), prepend=-1) == 0, words.offsets),
    ]
    return (
        np.column_stack(features),
        pc.utf8_length(lines).to_numpy() + 1,
        np.diff(line_offsets),
    )
