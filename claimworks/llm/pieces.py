"""SentencePiece encoding and decoding using streaming Viterbi.

The lattice is traversed one character at a time. Lookback is bounded by the longest piece, so only
paths through that window survive. Once their backpointers converge on one boundary, the
segmentation before it is final and its token ids are emitted.

Unigram models score each piece. In BPE models the scores are merge ranks, and summing them would
produce different ids from those the model was trained on. Instead, a BPE transition scores 0 if
applying the merges leaves its piece and the previous piece unchanged, and -inf otherwise. Exactly
one path has only valid transitions: the BPE segmentation (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
import os
import re
import string
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks.llm.chunks import list_column, map_chunks, sizes_to_offsets
from claimworks.llm.text import select_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"

_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 40


@dataclass(frozen=True)
class Vocabulary:
    """Piece ids and scores, the token id of byte 0, and the vocabulary size.

    Pieces store literal spaces. A space marker (U+2581) in the input is therefore encoded as bytes
    and survives a round trip, whereas the SentencePiece library treats it as a space.
    """

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    first_byte_id: int
    size: int
    is_bpe: bool

    def surfaces(self) -> pa.Array:
        """Return the decoded bytes for each token id. Control ids map to empty bytes."""
        bytes_by_id = {token_id: piece.encode() for piece, token_id in self.ids.items()}
        bytes_by_id |= {self.first_byte_id + byte: bytes([byte]) for byte in range(256)}
        return pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(self.size)],
            pa.binary(),
        )


def tokenizer_path(name: str) -> str:
    """Resolve a model file name against the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"give the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the vocabulary from a model file, defaulting to `DEFAULT_MODEL` in `TOKENIZER_DIR`.

    Executors do not need access to the file. The model must be lossless: it must use byte fallback
    and apply no normalization other than prepending a space.
    """
    path = path or tokenizer_path(DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = {
        model.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
        for token_id in range(len(model))
        if not any(is_reserved(token_id) for is_reserved in reserved_checks)
    }
    first_byte_id = model.piece_to_id("<0x00>")
    probe = " A\tﬁ  x"
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
    if not (preserves_text and model.is_byte(first_byte_id)):
        raise ValueError(f"{path} is not a lossless model with byte fallback")
    if any(" " in piece.lstrip(" ") for piece in ids):
        raise ValueError(f"{path} has pieces that span several words")
    scores = {piece: model.get_score(token_id) for piece, token_id in ids.items()}
    scores_are_ranks = all(score.is_integer() for score in scores.values())
    return Vocabulary(ids, scores, first_byte_id, len(model), is_bpe=scores_are_ranks)


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into `(doc_id, n_tokens, token_ids, round_trip)` in one pass, with no shuffle.

    `round_trip` is true if decoding the ids reproduces the text. Strings such as `</s>` are treated
    as plain text. Rows are encoded independently, even if their id is null or duplicated. Empty or
    null texts produce no tokens, and empty input returns no rows. Ties between unigram paths are
    broken by choosing the longer last piece.
    """
    new_encoder = Encoder(vocabulary)
    token_bytes = vocabulary.surfaces()
    # Worker processes retain broadcast values, so the encoder's cache is reused across tasks.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        encoder = worker_cache.value.setdefault("encoder", new_encoder)
        encoded = [encoder.encode(text) for text in chunk["text"].to_pylist()]
        lengths = [len(ids) for ids in encoded]
        token_ids = list_column(np.concatenate(encoded), sizes_to_offsets(lengths))
        return {
            "doc_id": chunk["doc_id"],
            "n_tokens": lengths,
            "token_ids": token_ids,
            "round_trip": pc.equal(
                _decode_token_ids(token_ids, token_bytes),
                chunk["text"].cast(pa.binary()),
            ),
        }

    schema = "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean"
    return map_chunks(select_texts(docs), encode_chunk, schema)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each `(doc_id, token_ids)` row into `(doc_id, text)`.

    Control, null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    Invalid UTF-8 bytes become replacement characters.
    """
    token_bytes = vocabulary.surfaces()

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return _decode_token_ids(token_ids, token_bytes)

    valid_ids = F.filter(
        "token_ids", lambda token_id: token_id.between(0, vocabulary.size - 1)
    )
    decoded = F.arrow_udf(decode_batch, "binary")(F.coalesce(valid_ids, F.array()))
    return encoded.select(
        "doc_id", F.make_valid_utf8(decoded.cast("string")).alias("text")
    )


def _decode_token_ids(token_ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    offsets = sizes_to_offsets(pc.list_value_length(token_ids).to_numpy())
    joined = pc.binary_join(
        list_column(token_bytes.take(token_ids.flatten()), offsets), b""
    )
    without_first_byte = pc.binary_replace_slice(joined, 0, 1, "")
    return pc.if_else(pc.starts_with(joined, " "), without_first_byte, joined)


class Encoder(dict):
    """Executor-side tokenizer. Subclasses dict to cache the packed token ids of each word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._longest = max(map(len, vocabulary.ids))
        self._segment = _segment_pattern(vocabulary)
        self._remembered_steps = 0

    def encode(self, text: str) -> np.ndarray:
        segments = self._segment.findall(f" {text}") if text else ()
        return np.frombuffer(b"".join(map(self.__getitem__, segments)), np.intc)

    def __missing__(self, segment: str) -> bytes:
        ids, piece_to_id = array("i"), self.vocabulary.ids
        for piece in self.best_path(segment):
            if piece in piece_to_id:
                ids.append(piece_to_id[piece])
            else:
                ids.extend(
                    self.vocabulary.first_byte_id + byte for byte in piece.encode()
                )
        packed = ids.tobytes()
        if len(self) >= _MAX_CACHE_SIZE:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(_MAX_CACHE_SIZE // 4):
                self.popitem()
        if len(segment) <= _MAX_CACHED_WORD_LENGTH:
            self[segment] = packed
        return packed

    def best_path(self, characters: Iterator[str] | str) -> Iterator[str]:
        """Yield the pieces of the Viterbi path as they become final.

        For each boundary since the last emitted piece, `scores` holds the best path's score,
        `backpointers` its last piece, and `path_masks` a bitmask of the boundaries it passes
        through. `window` is the longest suffix of the text read so far that is a prefix of a piece.
        Paths are pruned only when the window's start advances, so that is when the surviving paths
        are checked for a common boundary.
        """
        transitions, neg_inf = self._endings, -math.inf
        scores, backpointers, path_masks, window = [0.0], [""], [1], ""
        for character in characters:
            window += character
            window_advances = window not in transitions
            while window not in transitions:
                window = window[1:]
            best_score, best_piece = neg_inf, character
            for piece, offset, score_cache in transitions[window]:
                step_score = score_cache.get(backpointers[offset])
                if step_score is None:
                    step_score = score_cache[backpointers[offset]] = self._step_score(
                        backpointers[offset], piece
                    )
                if scores[offset] + step_score > best_score:
                    best_score = scores[offset] + step_score
                    best_piece = piece
                    if best_score == 0:
                        break
            if not window:
                best_score = scores[-1]
            scores.append(best_score)
            path_masks.append(path_masks[-len(best_piece)] | 1 << len(backpointers))
            backpointers.append(best_piece)
            if window_advances and (
                boundary := _find_convergence_point(path_masks, len(window))
            ):
                yield from _trace_back(backpointers, boundary)
                del scores[:boundary], backpointers[:boundary]
                path_masks = [mask >> boundary for mask in path_masks[boundary:]]
        yield from _trace_back(backpointers, len(backpointers) - 1)

    @cached_property
    def _steps(self) -> dict[str, tuple[str, int, dict[str, float]]]:
        """Map each piece and character to `(piece, lookback offset, transition score cache)`."""
        pieces = {*self.vocabulary.ids, *"".join(self.vocabulary.ids)}
        return {piece: (piece, -len(piece), {}) for piece in pieces}

    @cached_property
    def _endings(self) -> dict[str, list[tuple]]:
        """Map each piece prefix to the `_steps` entries for its suffixes, longest first."""
        steps = self._steps
        prefixes = {piece[:stop] for piece in steps for stop in range(len(piece) + 1)}
        return {
            prefix: [
                steps[prefix[start:]]
                for start in range(len(prefix))
                if prefix[start:] in steps
            ]
            for prefix in prefixes
        }

    def _step_score(self, previous: str, piece: str) -> float:
        """Return the log probability (at most 0) of the transition from `previous` to `piece`."""
        self._remembered_steps += 1
        if self._remembered_steps % _MAX_CACHE_SIZE == 0:
            for _, _, score_cache in self._steps.values():
                score_cache.clear()
        scores = self.vocabulary.scores
        if self.vocabulary.is_bpe:
            return (
                0.0
                if _apply_bpe_merges(previous + piece, scores)[-1] == piece
                else -math.inf
            )
        return (
            scores[piece]
            if piece in scores
            else min(scores.values()) - _UNKNOWN_PENALTY
        )


def _segment_pattern(vocabulary: Vocabulary) -> re.Pattern:
    """Build a pre-tokenization regex that splits at boundaries no piece can span.

    All paths converge at these boundaries: before each run of spaces, and between letters
    (including any characters that share pieces with them) and all other characters.
    """
    charsets, letters = [set(piece) - {" "} for piece in vocabulary.ids], set(
        string.ascii_letters
    )
    while (
        new_chars := set().union(
            *(charset for charset in charsets if charset & letters)
        )
        - letters
    ):
        letters |= new_chars
    char_class = re.escape("".join(sorted(letters)))
    return re.compile(f" *+(?:[{char_class}]+|[^ {char_class}]+)| +")


def _apply_bpe_merges(text: str, scores: Mapping[str, float]) -> list[str]:
    """Apply BPE merges to two concatenated pieces, highest score first and leftmost on ties."""
    symbols = list(text)
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(merge_scores)
        if best_score == -math.inf:
            break
        merge_index = merge_scores.index(best_score)
        symbols[merge_index] += symbols.pop(merge_index + 1)
    return symbols


def _find_convergence_point(path_masks: list[int], window_length: int) -> int:
    """Return the latest boundary shared by all paths that can still be extended."""
    return reduce(and_, path_masks[-1 - window_length :]).bit_length() - 1


def _trace_back(backpointers: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(backpointers[boundary])
        boundary -= len(path[-1])
    return path[::-1]
