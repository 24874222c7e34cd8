"""Align the output of two tokenizers to transfer labels or logits between models.

Tokenizer A is a byte-level BPE, and B is a SentencePiece model. A hash table maps each token's end
byte offset to its index. End offsets shared by both tokenizers split the two id sequences into
groups, and each group is expanded into links between tokens with overlapping byte ranges.

Neither tokenizer produces tokens that span a word and the following space, so texts are aligned
word by word, and each task caches the word alignments it has computed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from claimworks.llm.chunks import (
    get_binary_buffers,
    count_per_row,
    list_column,
    map_chunks,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from claimworks.llm.pieces import DEFAULT_MODEL, load_vocabulary, tokenizer_path
from claimworks.llm.text import select_texts

DEFAULT_BYTE_MODEL = "byte_bpe_50k.json"

# Optional output columns of `align_tokens` and their types. The counts are always returned.
OUTPUTS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "array<struct<a: array<int>, b: array<int>>>",
    "groups_text": "string",
    "links": "array<struct<a: int, b: int>>",
    "pairs": "array<long>",
    "pair_links": "array<int>",
}

# An id pair is packed into one integer: A's id shifted left by this many bits, plus B's id.
ID_BITS = 20

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 128

# The byte-level pre-tokenization pattern. Input length is capped because a very long run of
# whitespace would overflow tiktoken's stack.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_RANKED_LENGTH = 50_000

# A byte-level vocabulary stores visible bytes as is and maps the rest to code points from U+0100.
_CODE_POINT_TO_BYTE = dict(
    enumerate((n for n in range(256) if n == 32 or not chr(n).isprintable()), 256)
)

# The final UTF-8 byte of every whitespace character.
_WHITESPACE_END_BYTES = {
    chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()
}


@dataclass(frozen=True)
class TokenizerPair:
    """Both serialized models and their id-to-bytes tables, so executors need no file access."""

    byte_model: str
    piece_model: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array
    # Maps A's token bytes to ids, or None if the ids are not in merge order.
    a_ranks: dict[bytes, int] | None

    def encode_a(self, text: str) -> list[int]:
        """Encode with A, using tiktoken (same ids, 5x faster) when ranks and text length allow."""
        if self.a_ranks and len(text) <= _MAX_RANKED_LENGTH:
            return self._by_rank.encode_ordinary(text)
        return self._by_merges.encode(text, add_special_tokens=False).ids

    def encode_b(self, text: str) -> list[int]:
        """Encode with B, dropping the leading space because SentencePiece adds its own."""
        return self._by_pieces.encode(text[1:])

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        settings = {"pat_str": _BYTE_LEVEL_WORDS, "special_tokens": {}}
        return tiktoken.Encoding("byte-level", mergeable_ranks=self.a_ranks, **settings)

    @cached_property
    def _by_merges(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.byte_model)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)


def load_tokenizers(
    byte_path: str | None = None, piece_path: str | None = None
) -> TokenizerPair:
    """Load both models, by default from `TOKENIZER_DIR`. Their tokens must not span words."""
    byte_path = byte_path or tokenizer_path(DEFAULT_BYTE_MODEL)
    piece_path = piece_path or tokenizer_path(DEFAULT_MODEL)
    byte_model = Path(byte_path).read_text("utf-8")
    config = json.loads(byte_model)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_added_words = not all(token["special"] for token in config["added_tokens"])
    if config["normalizer"] or has_added_words or not splits_words:
        raise ValueError(
            f"{byte_path} is not a plain byte-level tokenizer that splits words"
        )

    vocab = config["model"]["vocab"]
    id_to_bytes = {
        n: token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
        for token, n in vocab.items()
    }
    merge_ids = [
        vocab["".join(pair).replace(" ", "")] for pair in config["model"]["merges"]
    ]
    byte_ids = [token_id for token_id, token in id_to_bytes.items() if len(token) == 1]
    return TokenizerPair(
        byte_model,
        Path(piece_path).read_bytes(),
        pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        ),
        load_vocabulary(piece_path).surfaces(),
        (
            {id_to_bytes[n]: n for n in byte_ids + merge_ids}
            if merge_ids == sorted(set(merge_ids))
            else None
        ),
    )


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    outputs: Sequence[str] = ("a_ids", "b_ids", "groups", "links"),
) -> DataFrame:
    """Return `(doc_id, n_a, n_b, n_groups, n_links)` and `outputs` for each row, without a shuffle.

    Each text is prefixed with one space, and special tokens in it are treated as plain text.
    `groups` holds the ids of each group, and `groups_text` formats them as `a1,a2|b1;a3|b2,b3`.
    `links` holds indices into `a_ids` and `b_ids`. `pairs` lists the distinct linked id pairs in
    ascending order, and `pair_links` holds the link count of each pair.

    A text yields no tokens if it is null, is empty, or does not round-trip byte for byte through
    both tokenizers. Rows are aligned independently, even if their ids are null or duplicated.
    Empty input returns no rows.
    """
    columns = [f"{name} long" for name in ("doc_id", *_COUNTS)]
    columns += [f"{name} {OUTPUTS[name]}" for name in outputs]
    # Worker processes retain broadcast values, so the aligner's cache is reused across tasks.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizers": vars(replace(tokenizers))}
    )

    def align_chunk(chunk: pa.RecordBatch) -> dict:
        state = worker_state.value
        if "aligner" not in state:
            state["aligner"] = Aligner(TokenizerPair(**state["tokenizers"]), outputs)
        return {"doc_id": chunk["doc_id"], **state["aligner"].align(chunk["text"])}

    return map_chunks(select_texts(docs), align_chunk, ", ".join(columns))


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's concatenated ids for a batch of texts, with each token's end byte offset."""

    ids: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, encoded: pa.Array, token_bytes: pa.Array) -> Tokens:
        ids = encoded.flatten().to_numpy()
        return cls(
            ids,
            np.cumsum(pc.binary_length(token_bytes).to_numpy()[ids], dtype=np.int32),
        )


def slice_groups(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the group offsets into A's tokens and into B's tokens."""
    b_indices = pc.index_in(a.ends, pa.array(b.ends)).fill_null(-1).to_numpy()
    common = np.flatnonzero(b_indices >= 0)
    return np.append(0, common + 1), np.append(0, b_indices[common] + 1)


def expand_links(
    a: Tokens, b: Tokens, a_offsets: np.ndarray, b_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each link's A and B token indices, and the group offsets into the links.

    Tokens share no end offsets in the interior of a group. Each link therefore advances exactly
    one side by one token, so a group of m A tokens and n B tokens has m + n - 1 links.
    """
    link_offsets = a_offsets + b_offsets - np.arange(len(a_offsets))
    link_ends = np.sort(np.append(a.ends, np.delete(b.ends, b_offsets[1:] - 1)))
    link_a = np.searchsorted(a.ends, link_ends)
    group = offsets_to_row_indices(link_offsets)
    steps = np.arange(len(group)) - link_offsets[group]
    a_steps = link_a - a_offsets[group]
    return link_a, b_offsets[group] + steps - a_steps, link_offsets


def _align_by_word(words: pa.Array, a: Tokens, b: Tokens) -> pa.RecordBatch:
    """Align the two tokenizations of `words` and return one row per word."""
    a_offsets, b_offsets = slice_groups(a, b)
    link_a, link_b, link_offsets = expand_links(a, b, a_offsets, b_offsets)
    group_starts = np.searchsorted(
        np.append(0, a.ends)[a_offsets], get_binary_buffers(words)[1]
    )
    a_starts = a_offsets[group_starts]
    b_starts = b_offsets[group_starts]
    link_starts = link_offsets[group_starts]
    counts = np.diff([a_starts, b_starts, group_starts, link_starts]).astype(np.int32)
    sides = list_column(a.ids, a_offsets), list_column(b.ids, b_offsets)
    id_strings = (
        pc.binary_join(side.cast(pa.list_(pa.string())), ",") for side in sides
    )
    group_strings = list_column(
        pc.binary_join_element_wise(*id_strings, "|"), group_starts
    )
    word_indices = offsets_to_row_indices(link_starts)
    links = np.array(
        [link_a - a_starts[word_indices], link_b - b_starts[word_indices]], np.int32
    )
    pairs = a.ids[link_a].astype(np.int64) << ID_BITS | b.ids[link_b]
    return pa.record_batch(
        {
            "word": words,
            **dict(zip(_COUNTS, counts)),
            "a_ids": list_column(a.ids, a_starts),
            "b_ids": list_column(b.ids, b_starts),
            "groups": list_column(_to_pair_struct(*sides), group_starts),
            "groups_text": pc.binary_join(group_strings, ";"),
            "links": list_column(_to_pair_struct(*links), link_starts),
            "pairs": list_column(pairs, link_starts),
        }
    )


class Aligner:
    """Aligns texts within a task, using a bounded cache of word alignments."""

    def __init__(self, tokenizers: TokenizerPair, outputs: Sequence[str]) -> None:
        self._tokenizers = tokenizers
        self._outputs = sorted(
            {"pairs" if name == "pair_links" else name for name in outputs}
        )
        self._memory = self._align_runs([])
        self._met_again = np.zeros(0, bool)

    def align(self, chunk: pa.Array) -> dict:
        """Return the counts and outputs for each text, keyed by column name."""
        words, offsets = _split_before_spaces(chunk)
        alignments = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        is_lossy = alignments["word"].is_null().to_numpy(zero_copy_only=False)
        is_valid = count_per_row(is_lossy[codes], offsets) == 0
        sizes = np.diff(offsets)
        ordered_alignments = alignments.drop_columns("word").take(
            codes[np.repeat(is_valid, sizes)]
        )
        return _concat_word_alignments(
            ordered_alignments, sizes_to_offsets(sizes * is_valid)
        )

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return one alignment row per distinct word, or a null row if it does not round-trip.

        When the cache is full, words with no cache hit since the last eviction are evicted.
        """
        if self._memory.nbytes > _REMEMBERED_BYTES:
            self._memory = self._memory.filter(self._met_again)
            self._met_again = np.zeros(len(self._memory), bool)
        indices = pc.index_in(words, self._memory["word"])
        self._met_again[indices.drop_null().to_numpy()] = True

        # Tokenize cache misses in batches, except for words that may end in whitespace.
        misses = words.filter(indices.is_null()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            *batched(
                (word for word in misses if word[-1] not in _WHITESPACE_END_BYTES),
                _WORDS_PER_CALL,
            )
        ]
        new_rows = self._align_runs(
            batches + [(word,) for word in misses if word[-1] in _WHITESPACE_END_BYTES]
        )
        indices = pc.coalesce(
            indices, pc.add(pc.index_in(words, new_rows["word"]), len(self._memory))
        )
        self._memory = pa.concat_batches([self._memory, new_rows])
        self._met_again = np.pad(self._met_again, (0, len(new_rows)))
        return self._memory.take(indices)

    def _align_runs(self, batches: list[tuple[bytes, ...]]) -> pa.RecordBatch:
        """Return one alignment row per word that round-trips through both tokenizers."""
        pair = self._tokenizers
        texts = [b"".join(batch).decode() for batch in batches]
        sides, is_lossless = [], np.ones(len(batches), bool)
        for encode, token_bytes in (
            (pair.encode_a, pair.a_bytes),
            (pair.encode_b, pair.b_bytes),
        ):
            ids = pa.array([encode(text) for text in texts], pa.list_(pa.int32()))
            decoded = pc.binary_join(
                list_column(token_bytes.take(ids.values), ids.offsets), b""
            )
            is_lossless &= np.asarray(pc.equal(decoded, pa.array(texts, pa.binary())))
            sides.append((ids, token_bytes))
        words = pa.array(batches, pa.list_(pa.binary())).filter(is_lossless).flatten()
        tokens = (
            Tokens.of(ids.filter(is_lossless), token_bytes)
            for ids, token_bytes in sides
        )
        rows = _align_by_word(words, *tokens).select(["word", *_COUNTS, *self._outputs])
        retry_batches = [
            (word,)
            for batch in compress(batches, ~is_lossless)
            if batch[1:]
            for word in batch
        ]
        return (
            pa.concat_batches([rows, self._align_runs(retry_batches)])
            if retry_batches
            else rows
        )


def _concat_word_alignments(words: pa.RecordBatch, offsets: np.ndarray) -> dict:
    """Combine per-word alignments into per-text counts and outputs."""
    prefix_sums = {name: sizes_to_offsets(words[name].to_numpy()) for name in _COUNTS}
    columns = {name: np.diff(prefix_sums[name][offsets]) for name in _COUNTS}
    column_names = words.schema.names
    link_offsets = prefix_sums["n_links"][offsets]
    for name, count_col in (("a_ids", "n_a"), ("b_ids", "n_b"), ("groups", "n_groups")):
        if name in column_names:
            columns[name] = list_column(
                words[name].flatten(), prefix_sums[count_col][offsets]
            )
    if "groups_text" in column_names:
        columns["groups_text"] = pc.binary_join(
            list_column(words["groups_text"], offsets), ";"
        )
    if "pairs" in column_names:
        pairs = words["pairs"].flatten().to_numpy()
        columns["pairs"], columns["pair_links"] = _count_pairs_per_row(
            pairs, link_offsets
        )
    if "links" in column_names:
        sides = []
        first_words = offsets[offsets_to_row_indices(offsets)]
        for count_col, local_indices in zip(
            ("n_a", "n_b"), words["links"].flatten().flatten()
        ):
            word_starts = (
                prefix_sums[count_col][:-1] - prefix_sums[count_col][first_words]
            ).astype(np.int32)
            sides.append(
                local_indices.to_numpy()
                + np.repeat(word_starts, words["n_links"].to_numpy())
            )
        columns["links"] = list_column(_to_pair_struct(*sides), link_offsets)
    return columns


def _count_pairs_per_row(
    pairs: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return each row's distinct id pairs and their counts."""
    pair_bits = 2 * ID_BITS
    keys, counts = np.unique(
        offsets_to_row_indices(offsets) << pair_bits | pairs, return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(len(offsets)) << pair_bits)
    distinct_pairs = keys & ((1 << pair_bits) - 1)
    return list_column(distinct_pairs, offsets), list_column(
        counts.astype(np.int32), offsets
    )


def _to_pair_struct(a: np.ndarray | pa.Array, b: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([a, b], ["a", "b"])


def _split_before_spaces(chunk: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each non-empty text with a space and return the words and per-text offsets.

    Words keep their leading spaces. A split never follows a byte that could end a whitespace
    character, and never isolates a single trailing space. Skipping a split is always safe.
    """
    chunk = chunk.cast(pa.binary())
    prefixed = pc.if_else(
        pc.equal(chunk, b""), chunk, pc.binary_replace_slice(chunk, 0, 0, " ")
    )
    data, text_offsets = get_binary_buffers(prefixed)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~np.isin(data[spaces - 1], list(_WHITESPACE_END_BYTES))
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)
