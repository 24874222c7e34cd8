"""Single-pass counts of words, distinct words, capitals, symbols and code points.

A finite-state transducer scans the UTF-8 bytes with two states: between words and inside a word. A
transition table maps each state and byte to the next state and the flags to count. The next state
depends only on the byte, so the lookups are vectorized over a whole chunk. Emitted word spans go
into a hash table that resolves collisions by comparing bytes, so distinct word counts are exact.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.llm.chunks import (
    get_binary_buffers,
    count_per_row,
    map_chunks,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from claimworks.llm.text import sanitize_text

SYMBOLS = "#$%&*|"
COUNTS = ("n_words", "n_distinct_words", "n_capitals", "n_symbols", "n_code_points")

_BETWEEN, _INSIDE = 0, 1
_WORD_EDGE = 1
_CAPITAL = 2
_SYMBOL = 4
_CONTINUATION = 8

_LIMB_BYTES = 8
_LIMB_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LIMB_BYTES + 1)], np.uint64
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_text_counts(
    docs: DataFrame, passthrough_cols: Sequence[Column] = (), symbols: str = SYMBOLS
) -> DataFrame:
    """Return `doc_id`, `passthrough_cols` and the `COUNTS` for every row, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Capitals are A to Z, and `symbols`
    must be ASCII. All counts are 0 for null or empty text. Rows are counted independently, even
    with null or duplicate ids. Empty input yields no rows.
    """
    transducer = Transducer.counting(symbols)
    input_df = docs.select(
        sanitize_text("text").alias("text"),
        F.struct("doc_id", *passthrough_cols).alias("carried"),
    )

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        return {"carried": chunk["carried"], **transducer.count(chunk["text"])}

    passthrough_type = input_df.schema["carried"].dataType.simpleString()
    ddl = ", ".join(
        [f"carried {passthrough_type}", *(f"{name} long" for name in COUNTS)]
    )
    return map_chunks(input_df, count_chunk, ddl).select("carried.*", *COUNTS)


@dataclass(frozen=True)
class Transducer:
    """Lookup tables for the next state per byte and the emitted flags per state and byte."""

    next_state: np.ndarray
    emissions: np.ndarray

    @classmethod
    def counting(cls, symbols: str) -> Transducer:
        next_state = np.full(256, _INSIDE, np.uint16)
        next_state[list(string.whitespace.encode())] = _BETWEEN
        emissions = np.zeros((2, 256), np.uint8)
        for state in (_BETWEEN, _INSIDE):
            emissions[state, next_state != state] |= _WORD_EDGE
        emissions[:, list(string.ascii_uppercase.encode())] |= _CAPITAL
        emissions[:, list(symbols.encode("ascii"))] |= _SYMBOL
        emissions[:, 0x80:0xC0] |= _CONTINUATION
        return cls(next_state, emissions)

    def emit(self, data: np.ndarray) -> np.ndarray:
        """Return the flags for each byte, starting in the `_BETWEEN` state."""
        table_indices = data.astype(np.uint16)
        table_indices[1:] |= self.next_state.take(data[:-1]) << 8
        return self.emissions.take(table_indices)

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute `COUNTS` per text. An appended space ends its last word and resets the state."""
        data, byte_offsets = get_binary_buffers(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        flags = self.emit(data)

        def count_flag(flag: int) -> np.ndarray:
            return count_per_row(flags & flag > 0, byte_offsets)

        starts, stops = np.flatnonzero(flags & _WORD_EDGE > 0).reshape(-1, 2).T
        word_offsets = np.searchsorted(starts, byte_offsets)
        spans = WordSpans.of(data, starts, stops, offsets_to_row_indices(word_offsets))
        counts = (
            np.diff(word_offsets),
            count_per_row(spans.insert(spans.hashes()), word_offsets),
            count_flag(_CAPITAL),
            count_flag(_SYMBOL),
            np.diff(byte_offsets) - 1 - count_flag(_CONTINUATION),
        )
        return dict(zip(COUNTS, counts))


@dataclass(frozen=True)
class WordSpans:
    """Words packed into eight-byte limbs, each word tagged with its row index and byte length."""

    tags: np.ndarray
    limbs: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        row_indices: np.ndarray,
    ) -> WordSpans:
        padded = np.append(data, np.zeros(_LIMB_BYTES, np.uint8))
        sliding_view = np.ndarray(len(data), "<u8", padded, strides=1)
        offsets = sizes_to_offsets((stops - starts + _LIMB_BYTES - 1) // _LIMB_BYTES)
        word_indices, limb_indices = _ragged_indices(offsets)
        limb_starts = starts[word_indices] + limb_indices * _LIMB_BYTES
        masks = _LIMB_MASKS[np.minimum(stops[word_indices] - limb_starts, _LIMB_BYTES)]
        tags = (row_indices << 32 | stops - starts).view(np.uint64)
        return cls(tags, sliding_view[limb_starts] & masks, offsets)

    def hashes(self) -> np.ndarray:
        _, limb_indices = _ragged_indices(self.offsets)
        prefix_sums = np.cumsum(
            _mix_bits(self.limbs + limb_indices.view(np.uint64) * _ODD_MULTIPLIER)
        )
        return _mix_bits(
            np.diff(prefix_sums[self.offsets[1:] - 1], prepend=np.uint64(0)) + self.tags
        )

    def insert(self, hashes: np.ndarray) -> np.ndarray:
        """Insert the words into an open-addressing hash table and return a mask of those inserted.

        Linear probing is vectorized over all words. A word whose slot holds an equal word is a
        duplicate; on a collision it probes the next slot. Hash quality only affects performance.
        """
        table = np.full(1 << (3 * len(hashes)).bit_length(), -1, np.int32)
        pending = np.arange(len(hashes))
        slots = hashes.view(np.int64) & len(table) - 1
        while len(pending):
            is_free = table[slots] < 0
            table[slots[is_free]] = pending[is_free]
            is_collision = ~self._are_equal(pending, table[slots])
            pending = pending[is_collision]
            slots = slots[is_collision] + 1 & len(table) - 1
        is_inserted = np.zeros(len(hashes), bool)
        is_inserted[table[table >= 0]] = True
        return is_inserted

    def _are_equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        are_equal = self.tags[left] == self.tags[right]
        candidates = np.flatnonzero(are_equal & (left != right))
        left_starts = self.offsets[left[candidates]]
        right_starts = self.offsets[right[candidates]]
        pairs, limb_indices = _ragged_indices(
            sizes_to_offsets(self.offsets[left[candidates] + 1] - left_starts)
        )
        is_mismatch = (
            self.limbs[left_starts[pairs] + limb_indices]
            != self.limbs[right_starts[pairs] + limb_indices]
        )
        are_equal[candidates[pairs[is_mismatch]]] = False
        return are_equal


def _ragged_indices(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and its position within that row."""
    row_indices = offsets_to_row_indices(offsets)
    return row_indices, np.arange(len(row_indices)) - offsets[row_indices]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _ODD_MULTIPLIER
    return values ^ values >> np.uint64(32)
