"""Vectorized text processing within a task, using Arrow and NumPy chunks of a few megabytes.

Ragged arrays are stored flattened: row `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def chunk_slices(values: pa.Array) -> list[slice]:
    """Split rows into contiguous slices of at most `CHUNK_BYTES`, not counting each first row."""
    chunk_ids = (
        np.cumsum(pc.binary_length(values).fill_null(0).to_numpy()) // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts, len(values)])]


def map_chunks(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    ddl: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `function` to each chunk of `df`. It must return a dict of columns matching `ddl`."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch[sized_by]):
                yield pa.RecordBatch.from_pydict(function(batch[chunk]), schema)

    return df.mapInArrow(process_partition, ddl)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def sum_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and row offsets of a binary array, which must not contain nulls."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. `codes` holds indices into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_strings(self.distinct, seed)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    word_counts = count_per_row(is_word, tokens.offsets.to_numpy())
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(word_counts)
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh3_64_intdigest(value, seed) for value in encoded], np.uint64
    )


def hash_windows(word_hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the n-gram of `width` words beginning at each index in `starts`."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset:][starts]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
