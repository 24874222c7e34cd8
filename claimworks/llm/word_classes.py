"""Word classes by exchange clustering (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

Each word is reassigned to the class that maximizes the corpus likelihood under a class bigram
model. This only requires the class bigram counts and the class counts of the word's neighbours.

A bounded set of frequent words is clustered in several sweeps over their materialized bigram
counts. The remaining words are then shuffled by word and assigned in a single exchange step. Counts
are computed over the full corpus, and the vocabulary size is unbounded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks.llm.chunks import (
    Words,
    arrow_schema,
    hash_windows,
    map_chunks,
    split_words,
)
from claimworks.llm.workspace import SMALL_BATCH_CONF, Materializer
from claimworks.session import default_settings, shuffle_partitions

# End-of-text token, also used as the first word's left context. It cannot collide with a word.
END = " "

# Reserved classes: one for the END token, and one shared by rare and unknown words.
END_CLASS, RARE_CLASS = 0, 1
_FIXED_CLASSES = 2

_MAX_TOKEN_BYTES = 65
_WORDS_PER_BLOCK = 128
_CELLS_PER_STEP = 1 << 16

_PACKED_SCHEMA = "block long, keys binary, counts binary"


@dataclass(frozen=True)
class ClusteringConfig:
    """Word clustering settings. Words seen fewer than `min_count` times stay in the rare class.

    The `swept_words` most frequent words, regardless of length, can be reassigned in every sweep.
    The remaining words are assigned once.
    """

    classes: int = 32
    min_count: int = 10
    sweeps: int = 4
    swept_words: int = 50_000

    def __post_init__(self) -> None:
        if not _FIXED_CLASSES < self.classes <= 256:
            raise ValueError("the number of classes must lie between 3 and 256")


def split_tokens(texts: pa.Array) -> Words:
    """Tokenize each text into ASCII-lowercased words followed by the END token.

    Very long words are replaced by a space plus their SHA-256 digest, which keeps every token
    small enough to broadcast.
    """
    words = split_words(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(words.distinct), _MAX_TOKEN_BYTES)
    long_words = words.distinct.filter(is_long).to_pylist()
    digests = [f" {hashlib.sha256(word.encode()).hexdigest()}" for word in long_words]
    tokens = pc.replace_with_mask(
        words.distinct, is_long, pa.array(digests, words.distinct.type)
    )
    return Words(
        pa.concat_arrays([tokens, pa.array([END], tokens.type)]),
        np.insert(words.codes, words.offsets[1:], len(tokens)),
        words.offsets + np.arange(len(words.offsets)),
    )


def get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the top `limit` vocabulary rows by count, breaking ties by ascending word.

    The cutoff count comes from a histogram, so only words tied at the cutoff need to be ranked.
    """
    histogram = vocabulary.groupBy("count").agg(F.count("*").alias("words"))
    top_bins = histogram.orderBy(F.desc("count")).limit(limit + 1).toArrow()
    counts = top_bins["count"].to_numpy()
    bin_sizes = top_bins["words"].to_numpy()
    in_limit = np.cumsum(bin_sizes) <= limit
    cutoff = int(counts[~in_limit].max(initial=0))
    remaining = limit - int(bin_sizes[in_limit].sum())
    tied = vocabulary.filter(F.col("count") == cutoff).orderBy("word").limit(remaining)
    top_words = vocabulary.filter(F.col("count") > cutoff).union(tied)
    return top_words.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def cluster_words(
    docs: DataFrame, config: ClusteringConfig, materialize: Materializer
) -> DataFrame:
    """Return `(word, count, word_class)` for every token in `docs`. Texts must not be null."""
    token_counts = map_chunks(docs, _count_tokens, "word string, count long")
    vocabulary = materialize(
        token_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    eligible = vocabulary.filter(
        (F.col("count") >= config.min_count) & (F.col("word") != END)
    )
    # A word's ID is its index in this array. ID 1 represents all unlisted words.
    swept_words = pa.array(
        [
            END,
            "",
            *get_most_frequent_words(eligible, config.swept_words)["word"].to_pylist(),
        ]
    )
    with default_settings(docs.sparkSession, SMALL_BATCH_CONF):
        classes, class_bigrams = _sweep(
            materialize(_count_bigrams(docs, swept_words)), len(swept_words), config
        )

    assignments = docs.sparkSession.createDataFrame(
        pa.table({"word": swept_words, "word_class": classes.astype(np.int32)})
    ).unionByName(
        materialize(
            _cluster_remaining_words(
                docs, swept_words, classes, class_bigrams, config.min_count
            )
        )
    )
    return vocabulary.join(assignments, "word", "left").fillna(RARE_CLASS, "word_class")


def _count_tokens(chunk: pa.RecordBatch) -> dict:
    tokens = split_tokens(chunk["text"])
    return {"word": tokens.distinct, "count": np.bincount(tokens.codes)}


def _get_word_indices(tokens: Words, swept_words: pa.Array) -> np.ndarray:
    indices = pc.index_in(tokens.distinct, swept_words).fill_null(RARE_CLASS)
    return indices.to_numpy().astype(np.int64)[tokens.codes]


@dataclass(frozen=True)
class _BigramPartitioner:
    """Two schemes for partitioning the bigrams of `words` word IDs into `blocks` blocks.

    Keys are encoded as `block * block_width + offset`.
    """

    words: int
    blocks: int

    @property
    def members(self) -> int:
        return self.words // self.blocks + 1

    @property
    def scattered_width(self) -> int:
        return self.members * self.words

    @property
    def word_width(self) -> int:
        return 2 * self.words

    @cached_property
    def _shifts(self) -> np.ndarray:
        word_ids = np.arange(self.words)
        return hash_windows(word_ids.astype(np.uint64), word_ids, 1) % self.blocks

    def scatter(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        """Return keys that spread each word's bigrams across all blocks."""
        block = (current + self._shifts[previous]) % self.blocks
        return (
            block * self.scattered_width
            + current // self.blocks * self.words
            + previous
        )

    def scattered_at(
        self, block: int, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Invert `scatter`, decoding offsets within a block into `(previous, current)` word IDs."""
        member, previous = np.divmod(offsets.astype(np.int64), self.words)
        return (
            previous,
            member * self.blocks + (block - self._shifts[previous]) % self.blocks,
        )

    def gather(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        """Return keys that group bigrams by second word, then keys that group them by first word.

        Word `w` is member `w // blocks` of block `w % blocks`, so frequent words are distributed
        round-robin.
        """
        member, block = np.divmod(np.append(current, previous), self.blocks)
        neighbour = np.append(previous, self.words + current)
        return (block * self.members + member) * self.word_width + neighbour


def _count_bigrams_by_block(
    docs: DataFrame, swept_words: pa.Array, partitioner: _BigramPartitioner
) -> DataFrame:
    """Count bigrams per chunk, in blocks that stay balanced despite skewed word frequencies."""
    broadcast_words = docs.sparkSession.sparkContext.broadcast(swept_words)

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        word_ids = _get_word_indices(split_tokens(chunk["text"]), broadcast_words.value)
        keys, counts = np.unique(
            partitioner.scatter(np.roll(word_ids, 1), word_ids), return_counts=True
        )
        return _pack(keys, counts, partitioner.scattered_width, np.int32)

    return map_chunks(docs, count_chunk, _PACKED_SCHEMA)


def _count_bigrams(docs: DataFrame, swept_words: pa.Array) -> DataFrame:
    """Return each swept word's packed neighbour IDs and counts, and how often it follows itself.

    Right neighbour IDs are offset to come after left neighbour IDs. Counts are aggregated in
    scattered blocks first, and only the totals are regrouped by word. The data per word is
    therefore bounded by the number of swept words and does not grow with the corpus.
    """
    num_blocks = max(
        shuffle_partitions(docs.sparkSession), len(swept_words) // _WORDS_PER_BLOCK + 1
    )
    partitioner = _BigramPartitioner(len(swept_words), num_blocks)
    ddl = "word int, repeats long, neighbours binary, counts binary"
    schema = arrow_schema(ddl)
    packed_schema = arrow_schema(_PACKED_SCHEMA)

    def aggregate_block(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        offsets, counts = _merge_block_counts(batches, np.int32)
        keys = partitioner.gather(*partitioner.scattered_at(key[0].as_py(), offsets))
        order = np.argsort(keys)
        width = partitioner.members * partitioner.word_width
        packed = _pack(keys[order], np.tile(counts, 2)[order], width, np.int64)
        yield pa.RecordBatch.from_pydict(packed, packed_schema)

    def build_word_rows(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _merge_block_counts(batches, np.int64)
        members, *packed = _pack(
            keys, counts, partitioner.word_width, np.int64
        ).values()
        word_ids = members * num_blocks + key[0].as_py()
        repeat_keys = members * partitioner.word_width + word_ids
        indices = np.searchsorted(keys, repeat_keys).clip(max=len(keys) - 1)
        repeats = counts[indices] * (keys[indices] == repeat_keys)
        yield pa.record_batch([word_ids, repeats, *packed], schema=schema)

    partial_counts = _count_bigrams_by_block(docs, swept_words, partitioner)
    totals = partial_counts.groupBy("block").applyInArrow(
        aggregate_block, _PACKED_SCHEMA
    )
    return totals.groupBy("block").applyInArrow(build_word_rows, ddl)


def _pack(keys: np.ndarray, counts: np.ndarray, width: int, dtype: type) -> dict:
    """Split sorted keys into blocks of `width`, packing each one's remainders and counts as binary."""
    blocks, remainders = np.divmod(keys, width)
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))

    def serialize_blocks(values: np.ndarray) -> pa.Array:
        offsets = pa.array(np.append(starts, len(values)) * values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    return {
        "block": blocks[starts],
        "keys": serialize_blocks(remainders.astype(np.uint32)),
        "counts": serialize_blocks(counts.astype(dtype)),
    }


def _unpack(packed: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _merge_block_counts(
    batches: Iterator[pa.RecordBatch], dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted keys and summed counts, buffering about twice the result size."""
    pending = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
    for batch in batches:
        pending.append(
            (_unpack(batch["keys"], np.uint32), _unpack(batch["counts"], dtype))
        )
        if sum(len(keys) for keys, _ in pending) >= 2 * len(pending[0][0]):
            pending = [_sum_by_key(pending)]
    return _sum_by_key(pending) if len(pending) > 1 else pending[0]


def _sum_by_key(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    starts = np.append(0, np.flatnonzero(np.diff(keys[order])) + 1)
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _count_neighbour_classes(
    batch: pa.RecordBatch, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the batch's neighbour counts as an array indexed by `[word, side, class]`."""
    cells = np.append(classes, classes + num_classes)[
        _unpack(batch["neighbours"], np.uint32)
    ]
    lengths = pc.binary_length(batch["neighbours"]).to_numpy() // np.uint32().itemsize
    cells += np.repeat(np.arange(len(batch)) * 2 * num_classes, lengths)
    totals = np.bincount(
        cells, _unpack(batch["counts"], np.int64), len(batch) * 2 * num_classes
    )
    return totals.reshape(-1, 2, num_classes)


def _sweep(
    bigrams: DataFrame, num_words: int, config: ClusteringConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Run the sweeps and return the highest-likelihood assignment and its class bigram counts.

    Tasks evaluate words in parallel, each assuming that no other word moves. To keep that
    approximation close, only a random half of the words may move per step, and a class stops
    accepting words once its token count has doubled.
    """
    num_classes = config.classes

    def count_class_bigrams(classes: np.ndarray) -> np.ndarray:
        def count_batch(batch: pa.RecordBatch) -> dict:
            counts = np.zeros((num_classes, num_classes))
            np.add.at(
                counts,
                classes[batch["word"].to_numpy()],
                _count_neighbour_classes(batch, classes, num_classes)[:, 1],
            )
            return {
                "cell": np.arange(counts.size),
                "count": counts.ravel().astype(np.int64),
            }

        return sum_cells(
            map_chunks(bigrams, count_batch, "cell long, count long", "counts"),
            num_classes,
        )

    def reassign_words(
        classes: np.ndarray, class_bigrams: np.ndarray, can_move: np.ndarray
    ) -> np.ndarray:
        def propose_moves(batch: pa.RecordBatch) -> dict:
            batch = batch.filter(can_move[batch["word"].to_numpy()])
            word_ids = batch["word"].to_numpy()
            context_counts = _count_neighbour_classes(batch, classes, num_classes)
            best_classes = find_best_classes(
                class_bigrams,
                classes[word_ids],
                context_counts,
                batch["repeats"].to_numpy(),
            )
            changed = best_classes != classes[word_ids]
            return {
                "word": word_ids[changed],
                "best": best_classes[changed],
                "seen": context_counts[changed, 1].sum(axis=1),
            }

        moves = map_chunks(
            bigrams, propose_moves, "word int, best int, seen double", "counts"
        ).toArrow()
        new_classes = classes.copy()
        capacity = class_bigrams.sum(axis=1)
        for word_id, best_class, frequency in zip(
            *moves.sort_by("word").to_pydict().values()
        ):
            if capacity[best_class] > 0:
                new_classes[word_id] = best_class
                capacity[best_class] -= frequency
        return new_classes

    all_word_ids = np.arange(num_words)
    is_eligible = all_word_ids >= _FIXED_CLASSES
    classes = np.where(
        is_eligible,
        _FIXED_CLASSES + all_word_ids % (num_classes - _FIXED_CLASSES),
        all_word_ids,
    )
    history = [(classes, count_class_bigrams(classes))]
    for sweep in range(config.sweeps if is_eligible.any() else 0):
        first_half = np.random.default_rng(sweep).random(num_words) < 0.5
        for half in (first_half, ~first_half):
            classes = reassign_words(*history[-1], half & is_eligible)
            history.append((classes, count_class_bigrams(classes)))
    return max(history, key=lambda state: log_likelihood(state[1]))


def _cluster_remaining_words(
    docs: DataFrame,
    swept_words: pa.Array,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
    min_count: int,
) -> DataFrame:
    """Return `(word, word_class)` for words that are neither swept nor rare."""
    broadcast_words = docs.sparkSession.sparkContext.broadcast(swept_words)
    num_classes = len(class_bigrams)

    def count_contexts(chunk: pa.RecordBatch) -> dict:
        tokens = split_tokens(chunk["text"])
        token_classes = classes[_get_word_indices(tokens, broadcast_words.value)]
        positions = np.flatnonzero(token_classes == RARE_CLASS)
        codes = tokens.codes[positions].astype(np.int64)
        keys = (
            codes * num_classes + token_classes[positions - 1]
        ) * num_classes + token_classes[positions + 1]
        keys, counts = np.unique(keys, return_counts=True)
        codes, cells = np.divmod(keys, num_classes * num_classes)
        return {"word": tokens.distinct.take(codes), "cell": cells, "count": counts}

    def assign_classes(words: pa.Array, context_counts: np.ndarray) -> pa.RecordBatch:
        is_eligible = context_counts[:, 1].sum(axis=1) >= min_count
        current_classes = np.full(is_eligible.sum(), RARE_CLASS)
        repeats = np.zeros(is_eligible.sum())
        best_classes = find_best_classes(
            class_bigrams, current_classes, context_counts[is_eligible], repeats
        )
        return pa.record_batch(
            {"word": words.filter(is_eligible), "word_class": best_classes}
        )

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Assign classes per batch, carrying over the last word because it may span batches."""
        pending_words, pending_counts = [], 0
        for batch in batches:
            encoded = pa.concat_arrays(
                [*pending_words, batch["word"]]
            ).dictionary_encode()
            words = encoded.dictionary
            codes = encoded.indices.to_numpy()[len(pending_words) :]
            context_counts = np.zeros((len(words), 2, num_classes))
            context_counts[:1] = pending_counts
            for side, neighbour in enumerate(
                np.divmod(batch["cell"].to_numpy(), num_classes)
            ):
                np.add.at(
                    context_counts, (codes, side, neighbour), batch["count"].to_numpy()
                )
            yield assign_classes(words[:-1], context_counts[:-1])
            pending_words = [words[-1:]]
            pending_counts = context_counts[-1:]
        if pending_words:
            yield assign_classes(pending_words[0], pending_counts)

    return (
        map_chunks(docs, count_contexts, "word string, cell long, count double")
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(cluster_partition, "word string, word_class int")
    )


def sum_cells(counts: DataFrame, num_classes: int) -> np.ndarray:
    """Aggregate `(cell, count)` rows into a class bigram count matrix."""
    totals = counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    matrix = np.zeros(num_classes * num_classes)
    matrix[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return matrix.reshape(num_classes, num_classes)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the corpus log-likelihood, up to a constant independent of the class assignment."""
    return _xlogx(class_bigrams).sum() - 2 * _xlogx(class_bigrams.sum(axis=1)).sum()


def find_best_classes(
    class_bigrams: np.ndarray,
    classes: np.ndarray,
    context_counts: np.ndarray,
    repeats: np.ndarray,
) -> np.ndarray:
    """Return each word's best non-reserved class by `log_likelihood`, holding other words fixed.

    `context_counts[word]` counts the classes before and after the word, and `repeats[word]` is how
    often it follows itself. Empty classes are excluded, since all words would choose them at once.
    """
    is_excluded = (np.arange(len(class_bigrams)) < _FIXED_CLASSES) | (
        class_bigrams.sum(axis=1) == 0
    )
    best_classes = classes.astype(np.int32)
    if is_excluded.all():
        return best_classes
    batch_size = max(_CELLS_PER_STEP // class_bigrams.size, 1)
    for start in range(0, len(classes), batch_size):
        batch = slice(start, start + batch_size)
        gains = _compute_move_gains(
            class_bigrams, classes[batch], context_counts[batch].copy(), repeats[batch]
        )
        best_classes[batch] = np.where(is_excluded, -np.inf, gains).argmax(axis=1)
    return best_classes


def _compute_move_gains(
    class_bigrams: np.ndarray,
    classes: np.ndarray,
    context_counts: np.ndarray,
    repeats: np.ndarray,
) -> np.ndarray:
    """Remove each word's counts and compute the log-likelihood gain of adding it to each class."""
    word_indices = np.arange(len(classes))
    frequencies = context_counts[:, 1].sum(axis=1)
    context_counts[word_indices, :, classes] -= repeats[:, None]
    left = context_counts[:, 0]
    right = context_counts[:, 1]
    base_counts = np.tile(class_bigrams, (len(word_indices), 1, 1))
    base_counts[word_indices, :, classes] -= left
    base_counts[word_indices, classes, :] -= right
    base_counts[word_indices, classes, classes] -= repeats
    class_totals = np.tile(class_bigrams.sum(axis=1), (len(word_indices), 1))
    class_totals[word_indices, classes] -= frequencies

    def xlogx_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
        return _xlogx(counts + added) - _xlogx(counts)

    # A move adds to both the class's row and its column, so the diagonal cell gets both increments.
    diagonal = base_counts.diagonal(axis1=1, axis2=2)
    gains = xlogx_delta(diagonal, left + right + repeats[:, None]) - 2 * xlogx_delta(
        class_totals, frequencies[:, None]
    )
    for added, matrix in ((left, base_counts), (right, base_counts.transpose(0, 2, 1))):
        word, neighbour = np.nonzero(added)
        np.add.at(
            gains,
            word,
            xlogx_delta(matrix[word, neighbour], added[word, neighbour, None]),
        )
        gains -= xlogx_delta(diagonal, added)
    return gains
