"""Cross-document passage deduplication using difference-cover anchors.

A difference cover modulo a period contains two residues with any given difference (Burkhardt and
Kärkkäinen, 2003). Any match between two texts therefore has an offset, less than one period in,
at which both are at a covered position. Only the n-grams at covered positions (anchors, of
`window - period + 1` words) are hashed and shuffled. Anchors shared by two documents are then
expanded to their enclosing windows, and those windows are compared.

Both stages group by hash and never generate pairs, however many documents share a passage. Hot
passages do not skew partitions either. A sample supplies a reference document for each one, so
occurrences in later documents are resolved map-side. Only those before the reference are grouped,
and they number about the inverse of the sampling fraction. The sample affects partitioning, never
the result.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.llm.chunks import Words, hash_windows, map_chunks, split_words
from claimworks.llm.text import deduplicate_texts_by_id
from claimworks.llm.workspace import Materializer, workspace
from claimworks.session import shuffle_partitions
from claimworks.sources.storage import checkpoint

SAMPLE_SHARE = 0.005

_MIN_HOT_NGRAM_CAPACITY = 100_000
_ANCHOR_KEYS = ("key",)
_WINDOW_KEYS = ("key", "second_key")

_Columns = dict[str, np.ndarray]


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, period: int = 31
) -> DataFrame:
    """Deduplicate passages and return `(doc_id, n_words, n_removed, spans, text)` per document.

    A word is removed if it is in an n-gram of `window` words that also occurs in a document with a
    smaller id. N-grams are compared by 128-bit hash, without normalization. Repeats within a
    document are kept. `spans` holds the removed word ranges, zero-based and end-exclusive.
    Whitespace after a removed word is removed too; the rest of `text` keeps its layout.

    A longer `period` yields fewer but shorter anchors, which match by chance more often. Null text
    is returned as empty. Rows with a null id are dropped, and duplicate ids keep the maximum text.
    Empty input yields no rows.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window")
    docs = deduplicate_texts_by_id(docs)
    with workspace(docs.sparkSession, "passages") as materialize:
        sample = materialize(docs.sample(SAMPLE_SHARE, seed=0))
        anchors = checkpoint(
            materialize(_find_shared_anchors(docs, sample, window, period, materialize))
        )
        hot_ngrams = _broadcast_hot_ngrams(
            sample,
            lambda words: _word_positions(words)[1] >= window,
            window,
            _WINDOW_KEYS,
            materialize,
        )
    # Shuffle the texts once and reuse the partitioning for both joins.
    docs = docs.repartition(shuffle_partitions(docs.sparkSession), "doc_id")
    anchored_docs = docs.join(anchors.hint("merge"), "doc_id")
    repeated_windows = _find_repeated_windows(
        anchored_docs, hot_ngrams, window, period
    ).hint("merge")

    def deduplicate_chunk(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        positions = chunk["places"]
        starts = positions.to_numpy(zero_copy_only=False)
        columns = zip(
            *(
                _remove_windows(text, doc_starts, window)
                for text, doc_starts in zip(texts, starts)
            )
        )
        return dict(
            zip(("n_words", "n_removed", "spans", "text"), columns),
            doc_id=chunk["doc_id"],
        )

    ddl = """doc_id long, n_words long, n_removed long,
        spans array<struct<start long, end long>>, text string"""
    return map_chunks(
        docs.join(repeated_windows, "doc_id", "left"), deduplicate_chunk, ddl
    )


def difference_cover(period: int) -> list[int]:
    """Return a small set of residues whose differences cover every value modulo `period`."""

    def count_differences(cover: list[int]) -> int:
        return len({(a - b) % period for a in cover for b in cover})

    def complete_cover(cover: list[int]) -> list[int]:
        while count_differences(cover) < period:
            cover = max(
                ([*cover, residue] for residue in range(period)), key=count_differences
            )
        return sorted(set(cover))

    initial_covers = [
        [0],
        *([0, 1, *pair] for pair in combinations(range(2, min(period, 12)), 2)),
    ]
    return min(map(complete_cover, initial_covers), key=len)


def _find_shared_anchors(
    docs: DataFrame, sample: DataFrame, window: int, period: int, keep: Materializer
) -> DataFrame:
    """Return `(doc_id, places)`: start positions of anchors shared with another document."""
    is_covered = np.isin(np.arange(period), difference_cover(period))
    width = window - period + 1

    def is_anchor(words: Words) -> np.ndarray:
        positions, remaining = _word_positions(words)
        return (
            is_covered[positions % period]
            & (remaining >= width)
            & (positions + remaining >= window)
        )

    hot_ngrams = _broadcast_hot_ngrams(sample, is_anchor, width, _ANCHOR_KEYS, keep)

    def extract_anchors(chunk: pa.RecordBatch) -> _Columns:
        words = split_words(chunk["text"])
        ngrams = _hash_ngrams(chunk, words, is_anchor(words), width, _ANCHOR_KEYS)
        return _build_occurrence_rows(
            ngrams, _ANCHOR_KEYS, hot_ngrams.value, period, earliest_too=True
        )

    # Sort so that a retried task builds the same chunks and sends each row to the same partition.
    ddl = f"{_ngram_ddl(_ANCHOR_KEYS)}, settled boolean"
    anchors = map_chunks(docs.sortWithinPartitions("doc_id"), extract_anchors, ddl)
    by_hash = Window.partitionBy(*_ANCHOR_KEYS)
    return _places_where(
        anchors, F.min("doc_id").over(by_hash) < F.max("doc_id").over(by_hash)
    )


def _find_repeated_windows(
    anchored_docs: DataFrame, hot_ngrams: Broadcast, window: int, period: int
) -> DataFrame:
    """Return `(doc_id, places)`: start positions of windows that occur in an earlier document."""

    def expand_anchors(chunk: pa.RecordBatch) -> _Columns:
        words = split_words(chunk["text"])
        row_indices = pc.list_parent_indices(chunk["places"]).to_numpy()
        anchors = chunk["places"].flatten().to_numpy()
        contains_anchor = np.zeros(len(words.codes), bool)
        for shift in range(period):
            contains_anchor[
                words.offsets[row_indices] + np.maximum(anchors - shift, 0)
            ] = True
        is_start = contains_anchor & (_word_positions(words)[1] >= window)
        ngrams = _hash_ngrams(chunk, words, is_start, window, _WINDOW_KEYS)
        return _build_occurrence_rows(
            ngrams, _WINDOW_KEYS, hot_ngrams.value, window, earliest_too=False
        )

    ddl = f"{_ngram_ddl(_WINDOW_KEYS)}, settled boolean"
    windows = map_chunks(
        anchored_docs.sortWithinPartitions("doc_id"), expand_anchors, ddl
    )
    by_hash = Window.partitionBy(*_WINDOW_KEYS)
    return _places_where(windows, F.min("doc_id").over(by_hash) < F.col("doc_id"))


def _broadcast_hot_ngrams(
    sample: DataFrame,
    is_start: Callable[[Words], np.ndarray],
    width: int,
    keys: tuple[str, ...],
    keep: Materializer,
) -> Broadcast:
    """Broadcast the `keys` and minimum `doc_id` of the sample's most frequent shared n-grams.

    An n-gram is included if it makes up at least `1 / capacity` of all occurrences, so there are at
    most `capacity` entries. Any excluded n-gram accounts for under a quarter of a task's load.
    """
    spark = sample.sparkSession
    capacity = max(_MIN_HOT_NGRAM_CAPACITY, 4 * shuffle_partitions(spark))

    def extract_ngrams(chunk: pa.RecordBatch) -> _Columns:
        words = split_words(chunk["text"])
        return _hash_ngrams(chunk, words, is_start(words), width, keys)

    counts = keep(
        map_chunks(sample, extract_ngrams, _ngram_ddl(keys))
        .groupBy(*keys)
        .agg(
            *alias_columns(doc_id=F.min("doc_id"), last=F.max("doc_id"), n=F.count("*"))
        )
    )
    total = counts.agg(F.sum("n")).scalar()
    hot_ngrams = counts.filter("doc_id < last").filter(F.col("n") >= total / capacity)
    lookup = hot_ngrams.select(*keys, "doc_id").toArrow().sort_by("key")
    return spark.sparkContext.broadcast(
        {c: lookup[c].to_numpy() for c in lookup.column_names}
    )


def _word_positions(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's position in its text and the remaining word count, including itself."""
    lengths = np.diff(words.offsets)
    positions = np.arange(len(words.codes)) - np.repeat(words.offsets[:-1], lengths)
    return positions, np.repeat(lengths, lengths) - positions


def _ngram_ddl(keys: tuple[str, ...]) -> str:
    return ", ".join(["doc_id long", "place int", *(f"{name} long" for name in keys)])


def _hash_ngrams(
    chunk: pa.RecordBatch,
    words: Words,
    is_start: np.ndarray,
    width: int,
    keys: tuple[str, ...],
) -> _Columns:
    """Return `doc_id`, `place` and one hash per key for the `width`-word n-grams at `is_start`."""
    starts = np.flatnonzero(is_start)
    row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    return {
        "doc_id": chunk["doc_id"].to_numpy()[row_indices],
        "place": (starts - words.offsets[row_indices]).astype(np.int32),
        **{
            name: hash_windows(words.hashes(seed), starts, width)
            for seed, name in enumerate(keys)
        },
    }


def _build_occurrence_rows(
    ngrams: _Columns,
    keys: tuple[str, ...],
    hot_ngrams: _Columns,
    span_length: int,
    earliest_too: bool,
) -> _Columns:
    """Build the rows to shuffle for a chunk's `ngrams`. The chunk must be sorted by `doc_id`.

    An n-gram is resolved map-side (`settled`) if `hot_ngrams` or the chunk itself shows it in an
    earlier document. It is then shuffled by `doc_id` instead of by hash, or dropped if its
    neighbours already cover its `span_length` positions.
    """
    doc_ids = ngrams["doc_id"]
    codes = pa.array(ngrams["key"]).dictionary_encode().indices.to_numpy()
    # Dictionary codes are assigned in order of first occurrence.
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[
        codes
    ]
    is_duplicate = doc_ids > doc_ids[first_indices]
    for name in keys:
        is_duplicate &= ngrams[name] == ngrams[name][first_indices]
    is_shared = np.bincount(codes, is_duplicate)[codes] > 0

    if len(hot_ngrams["key"]):
        hot_indices = np.searchsorted(hot_ngrams["key"][:-1], ngrams["key"])
        is_hot = np.all(
            [hot_ngrams[name][hot_indices] == ngrams[name] for name in keys], axis=0
        )
        is_shared |= is_hot
        is_duplicate |= is_hot & (doc_ids > hot_ngrams["doc_id"][hot_indices])

    rows = ngrams | {
        name: np.where(is_duplicate, doc_ids, ngrams[name]) for name in keys
    }
    rows["settled"] = is_shared if earliest_too else is_duplicate
    is_needed = ~_is_covered_by_neighbours(ngrams, is_duplicate, span_length)
    return {name: values[is_needed] for name, values in rows.items()}


def _is_covered_by_neighbours(
    ngrams: _Columns, is_resolved: np.ndarray, span_length: int
) -> np.ndarray:
    """Flag resolved n-grams that lie between two resolved neighbours in the same block.

    A block runs from one multiple of `span_length` to the next. Each n-gram covers `span_length`
    consecutive positions, so the outer n-grams make the inner ones redundant.
    """
    doc_ids = ngrams["doc_id"]
    positions = ngrams["place"]
    block_starts = positions[1:-1] // span_length * span_length
    is_covered = np.zeros(len(positions), bool)
    is_covered[1:-1] = (
        (is_resolved[:-2] & is_resolved[1:-1] & is_resolved[2:])
        & (doc_ids[:-2] == doc_ids[2:])
        & (positions[:-2] >= block_starts)
        & (positions[2:] <= block_starts + span_length)
    )
    return is_covered


def _places_where(occurrences: DataFrame, is_found: Column) -> DataFrame:
    """Collect each document's positions that are `settled` or satisfy `is_found`."""
    return (
        occurrences.withColumn("found", is_found)
        .filter("settled OR found")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
    )


def _remove_windows(
    text: bytes, starts: np.ndarray | None, window: int
) -> tuple[int, int, list, bytes]:
    """Remove the windows at `starts` and return `(n_words, n_removed, spans, text)`."""
    if starts is None:
        return len(text.split()), 0, [], text
    is_space = np.isin(
        np.frombuffer(b" " + text, np.uint8), list(string.whitespace.encode())
    )
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    starts = np.sort(starts)
    gaps = np.flatnonzero(np.diff(starts) > window)
    spans = np.column_stack([starts[[0, *(gaps + 1)]], starts[[*gaps, -1]] + window])
    boundaries = [0, *word_offsets[spans.ravel()], len(text)]
    remaining_text = b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        len(word_offsets) - 1,
        int(np.diff(spans).sum()),
        list(map(tuple, spans.tolist())),
        remaining_text,
    )
