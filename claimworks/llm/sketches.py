"""Shingle sets, their bottom-k sketches, and comparing a bounded tile of them inside a task.

A set is kept as its sorted 64-bit shingle hashes, so its sketch is simply its first k values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimworks.llm.chunks import (
    hash_windows,
    sizes_to_offsets,
    offsets_to_row_indices,
    split_words,
)

# The chance at most that the estimate turns away a pair that is just similar enough.
_FALSE_NEGATIVE_RATE = 1e-9

_NO_VALUE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates: the least Jaccard similarity of their shingle sets."""

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0, and 1 at most")

    @cached_property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @cached_property
    def least_estimate(self) -> float:
        """The estimate that a pair at the threshold reaches, but for `_MISS_CHANCE`."""
        size, share = self.sketch_size, self.threshold
        chances = (
            math.comb(size, n) * share**n * (1 - share) ** (size - n)
            for n in range(size)
        )
        return (
            max(sum(total <= _FALSE_NEGATIVE_RATE for total in accumulate(chances)), 1)
            / size
        )

    def is_met(self, shared, sizes_together):
        """The test in whole numbers, for arrays and for columns alike."""
        numerator, denominator = self.ratio
        return shared * denominator >= (sizes_together - shared) * numerator


def shingles_in_order(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's shingles, with A to Z in lower case. Fewer words than `width` are one shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    windows = hash_windows(hashes, np.arange(len(hashes) - width + 1), width)

    def of_text(start: int, stop: int) -> np.ndarray:
        if stop - start < width:
            return hash_windows(hashes, np.arange(start, stop)[:1], stop - start)
        return windows[start : stop - width + 1]

    return [of_text(*bounds) for bounds in pairwise(words.offsets.tolist())]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The set of each text."""
    ordered = map(np.sort, shingles_in_order(texts, width))
    return [
        np.append(values[:1], values[1:][values[1:] != values[:-1]])
        for values in ordered
    ]


def estimate_jaccard(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each row of `others`: the share of the union's k smallest values that both sets hold."""
    merged = np.sort(np.hstack([np.broadcast_to(sketch, others.shape), others]), axis=1)
    is_value = merged[:, :-1] != _NO_VALUE
    in_both = merged[:, :-1] == merged[:, 1:]
    values_before = np.cumsum(~in_both, axis=1) - ~in_both
    in_union_sketch = is_value & (values_before < len(sketch))
    return (in_union_sketch & in_both).sum(axis=1) / np.minimum(
        (merged != _NO_VALUE).sum(axis=1) - (is_value & in_both).sum(axis=1),
        len(sketch),
    )


def merge_similar(
    sets: list[np.ndarray], groups: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """The group of each set, after merging all groups that hold two similar sets.

    A pair is skipped if it is in one group already, if one of the two shares too little with all
    the others together, or if their parities differ too often. The sketches filter the rest, and
    the full sets decide.
    """
    sizes = np.array([len(values) for values in sets])
    offsets = sizes_to_offsets(sizes)
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    holders = np.bincount(codes)
    shareable = np.add.reduceat(holders[codes] > 1, offsets[:-1], dtype=np.int64)
    members = np.split(codes, offsets[1:-1])
    sketches = np.full((len(sets), similarity.sketch_size), _NO_VALUE)
    for sketch, values in zip(sketches, sets):
        sketch[: len(values)] = values[: len(sketch)]

    groups = groups.copy()
    parities = _build_parity_bitmaps(codes, offsets)
    for one in range(1, len(sets)):
        at_best = np.minimum(shareable[:one], shareable[one])
        is_possible = similarity.is_met(at_best, sizes[:one] + sizes[one])
        others = np.flatnonzero(is_possible & (groups[:one] != groups[one]))
        differing = np.bitwise_count(parities[others] ^ parities[one]).sum(
            axis=1, dtype=np.int64
        )
        together = sizes[others] + sizes[one]
        others = others[similarity.is_met((together - differing) // 2, together)]
        if not len(others):
            continue
        estimates = estimate_jaccard(sketches[one], sketches[others])
        is_held = np.zeros(len(holders), bool)
        is_held[members[one]] = True
        others = others[np.argsort(-estimates)][
            : (estimates >= similarity.least_estimate).sum()
        ]
        while len(others):
            other, others = others[0], others[1:]
            shared = np.count_nonzero(is_held[members[other]])
            if similarity.is_met(shared, sizes[one] + sizes[other]):
                lower, higher = sorted((groups[one], groups[other]))
                groups[groups == higher] = lower
                others = others[groups[others] != lower]
    return groups


def _build_parity_bitmaps(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each set, a bit per slot: whether an odd number of its shingles fall into that slot.

    Two sets differ in at least as many shingles as bits (Sandes, Teodoro and Melo, 2020).
    """
    set_count = len(offsets) - 1
    slots = 64 * (len(codes) // set_count // 64 + 1)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * slots + codes % slots,
        minlength=set_count * slots,
    )
    return np.packbits(counts % 2 == 1).view(np.uint64).reshape(set_count, -1)
