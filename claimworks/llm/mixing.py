"""Weighted sampling of sources into a data mix, using hash thresholds.

Each document gets a sampling hash (`draw`) from its id and text. A source is repeated in full as
many times as fit in its target, and documents whose hash is below a threshold get one extra copy.
The threshold comes from a histogram of word counts over the hash's leading bits. Only the bucket
that exhausts the budget is refined, using the next bits, until it contains a single hash value.
Documents are therefore never sorted or shuffled, and each task emits a bounded number of histogram
buckets per source, regardless of the source's size.

All budgets use the same hashes, so smaller mixes are subsets of larger ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.llm.text import sanitize_text, split_on_whitespace
from claimworks.llm.workspace import Materializer, workspace
from claimworks.operators.keys import assign_keys
from claimworks.operators.rows import union_all
from claimworks.operators.skew import skew_join
from claimworks.sources.storage import scratch_folder, store

Weights = Sequence[float] | Mapping[str | None, float]

# The sampling hash has enough bits for exactly five histogram levels.
BUCKET_BITS = 12
_SAMPLE_HASH_BITS = 60

_BUDGET_KEYS = ["source_key", "share"]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a corpus at one or more word budgets.

    `thresholds` has one row per source and `share`, with its `source_size` and `target` in words,
    the number of full `passes`, and the hash `threshold` below which a document gets an extra copy.
    """

    sizes: DataFrame
    thresholds: DataFrame
    shares: Sequence[float]
    seed: int

    def allotment(self, share: float) -> DataFrame:
        """Return `(doc_id, size, source_size, target, taken, copies, source)` for each corpus row.

        `taken` is the number of words the document contributes to the mix: `size * copies`.
        """
        return self._with_copies(self.sizes, share).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def documents(self, docs: DataFrame, share: float) -> DataFrame:
        """Return the sampled rows with all their columns, each repeated once per copy."""
        rows = docs.select(F.struct("*").alias("row"), *_sampling_columns(self.seed))
        repeated = F.inline(F.array_repeat("row", F.col("copies").cast("int")))
        return self._with_copies(rows, share).select(repeated)

    def _with_copies(self, rows: DataFrame, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(
                f"the mix was planned for the shares {self.shares}, not for {share}"
            )
        thresholds = self.thresholds.filter(F.col("share") == share)
        copies = F.expr("IF(size > 0, passes + int(draw < threshold), 0)")
        return skew_join(rows, thresholds, "source_key", "draw").withColumn(
            "copies", copies
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    shares: Sequence[float] = (1.0,),
    max_repeats: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` for each budget in `shares`, given as fractions of the total word count.

    `docs` must also have a `source` column. `weights` is either a mapping by source, where missing
    sources default to 0, or a list that is cycled over the sources in code point order. Null is
    treated as a separate source and sorts last. Each target is capped at `max_repeats` times the
    source's size; the excess is redistributed by weight while any source is below its cap.

    Documents are never split, so a source misses its target by at most half of its longest
    document. A document is excluded if the overshoot with it equals the shortfall without it. Null
    or blank texts have size 0 and are never sampled. Rows with the same id and text are sampled as
    one document and get the same number of copies. The result does not depend on partitioning, and
    empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not shares
        or min(*weight_values, *shares) < 0
        or max_repeats < 1
    ):
        raise ValueError(
            "give weights and shares of 0 or more, and allow one repeat or more"
        )
    spark, shares = docs.sparkSession, sorted(set(map(float, shares)))
    folder = scratch_folder(spark, "mix")
    sizes = store(
        docs.select(F.col("doc_id").cast("long"), *_sampling_columns(seed)),
        folder,
        "sizes",
    )
    with workspace(spark, "mix") as keep:
        totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        sources = _with_weights(keep(totals), weights)
        targets = keep(
            union_all(_with_targets(sources, share, max_repeats) for share in shares)
        )
        thresholds = targets.join(
            _compute_thresholds(sizes, targets, keep), _BUDGET_KEYS, "left"
        ).selectExpr(
            *_BUDGET_KEYS,
            "IF(source_key = '~', NULL, substring(source_key, 2)) AS source",
            "source_size",
            "target",
            "passes",
            "coalesce(threshold, 0) AS threshold",
        )
        return MixPlan(sizes, store(thresholds, folder, "thresholds"), shares, seed)


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the source sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("~"))


def _sampling_columns(seed: int) -> list[Column]:
    doc_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text")
    return alias_columns(
        source_key=_source_key(F.col("source")),
        size=F.size(split_on_whitespace(sanitize_text("text"))).cast("long"),
        draw=F.shiftrightunsigned(doc_hash, 64 - _SAMPLE_HASH_BITS),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.array(*(_source_key(F.lit(source)) for source in weights))
        weight_map = F.map_from_arrays(
            keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.zeroifnull(F.try_element_at(weight_map, "source_key"))
        )
    cycled_weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    return assign_keys(sources, ["source_key"], "rank").withColumn(
        "weight", cycled_weight
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Compute each source's `target`, split into full `passes` and remaining words (`lacking`).

    Uses water-filling: raise the words per unit of weight until no more sources reach their cap.
    Each iteration is a single aggregation, so this scales to any number of sources.
    """
    max_words = F.col("source_size") * max_repeats
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (share * total_words - capped_words) / uncapped_weight
            <= words_per_weight
        ):
            break
        words_per_weight = (share * total_words - capped_words) / uncapped_weight
    target = F.least(weight * words_per_weight, max_words.cast("double"))
    return (
        sources.select(
            "source_key",
            "source_size",
            *alias_columns(share=F.lit(share), target=target),
        )
        .withColumn(
            "passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
        )
        .withColumn("lacking", F.expr("target - passes * source_size"))
    )


def _compute_thresholds(
    sizes: DataFrame, targets: DataFrame, keep: Materializer
) -> DataFrame:
    """Return `(source_key, share, threshold)` for budgets that need a partial pass."""
    budgets = targets.filter("lacking > 0").selectExpr(
        *_BUDGET_KEYS, "lacking", "0L AS parent"
    )
    candidates = sizes.filter("size > 0").select("source_key", "size", "draw")
    resolved = []
    for shift in range(_SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucketed = candidates.withColumn("bucket", F.shiftright("draw", shift))
        boundaries = keep(_find_boundary_buckets(bucketed, budgets))
        resolved.append(boundaries.filter("lowest = highest"))
        unresolved = boundaries.filter("lowest < highest")
        if unresolved.isEmpty():
            break
        budgets = unresolved.selectExpr(*_BUDGET_KEYS, "lacking", "bucket AS parent")
        buckets = keep(unresolved.select("source_key", "bucket").distinct())
        candidates = keep(
            skew_join(bucketed, buckets, ["bucket", "source_key"], "draw")
        )
    return union_all(resolved).selectExpr(
        *_BUDGET_KEYS, "lowest + int(2 * lacking > words) AS threshold"
    )


def _find_boundary_buckets(bucketed: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the bucket that exhausts each budget, and the words still needed from it (`lacking`)."""
    histogram = (
        bucketed.groupBy("source_key", "bucket")
        .agg(
            *alias_columns(
                words=F.sum("size"), lowest=F.min("draw"), highest=F.max("draw")
            )
        )
        .withColumn("parent", F.shiftright("bucket", BUCKET_BITS))
    )
    # Each window partition has at most `2 ** BUCKET_BITS` rows.
    bucket_window = Window.partitionBy("source_key", "parent").orderBy("bucket")
    return (
        histogram.withColumn(
            "before", F.sum("words").over(bucket_window) - F.col("words")
        )
        .join(budgets, ["source_key", "parent"])
        .filter("before < lacking AND lacking <= before + words")
        .selectExpr(
            *_BUDGET_KEYS,
            "bucket",
            "words",
            "lowest",
            "highest",
            "lacking - before AS lacking",
        )
    )
