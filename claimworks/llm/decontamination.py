"""Benchmark contamination detection using only built-in Spark functions.

An item has leaked into a document if the document contains a given fraction of the item's shingles.
Jaccard similarity is unsuitable because it tends to zero as the document grows. Instead, items are
partitioned by size (Zhu et al., 2016), each partition's upper bound determines its MinHash
signature length, and documents are searched for the signature values (Koslicki and Zabeti, 2019).
Candidates are then verified against the exact shingles. Items shorter than a shingle get one
partition per word count, with that count as the shingle width.

The unit of search is a variant (the `wording` column): either an item's full content or a template
that it shares with many other items. Each variant is searched for once and represents all items
that share it. This avoids a document-by-item join explosion for duplicates and templates.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and layout.
In scripts written without spaces, each character is a word. Items and documents with no words or
null text never match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.llm.text import sanitize_text, row_key, sliding_windows
from claimworks.llm.workspace import Materializer, workspace
from claimworks.operators.rows import broadcast_if_small
from claimworks.operators.skew import skew_join
from claimworks.sources.storage import scratch_folder, store

# Thai and Lao, Burmese, Khmer, Japanese kana, and Chinese characters.
_UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿\x{20000}-\x{3FFFF}"
_LETTER = r"\p{L}\p{M}\p{N}"
_WORD = f"[{_LETTER}&&[^{_UNSPACED_SCRIPTS}]]+|[{_LETTER}]"

# Require multiple signature hits so that a single common phrase does not produce a candidate.
_MIN_HITS = 2

# A shingle shared by more than this many items is part of a template, such as a standard question.
# Each higher power of this number defines a nested, more widely shared template.
_TEMPLATE_ITEMS = 8

_MAX_BROADCAST_VALUES = 2_000_000


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for containment-based leak detection.

    `threshold` is the minimum fraction of an item's shingles that a document must contain. A
    `miss_chance` above 0 shortens the signatures of large items, and bounds the false negative
    probability for each of their leaks.
    """

    threshold: float = 0.5
    shingle_words: int = 5
    miss_chance: float = 0.0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 <= self.miss_chance < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and the miss chance in [0, 1)"
            )

    def needed(self, size: Column) -> Column:
        """Return the required number of matching shingles, `ceil(threshold * size)`."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return F.ceil(size.cast("long") * ratio.numerator / ratio.denominator)

    def signature_length(self, size: Column, is_fair_draw: Column) -> Column:
        """Return the signature length for the size partition that contains `size`.

        Each partition's upper bound is a power of two. The length is the number of shingles a match
        may lack plus `_MIN_HITS`; `miss_chance` can reduce it for unbiased samples (`is_fair_draw`).
        """
        upper_bound = F.pow(F.lit(2), F.ceil(F.log2(size))).cast("long")
        lossless_length = upper_bound - self.needed(upper_bound) + _MIN_HITS
        if not self.miss_chance:
            return lossless_length
        sampled_length = next(
            n for n in count(_MIN_HITS) if self._chance_to_miss(n) <= self.miss_chance
        )
        return F.least(lossless_length, F.when(is_fair_draw, sampled_length))

    def _chance_to_miss(self, length: int) -> float:
        p_hit, p_miss = self.threshold, 1 - self.threshold
        return sum(
            math.comb(length, n) * p_hit**n * p_miss ** (length - n)
            for n in range(_MIN_HITS)
        )


@dataclass(frozen=True)
class ContaminationMatches:
    """The variants matched in each document, and the items that each variant represents.

    `matches` has columns `(doc, wording, held, held_before)`. `held` counts the variant's shingles
    found in the document, and `held_before` counts those that belong to a more widely shared
    template. `members` has columns `(wording, item_id, size, needed, is_own)`. A member has leaked
    if `held_before < needed <= held`, which is true for at most one variant per item and document.
    """

    matches: DataFrame
    members: DataFrame

    def pairs(self) -> DataFrame:
        """Return `(doc_id, item_id)` for every leak. Templates can make the result very large."""
        joined_df = skew_join(self.matches, self.members, "wording", "doc")
        leaked_df = joined_df.filter("held_before < needed AND needed <= held")
        return leaked_df.select(F.col("doc.id").alias("doc_id"), "item_id")


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return `(doc_id, contaminated, containment, closest_item, n_items, item_ids)` per row.

    `items` must have `item_id` and `text` columns. `n_items` counts the item rows that leaked into
    the document. `closest_item` is the one with the highest `containment`, with ties broken by
    lowest id. `item_ids` is the sorted list of leaked items, excluding those matched by a template
    alone and deduplicated to the lowest id; use `find_leaks` for the full set. Items with a null id
    are counted but not listed.

    Rows of `docs` are evaluated independently, even with null or duplicate ids. Empty `docs`
    returns no rows, and empty `items` flags nothing.
    """
    leaks = find_leaks(docs, items, containment)
    smallest_item = F.expr(
        "min(struct(size, item_id IS NULL AS nameless, item_id)) AS smallest"
    )
    # The collected list is bounded: a variant has no more distinct `needed` values than shingles.
    variant_stats_df = (
        leaks.members.groupBy("wording", "is_own", "needed")
        .agg(F.count("*").alias("items"), smallest_item)
        .groupBy("wording", "is_own")
        .agg(
            *alias_columns(
                needs=F.collect_list(F.struct("needed", "items")),
                smallest=F.min("smallest"),
            )
        )
    )
    leak_counts_sql = (
        "filter(needs, need -> held_before < need.needed AND need.needed <= held).items"
    )
    doc_stats_df = (
        skew_join(leaks.matches, variant_stats_df, "wording", "doc")
        .selectExpr(
            "*",
            "smallest.*",
            f"aggregate({leak_counts_sql}, 0L, (sum, n) -> sum + n) AS items",
        )
        .groupBy("doc")
        .agg(
            F.expr("max(held / size) AS containment"),
            F.expr(
                "min_by(item_id, struct(-held / size, nameless, item_id)) AS closest_item"
            ),
            F.expr("sum(items) AS n_items"),
            F.expr(
                "sort_array(collect_set(IF(is_own AND items > 0, item_id, NULL))) AS item_ids"
            ),
        )
    )
    flagged_df = docs.select(row_key(docs).alias("doc")).join(
        doc_stats_df, "doc", "left"
    )
    return flagged_df.select(
        *alias_columns(
            doc_id="doc.id",
            contaminated=F.isnotnull("containment"),
            containment=F.zeroifnull("containment"),
            closest_item="closest_item",
            n_items=F.zeroifnull("n_items"),
            item_ids=F.coalesce("item_ids", F.array()),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, keeping all columns."""
    leaks_df = broadcast_if_small(
        find_leaks(docs, items, containment).matches.select("doc")
    )
    return docs.join(leaks_df, row_key(docs) == leaks_df["doc"], "left_anti")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> ContaminationMatches:
    """Every leak of `items` into `docs`, in tables under `spark.checkpoint.dir`."""
    spark = docs.sparkSession
    width = containment.shingle_words
    keyed_df = docs.select(row_key(docs).alias("doc"), "text")
    with workspace(spark, "leaks") as keep:
        items = keep(
            items.select(F.col("item_id").cast("long"), _extract_words())
            .filter("size(words) > 0")
            .withColumn("item", F.md5(F.array_join("words", " ")))
        )
        lengths = (
            items.select(F.least(F.size("words"), F.lit(width))).distinct().collect()
        )
        widths = sorted(length for (length,) in lengths) or [width]
        item_variants_df = keep(_build_item_variants(items, containment, keep))
        variants_df = keep(
            item_variants_df.groupBy("wording", "shingles", "added").agg(
                F.min("needed").alias("needed")
            )
        )
        candidates_df = keep(
            _candidates(
                keyed_df, keep(_build_signatures(variants_df, containment)), widths
            )
        )
        matches_df = _verify_candidates(
            keyed_df, variants_df, candidates_df, widths, keep
        )
        members_df = skew_join(
            items.select("item", "item_id"), item_variants_df, "item", "item_id"
        ).select("wording", "item_id", "size", "needed", "is_own")
        folder = scratch_folder(spark, "leaks")
        return ContaminationMatches(
            store(matches_df, folder, "matches"), store(members_df, folder, "members")
        )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(sanitize_text("text")), F.lit(_WORD), 0).alias(
        "words"
    )


def _build_shingles(words_df: DataFrame, key: str, widths: Sequence[int]) -> DataFrame:
    """Explode `words` into shingles of each width in `widths`, which must be sorted ascending.

    A text shorter than the shingle width yields a single shingle.
    """
    windows = sliding_windows(F.col("words"), widths[-1], shortest=widths[0])
    shingles = [
        F.concat_ws(" ", *(f"window.{n}" for n in range(width))) for width in widths
    ]
    shingle = shingles[0] if len(widths) == 1 else F.explode(F.array(*shingles))
    exploded_df = words_df.select(key, F.explode(windows).alias("window"))
    return exploded_df.select(key, shingle.alias("shingle"))


def _build_item_variants(
    items: DataFrame, containment: ContainmentConfig, keep: Materializer
) -> DataFrame:
    """Return one row per distinct item and variant with enough shingles to meet the threshold.

    The first `added` entries of a variant's `shingles` are those absent from the next template
    level, sorted by hash. `size` and `needed` refer to the whole item.
    """
    shingles = _build_shingles(items, "item", [containment.shingle_words]).distinct()
    templates_df = keep(
        shingles.groupBy("shingle")
        .agg(F.floor(F.log(float(_TEMPLATE_ITEMS), F.count("*") - 0.5)).alias("level"))
        .filter("level > 0")
    )
    entry = F.struct(
        F.zeroifnull("level").alias("level"), F.xxhash64("shingle"), "shingle"
    )
    return (
        skew_join(shingles, templates_df, "shingle", "item", "left")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(entry)).alias("ranked"))
        .withColumn("level", F.explode(F.array_distinct("ranked.level")))
        .selectExpr(
            "item",
            "size(ranked) AS size",
            "level = 0 AS is_own",
            "filter(ranked, one -> one.level >= level).shingle AS shingles",
            "size(filter(ranked, one -> one.level = level)) AS added",
        )
        .withColumn("needed", containment.needed(F.col("size")))
        .filter("size(shingles) >= needed")
        .withColumn("wording", F.md5(F.array_join("shingles", ",")))
    )


def _build_signatures(
    variants_df: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    """Return `(wording, min_hits, value)` for the smallest hashes of each variant's added shingles.

    A document with none of the added shingles matches the variant no better than its template.
    """
    size, added = F.size("shingles"), F.col("added")
    length = F.least(
        added, containment.signature_length(size, is_fair_draw=added == size)
    )
    min_hits = F.least(
        F.greatest(F.col("needed") - (size - added), F.lit(1)), F.lit(_MIN_HITS)
    )
    return variants_df.select(
        "wording",
        *alias_columns(
            min_hits=min_hits,
            shingle=F.explode(F.slice("shingles", 1, length.cast("int"))),
        ),
    ).select("wording", "min_hits", F.xxhash64("shingle").alias("value"))


def _candidates(
    docs: DataFrame, signatures: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the `(doc, wording)` pairs with at least `min_hits` matching signature values.

    If the signatures are too large to broadcast, use a skew join that salts frequent shingles.
    """
    shingles = _build_shingles(docs.select("doc", _extract_words()), "doc", widths)
    hashes_df = shingles.select("doc", F.xxhash64("shingle").alias("value"))
    if signatures.count() <= _MAX_BROADCAST_VALUES:
        matched_df = hashes_df.join(F.broadcast(signatures), "value")
    else:
        matched_df = skew_join(hashes_df, signatures, "value", "doc")
    return (
        matched_df.groupBy("doc", "wording", "min_hits")
        .agg(F.size(F.collect_set("value")).alias("hits"))
        .filter("hits >= min_hits")
        .select("doc", "wording")
    )


def _verify_candidates(
    docs: DataFrame,
    variants_df: DataFrame,
    candidates_df: DataFrame,
    widths: Sequence[int],
    keep: Materializer,
) -> DataFrame:
    """Filter candidates by exact shingle overlap to produce `ContaminationMatches.matches`."""
    candidate_docs = docs.join(
        broadcast_if_small(candidates_df.select("doc")), "doc", "left_semi"
    )
    candidate_variants_df = variants_df.join(
        candidates_df.select("wording").distinct(), "wording"
    )
    doc_shingles = _prefilter_shingles(
        candidate_variants_df,
        _build_shingles(candidate_docs.select("doc", _extract_words()), "doc", widths),
        keep,
    )
    variant_shingles = skew_join(
        candidates_df, variants_df, "wording", "doc"
    ).selectExpr(
        "doc", "wording", "needed", "added", "posexplode(shingles) AS (place, shingle)"
    )
    return (
        variant_shingles.join(doc_shingles, ["doc", "shingle"], "left_semi")
        .groupBy("doc", "wording", "needed")
        .agg(
            *alias_columns(
                held=F.count("*"), held_before=F.expr("count_if(place >= added)")
            )
        )
        .filter("held >= needed")
        .drop("needed")
    )


def _prefilter_shingles(
    variants_df: DataFrame, shingles: DataFrame, keep: Materializer
) -> DataFrame:
    """Drop shingles absent from all variants before the shuffle, if the hashes can be broadcast."""
    exploded_df = variants_df.select(F.explode("shingles").alias("shingle"))
    hashes_df = keep(exploded_df.select(F.xxhash64("shingle").alias("value")))
    if hashes_df.count() > _MAX_BROADCAST_VALUES:
        return shingles
    return shingles.join(
        F.broadcast(hashes_df), F.xxhash64("shingle") == F.col("value"), "left_semi"
    )
