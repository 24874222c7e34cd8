"""Near-duplicate clustering using bottom-k MinHash sketches with one hash function (Broder, 1997).

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. An inverted index on sketch values finds overlapping documents. Posting lists that share their
   most representative document, the pivot, form one candidate group.
3. Tasks compare documents within bounded tiles of a candidate group: the union sketch estimates
   the similarity, and the full sets verify it. A tile emits only the edges that merge components,
   not every matching pair.
4. A group that is too large for one tile is split into blocks, and each block is compared with the
   next. This connects large clusters of near duplicates in linear time.
5. Outliers (documents outside the large clusters) are compared with all other blocks if they
   overlap enough with other components to have a match there. The same filter limits comparisons
   between large clusters.
6. Groups with many outliers, as with templated text, are first split into short posting lists by
   signatures that have no false negatives; see `part_signatures`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.llm.chunks import list_column, map_chunks, sizes_to_offsets
from claimworks.llm.part_signatures import build_signature_index
from claimworks.llm.sketches import (
    SimilarityConfig,
    merge_similar,
    shingle_sets,
    shingles_in_order,
)
from claimworks.llm.text import (
    has_duplicate_ids,
    deduplicate_texts_by_id,
    sanitize_text,
)
from claimworks.llm.workspace import Materializer, join_group_summary, workspace
from claimworks.operators.graph import connected_components
from claimworks.operators.keys import assign_keys
from claimworks.operators.rows import broadcast_if_small, union_all
from claimworks.operators.skew import skew_join, with_group_min_key
from claimworks.sources.storage import checkpoint

# Upper bounds on the average block size. A tile contains one or two blocks.
BLOCK_DOCUMENTS = 256
BLOCK_BYTES = 2 << 20


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return `(doc_id, n_shingles, component_id, kept)` per document.

    `component_id` is the smallest id in a connected component of similar documents, and that
    document is marked `kept`. The similarity threshold is inclusive. Null texts and texts without
    words have no shingles and never match. Rows with a null id are dropped, and for duplicate ids
    the greatest text is used. Empty input returns no rows.
    """
    with workspace(docs.sparkSession, "near-duplicates") as keep:
        docs = deduplicate_texts_by_id(docs)
        sketches = keep(
            _build_sketches(docs, similarity.shingle_words, similarity.sketch_size)
        )
        representatives = keep(
            sketches.where("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(
                *alias_columns(
                    doc_id=F.min("doc_id"),
                    bytes=F.max("bytes"),
                    sketch=F.first("sketch"),
                )
            )
        )
        members = keep(_find_candidate_groups(representatives, similarity, keep))
        components = _find_connected_components(docs, members, similarity, keep)

        canonical_ids = with_group_min_key(
            components, ["component"], "doc_id", "leader", "size"
        )
        fingerprint_lookup = representatives.join(
            canonical_ids, "doc_id", "left"
        ).select("fingerprint", F.coalesce("leader", "doc_id").alias("leader"))
        component_id = F.coalesce("leader", "doc_id")
        return checkpoint(
            skew_join(
                sketches, fingerprint_lookup, "fingerprint", "doc_id", "left"
            ).select(
                "doc_id",
                "n_shingles",
                *alias_columns(
                    component_id=component_id, kept=component_id == F.col("doc_id")
                ),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the canonical document of each near-duplicate cluster, with all its columns.

    Rows with a null id pass through unchanged. Different texts with the same id are treated as
    separate documents, ordered by SHA-256. Rows with the same id and text are deduplicated.
    Empty input returns no rows.
    """
    if not has_duplicate_ids(docs):
        return _deduplicate_rows(docs, similarity)
    key_columns = alias_columns(
        given_id="doc_id", digest=F.sha2(sanitize_text("text"), 256)
    )
    rows = docs.where("doc_id IS NOT NULL").select(
        *key_columns, F.struct("*").alias("row")
    )
    dedup_keys = ["given_id", "digest"]
    renumbered = assign_keys(rows.dropDuplicates(dedup_keys), dedup_keys, "doc_id")
    deduplicated = _deduplicate_rows(
        renumbered.select("doc_id", "row.text", "row"), similarity
    )
    return deduplicated.select("row.*").union(docs.where("doc_id IS NULL"))


def _deduplicate_rows(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    duplicates = (
        group_near_duplicates(docs, similarity)
        .where("NOT kept")
        .select("doc_id")
        .toDF("id")
    )
    return docs.join(
        broadcast_if_small(duplicates), docs["doc_id"] == duplicates["id"], "left_anti"
    )


def _build_sketches(docs: DataFrame, shingle_words: int, size: int) -> DataFrame:
    """Compute each document's bottom-k sketch (k = `size`) and a fingerprint of its shingle set."""

    def sketch_chunk(chunk: pa.RecordBatch) -> dict:
        doc_shingles = shingle_sets(chunk["text"], shingle_words)
        sketches = [hashes[:size] for hashes in doc_shingles]
        return {
            "doc_id": chunk["doc_id"],
            "bytes": chunk["bytes"],
            "n_shingles": [len(hashes) for hashes in doc_shingles],
            "fingerprint": [
                xxhash.xxh3_128_hexdigest(hashes) for hashes in doc_shingles
            ],
            "sketch": list_column(
                np.concatenate(sketches), sizes_to_offsets(list(map(len, sketches)))
            ),
        }

    schema = "doc_id long, bytes int, n_shingles long, fingerprint string, sketch array<long>"
    return map_chunks(
        docs.withColumn("bytes", F.octet_length("text")), sketch_chunk, schema
    )


def _build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's distinct `shingles` in order of first occurrence."""

    def shingle_chunk(chunk: pa.RecordBatch) -> dict:
        doc_shingles = [
            pd.unique(hashes)
            for hashes in shingles_in_order(chunk["text"], shingle_words)
        ]
        sizes = [len(hashes) for hashes in doc_shingles]
        shingles = list_column(np.concatenate(doc_shingles), sizes_to_offsets(sizes))
        return {"doc_id": chunk["doc_id"], "n_shingles": sizes, "shingles": shingles}

    return map_chunks(
        docs, shingle_chunk, "doc_id long, n_shingles long, shingles array<long>"
    )


def _find_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig, keep: Materializer
) -> DataFrame:
    """Return `(pivot, doc_id, bytes)`, where any pair that passes the sketch estimate shares a pivot.

    Matching sketches share most of their values, so each can omit its most frequent ones from the
    index (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Common phrases and boilerplate
    then generate no candidates, and documents with mostly unique text are not indexed at all.
    """
    max_skipped = F.ceil(F.size("sketch") * similarity.least_estimate).cast("int") - 1
    postings = sketches.select("doc_id", F.explode("sketch").alias("value"))
    shared_values = keep(postings.groupBy("value").count().where("count > 1"))
    values_by_frequency = F.sort_array(F.collect_list(F.struct("count", "value")))
    prefix_index = keep(
        skew_join(postings, shared_values, "value", "doc_id")
        .groupBy("doc_id")
        .agg(*alias_columns(values=values_by_frequency, typicality=F.sum("count")))
        .join(
            sketches.select("doc_id", "bytes", max_skipped.alias("may_skip")), "doc_id"
        )
        .select(
            "doc_id",
            "bytes",
            "typicality",
            F.inline(
                F.slice("values", 1, F.expr("greatest(size(values) - may_skip, 0)"))
            ),
        )
    )
    pivots = (
        prefix_index.groupBy("value")
        .agg(
            *alias_columns(
                pivot=F.max(F.struct("typicality", "doc_id"))["doc_id"],
                size=F.count("*"),
            )
        )
        .where("size > 1")
    )
    return (
        skew_join(prefix_index, pivots, "value", "doc_id")
        .select("pivot", "doc_id", "bytes")
        .distinct()
    )


def _find_connected_components(
    docs: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return `(doc_id, component)` for the members that have a near duplicate."""
    docs = keep(_get_member_texts(docs, members))
    member_blocks = keep(
        _assign_blocks(
            members.withColumn("component", F.col("doc_id")), ["pivot"], keep
        )
    )
    # Two blocks fit in one tile. With more, each block is paired with the next in a ring.
    ring_tiles = F.expr("if(blocks > 2, array(block, (block + 1) % blocks), array(0))")
    edges = keep(
        _link_tiles(
            docs, member_blocks.withColumn("tile", F.explode(ring_tiles)), similarity
        )
    )
    components = connected_components(edges).select(
        F.col("node").alias("doc_id"), "component"
    )

    large_groups = member_blocks.where("blocks > 3").select("pivot", "doc_id", "bytes")
    if large_groups.isEmpty():
        return components
    labeled_members = large_groups.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    remaining_edges = _find_remaining_edges(docs, labeled_members, similarity, keep)
    merged = connected_components(edges.unionByName(remaining_edges))
    return merged.select(F.col("node").alias("doc_id"), "component")


def _get_member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    return docs.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )


def _estimate_block_count() -> Column:
    return F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("bytes") / BLOCK_BYTES)


def _assign_blocks(
    members: DataFrame, keys: list[str], keep: Materializer
) -> DataFrame:
    """Add each group's required number of `blocks` and hash each member to a `block`."""
    block_count = F.least(F.ceil(_estimate_block_count()), F.count("*"))
    large_groups = (
        members.groupBy(*keys).agg(block_count.alias("blocks")).where("blocks > 1")
    )
    with_counts = join_group_summary(members, large_groups, keys, keep, "left").fillna(
        1, "blocks"
    )
    return with_counts.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))


def _link_tiles(
    docs: DataFrame, tiled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare documents within each tile and return `(source, target)` edges that merge components."""

    def find_edges(tile: pa.Table) -> pa.Table:
        original = tile["component"].to_numpy()
        doc_shingles = shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        merged = merge_similar(doc_shingles, original, similarity)
        return pa.table(
            {
                "source": merged[merged != original],
                "target": original[merged != original],
            }
        )

    tile_docs = tiled.join(docs, "doc_id").select("pivot", "tile", "component", "text")
    return (
        tile_docs.groupBy("pivot", "tile")
        .applyInArrow(find_edges, "source long, target long")
        .distinct()
    )


def _find_remaining_edges(
    docs: DataFrame,
    large_groups: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Find edges that the ring pass may have missed by comparing only adjacent blocks.

    Outliers are processed first. A single outlier can contain nearly all the shingles of a large
    cluster, which would stop the overlap filter from pruning that cluster even if it shares too
    little with the other large clusters.
    """
    doc_shingles = keep(
        _build_shingle_sets(
            _get_member_texts(docs, large_groups), similarity.shingle_words
        )
    )
    with_sizes = keep(
        large_groups.join(doc_shingles.select("doc_id", "n_shingles"), "doc_id")
    )

    def prune_and_flag(members: DataFrame) -> DataFrame:
        filtered = _filter_by_overlap_bound(
            members.select(with_sizes.columns), doc_shingles, similarity, keep
        )
        return _flag_large_components(keep(filtered), keep)

    def find_outsider_edges(members: DataFrame, inside_col: str) -> DataFrame:
        tiles = _build_outsider_tiles(
            members.withColumn("inside", F.col(inside_col)), keep
        )
        return _link_tiles(docs, tiles, similarity)

    candidates, edges = prune_and_flag(with_sizes), []
    outlier_blocks = (
        candidates.where("NOT in_crowd")
        .groupBy("pivot")
        .agg(_estimate_block_count().alias("strays"))
    )
    fragmented_groups = keep(outlier_blocks.where("strays > 2"))
    if not fragmented_groups.isEmpty():
        members = candidates.select(with_sizes.columns)
        tiles, remaining = _split_by_signatures(
            members, fragmented_groups, doc_shingles, similarity, keep
        )
        edges.append(_link_tiles(docs, tiles, similarity))
        candidates = _flag_large_components(keep(remaining), keep)
    edges.append(find_outsider_edges(candidates, inside_col="in_crowd"))
    if not candidates.where("in_crowd AND NOT in_largest").isEmpty():
        edges.append(
            find_outsider_edges(
                prune_and_flag(candidates.where("in_crowd")), inside_col="in_largest"
            )
        )
    return union_all(edges)


def _split_by_signatures(
    members: DataFrame,
    groups: DataFrame,
    doc_shingles: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Split `groups` by signature, returning tiles of short posting lists and the remaining members.

    The remaining members belong to other candidate groups or to long posting lists. Overlapping
    `groups` are combined into a family so their signatures are computed once. A family is split
    only if that reduces the number of rows sent to tiles.
    """
    affected = keep(join_group_summary(members, groups, "pivot", keep))
    first_pivots = affected.groupBy("doc_id").agg(F.min("pivot").alias("first"))
    families = keep(
        affected.join(first_pivots, "doc_id")
        .groupBy("pivot")
        .agg(*alias_columns(family=F.min("first"), rows=F.sum(F.ceil("strays"))))
    )
    with_family = join_group_summary(affected, families, "pivot", keep)
    family_docs = keep(with_family.drop("pivot", "strays", "rows").distinct())
    postings = keep(
        build_signature_index(family_docs, doc_shingles, similarity, keep).join(
            family_docs, ["family", "doc_id"]
        )
    )

    size_aggs = alias_columns(
        filled=_estimate_block_count(),
        rows=F.count("*") * F.ceil(_estimate_block_count()),
    )
    list_sizes = keep(postings.groupBy("family", "signature").agg(*size_aggs))
    tile_count = F.expr("ceil(sum(if(filled > 1, 0, filled))) AS tiles")
    families_to_split = keep(
        union_all([families, list_sizes.withColumn("rows", -F.col("rows"))])
        .groupBy("family")
        .agg(F.sum("rows").alias("saved"), tile_count)
        .where("saved > 0")
    )
    long_lists = list_sizes.where("filled > 1").selectExpr(
        "signature", "signature AS pivot"
    )
    split_postings = join_group_summary(postings, families_to_split, "family", keep)
    split_postings = join_group_summary(
        split_postings, long_lists, "signature", keep, "left"
    )
    tiles = split_postings.where("pivot IS NULL").selectExpr(
        "family AS pivot", "pmod(signature, tiles) AS tile", "doc_id", "component"
    )
    replaced_pivots = families.join(families_to_split, "family").select("pivot")
    unsplit = join_group_summary(members, replaced_pivots, "pivot", keep, "left_anti")
    return tiles.distinct(), unsplit.union(
        split_postings.where("pivot IS NOT NULL").select(unsplit.columns)
    )


def _filter_by_overlap_bound(
    members: DataFrame,
    doc_shingles: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Keep members that share enough shingles with other components to have a possible match.

    The upper bound assumes that all those shingles are shared with the smallest set in the group.
    """
    postings = doc_shingles.join(
        members.select("doc_id", "component").distinct(), "doc_id"
    ).select("doc_id", "component", F.explode("shingles").alias("value"))
    shared_shingles = keep(
        postings.groupBy("value")
        .agg((F.min("component") < F.max("component")).alias("is_common"))
        .where("is_common")
        .select("value")
    )
    overlap_counts = (
        skew_join(postings, shared_shingles, "value", "doc_id")
        .groupBy("doc_id")
        .count()
    )
    min_sizes = members.groupBy("pivot").agg(F.min("n_shingles").alias("smallest"))
    max_overlap = F.col("count")
    return (
        join_group_summary(members, min_sizes, "pivot", keep)
        .join(overlap_counts, "doc_id")
        .where(
            similarity.is_met(
                max_overlap, F.col("n_shingles") + F.greatest("smallest", max_overlap)
            )
        )
        .select(*members.columns)
    )


def _flag_large_components(members: DataFrame, keep: Materializer) -> DataFrame:
    """Flag members of each group's largest component (`in_largest`) and of any large one (`in_crowd`).

    A component counts as large if it is the largest in its group or exceeds one block.
    """
    sizes = members.groupBy("pivot", "component").agg(
        _estimate_block_count().alias("filled")
    )
    largest = sizes.groupBy("pivot").agg(
        *alias_columns(
            component=F.max(F.struct("filled", "component"))["component"],
            first=F.lit(True),
        )
    )
    large_components = (
        union_all([largest, sizes.where("filled > 1")])
        .groupBy("pivot", "component")
        .agg(*alias_columns(in_largest=F.count("first") > 0, in_crowd=F.lit(True)))
    )
    flagged = join_group_summary(
        members, large_components, ["component", "pivot"], keep, "left"
    )
    return keep(flagged.fillna(False, ["in_largest", "in_crowd"]))


def _build_outsider_tiles(members: DataFrame, keep: Materializer) -> DataFrame:
    """Build tiles that pair each block of members not flagged `inside` with every block in its group."""
    member_blocks = keep(_assign_blocks(members, ["pivot", "inside"], keep))
    block_counts = member_blocks.groupBy("pivot").agg(
        F.expr("max(if(inside, 0, blocks)) AS outer_blocks"),
        F.expr("max(if(inside, blocks, 0)) AS inner_blocks"),
    )
    # Outer blocks are numbered first. Inner blocks do not need to be compared with each other.
    return (
        join_group_summary(
            member_blocks, block_counts.where("outer_blocks > 0"), "pivot", keep
        )
        .selectExpr(
            "*",
            "block + if(inside, outer_blocks, 0) AS own",
            "explode(sequence(0, outer_blocks + if(inside, 0, inner_blocks) - 1)) AS met",
        )
        .withColumn(
            "tile", F.shiftleft(F.least("own", "met"), 32) + F.greatest("own", "met")
        )
    )
