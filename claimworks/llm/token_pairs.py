"""Count aligned token id pairs across a corpus and score each text's links by pair frequency.

Both public functions take the result of `align_tokens` with the `pairs` and `pair_links` outputs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.llm.chunks import sizes_to_offsets, sum_per_row
from claimworks.llm.token_alignment import ID_BITS
from claimworks.llm.workspace import SMALL_BATCH_CONF, workspace
from claimworks.operators.skew import skew_join
from claimworks.session import default_settings
from claimworks.sources.storage import checkpoint

# At 17 bytes per pair, this caps the broadcast at 51 MB.
MAX_BROADCAST_PAIRS = 3_000_000

_MAX_BUFFERED_PAIRS = 4_000_000


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return `(pair, a_id, b_id, documents, is_best)` for every linked id pair.

    `documents` counts the rows containing the pair, including duplicate rows. `is_best` marks the
    pairs with the highest count for their A id, including ties. Empty input returns no rows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush_counts() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(buffer), return_counts=True)
            buffer.clear()
            return pa.record_batch({"pair": pairs, "documents": counts})

        buffer = []
        for batch in batches:
            buffer.append(batch["pairs"].flatten().to_numpy())
            if sum(map(len, buffer)) >= _MAX_BUFFERED_PAIRS:
                yield flush_counts()
        if buffer:
            yield flush_counts()

    # Each window partition is bounded by B's vocabulary size.
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return (
        aligned.select("pairs")
        .mapInArrow(count_partition, "pair long, documents long")
        .groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .selectExpr(
            "pair",
            f"int(shiftright(pair, {ID_BITS})) AS a_id",
            f"int(pair % {1 << ID_BITS}) AS b_id",
            "documents",
        )
        .withColumn("is_best", F.col("documents") == max_count)
    )


def rate_links(aligned: DataFrame) -> DataFrame:
    """Score each row's links, replacing `pairs` and `pair_links` with `n_best` and `count_sum`.

    `n_best` counts the links whose pair is marked `is_best`, and `count_sum` sums the `documents`
    count of each link's pair. Both are 0 for rows without links. Pair counts are broadcast if there
    are at most `MAX_BROADCAST_PAIRS`; otherwise they are joined, with hot keys salted.
    """
    spark = aligned.sparkSession
    passthrough = F.struct(
        *(name for name in aligned.columns if name not in ("pairs", "pair_links"))
    )
    row_id = F.monotonically_increasing_id()
    with workspace(spark, "token-pairs") as materialize, default_settings(
        spark, SMALL_BATCH_CONF
    ):
        rows = materialize(
            aligned.select(
                *alias_columns(row=row_id, carried=passthrough), "pairs", "pair_links"
            )
        )
        counts = materialize(count_pairs(rows).select("pair", "documents", "is_best"))
        rate_fn = (
            _rate_with_broadcast
            if counts.count() <= MAX_BROADCAST_PAIRS
            else _rate_with_join
        )
        return checkpoint(
            rate_fn(rows, counts).select("carried.*", "n_best", "count_sum")
        )


def _rate_with_broadcast(rows: DataFrame, counts: DataFrame) -> DataFrame:
    columns = [column.to_numpy() for column in counts.toArrow().sort_by("pair").columns]
    broadcast_counts = rows.sparkSession.sparkContext.broadcast(columns)

    @F.arrow_udf("n_best long, count_sum long")
    def rate_batch(pairs: pa.Array, pair_links: pa.Array) -> pa.Array:
        sorted_pairs, doc_counts, is_best = broadcast_counts.value
        encoded = pairs.flatten().dictionary_encode()
        link_counts = pair_links.flatten().to_numpy()
        indices = np.searchsorted(sorted_pairs, encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        offsets = sizes_to_offsets(pc.list_value_length(pairs).to_numpy())
        sums = [
            sum_per_row(link_counts * values[indices], offsets)
            for values in (is_best, doc_counts)
        ]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    rated = rows.select("carried", rate_batch("pairs", "pair_links").alias("rating"))
    return rated.select("carried", "rating.*")


def _rate_with_join(rows: DataFrame, counts: DataFrame) -> DataFrame:
    links = rows.selectExpr(
        "row", "inline(arrays_zip(pairs, pair_links)) AS (pair, links)"
    )
    sums = (
        skew_join(links, counts, "pair", "row")
        .groupBy("row")
        .agg(
            F.expr("sum(IF(is_best, links, 0)) AS n_best"),
            F.expr("sum(links * documents) AS count_sum"),
        )
    )
    rated = rows.select("row", "carried").join(sums, "row", "left")
    return rated.fillna(0, ["n_best", "count_sum"])
