"""Filter overlap audit: documents and labelled texts removed by each filter in every ordering.

The filters that a document fails are encoded as a bitmask, which determines its outcome under any
ordering. Documents are counted once per mask, and all permutations are evaluated from those counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import ColumnOrName, as_column, alias_columns
from claimworks.functions.parsing import literal_sql
from claimworks.llm.text_counts import compute_text_counts
from claimworks.llm.workspace import Materializer, workspace
from claimworks.operators.skew import skew_join
from claimworks.sources.storage import checkpoint

# Maps each filter's letter to the SQL predicate that is true when a document fails the filter.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}

# Seven filters already have 5,040 permutations.
_MAX_FILTERS = 7


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    group_col: ColumnOrName = "lang",
    filters: Mapping[str, str] = FILTERS,
) -> DataFrame:
    """Return document counts per `part`, `filter_order` and 1-based `step`, including zero counts.

    `part` is the value of `group_col`. Filter predicates can reference the counts from
    `compute_text_counts`, and `is_copy`, which is true if a row with a smaller id anywhere in the
    table has the same text. Each output row counts the group's documents that are:

    - `kept` after the step, and `removed` by it;
    - `redundant`: failing the step's filter, but already removed by an earlier step;
    - `unique_fails`: failing only the step's filter;
    - `good_lost` and `toxic_lost`: removed by the step, with a `quality` or `toxic` label of 1.

    `shapley` sums the filter's removals over all permutations, which equals its Shapley value times
    the number of permutations. A null text or group is treated as an empty string, and a null
    predicate result as a pass. Identical rows are each counted, but are not flagged as duplicates
    of each other. Rows with a null id are unlabelled and excluded from duplicate detection. A
    document with multiple labels counts once if any is 1. An empty input returns no rows.
    """
    if not 0 < len(filters) <= _MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise ValueError(
            f"give 1 to {_MAX_FILTERS} filters, each named by one character"
        )
    passthrough_cols = alias_columns(
        part=F.coalesce(as_column(group_col).cast("string"), F.lit("")),
        digest=F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)),
    )
    mask_sql = " + ".join(
        f"IF({predicate}, {1 << bit}, 0)"
        for bit, predicate in enumerate(filters.values())
    )
    with workspace(docs.sparkSession, "filter-audit") as materialize:
        metrics_df = _with_copies(
            materialize(compute_text_counts(docs, passthrough_cols)), materialize
        )
        masks_df = materialize(
            metrics_df.selectExpr("doc_id", "part", f"{mask_sql} AS failed")
        )
        mask_counts_df = checkpoint(_count_by_mask(masks_df, labels))
    return _evaluate_permutations(mask_counts_df, "".join(filters))


def _with_copies(counts_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Add `is_copy`, which flags rows whose text also appears under a smaller id.

    Partial aggregation and a salted join handle skew from large groups of duplicates.
    """
    duplicates_df = materialize(
        counts_df.groupBy("digest")
        .agg(*alias_columns(first_id=F.min("doc_id"), last_id=F.max("doc_id")))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    is_duplicate = F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))
    return skew_join(counts_df, duplicates_df, "digest", "doc_id", "left").withColumn(
        "is_copy", is_duplicate
    )


def _count_by_mask(masks_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Count total, `good` and `toxic` documents for each group and failure mask."""
    positive_labels_df = (
        labels.filter("quality = 1 OR toxic = 1")
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(quality = 1) AS good"),
            F.expr("bool_or(toxic = 1) AS toxic"),
        )
    )
    return (
        skew_join(masks_df, positive_labels_df, "doc_id", "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            *alias_columns(
                documents=F.count("*"),
                good=F.count_if("good"),
                toxic=F.count_if("toxic"),
            )
        )
    )


def _evaluate_permutations(mask_counts_df: DataFrame, filter_letters: str) -> DataFrame:
    orders_sql = ", ".join(
        literal_sql("".join(order)) for order in permutations(filter_letters)
    )
    bit_sql = f"shiftleft(1, instr({literal_sql(filter_letters)}, letter) - 1)"
    steps_df = (
        mask_counts_df.selectExpr("*", f"explode(array({orders_sql})) AS filter_order")
        .selectExpr(
            "*", f"transform(split(filter_order, ''), letter -> {bit_sql}) AS bits"
        )
        .selectExpr("*", "posexplode(bits) AS (place, own)")
        .selectExpr(
            "*",
            "aggregate(slice(bits, 1, place), 0, (sum, bit) -> sum + bit) AS earlier",
        )
    )

    def sum_if(condition: str, count_col: str = "documents") -> Column:
        return F.expr(f"sum(IF({condition}, {count_col}, 0))")

    is_removed = "(failed & (earlier | own)) = own"
    agg_exprs = alias_columns(
        kept=sum_if("(failed & (earlier | own)) = 0"),
        removed=sum_if(is_removed),
        redundant=sum_if("(failed & own) > 0 AND (failed & earlier) > 0"),
        unique_fails=sum_if("failed = own"),
        good_lost=sum_if(is_removed, "good"),
        toxic_lost=sum_if(is_removed, "toxic"),
    )
    return (
        steps_df.groupBy(
            "part", "filter_order", (F.col("place") + 1).alias("step"), "own"
        )
        .agg(*agg_exprs)
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own")))
        .drop("own")
    )
