"""Text column expressions and helpers that prepare input documents for the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimworks.functions.columns import ColumnOrName

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def normalize_whitespace(text: Column) -> Column:
    """Convert ASCII whitespace to spaces. Five literal replacements are faster than one regex."""
    for character in "\t\n\v\f\r":
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def split_on_whitespace(text: Column) -> Column:
    return F.array_remove(F.split(normalize_whitespace(text), " "), "")


def sliding_windows(words: Column, width: int, shortest: int | None = None) -> Column:
    """Return each window of `width` words as a struct. Shorter input gives one null-padded window.

    If `shortest` is set, trailing partial windows with at least that many words are padded too.
    """
    window_count = F.greatest(F.size(words) - ((shortest or width) - 1), F.lit(1))
    return F.arrays_zip(
        *(F.slice(words, start, window_count) for start in range(1, width + 1))
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` reads it per array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def row_key(df: DataFrame, id_column: str = "doc_id") -> Column:
    """Build a row key that tolerates null or duplicate ids. Only exact duplicates share a key."""
    return F.struct(
        df[id_column].cast("long").alias("id"),
        F.xxhash64(df["text"]).alias("text_hash"),
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `(doc_id, text)` for every row, with sanitized, non-null text."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Check for duplicates by reading only ids, so text need not be shuffled if they are unique."""
    return (
        docs.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .count()
        > 0
    )


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` for id-keyed operators: keep the max text per id and drop null ids."""
    docs_with_ids = select_texts(docs).filter("doc_id IS NOT NULL")
    if not has_duplicate_ids(docs_with_ids):
        return docs_with_ids
    return docs_with_ids.groupBy("doc_id").agg(F.max("text").alias("text"))
