"""Helpers for building small synthetic corpora and comparing query results against DuckDB."""

from __future__ import annotations

import random
import re
import string
import zlib
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimworks.llm.tables import SCHEMAS
from tests.helpers import assert_same_rows, make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """label score rating count value word doc item row id key places spans kept component
    bytes n_words size containment""".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def random_words(seed: object, count: int) -> list[str]:
    """Generate seeded random words that are unlikely to repeat."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(count)]


def random_text(seed: object, count: int) -> str:
    return " ".join(random_words(seed, count))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return make_df(spark, "doc_id long, text string", rows).withColumns(extra_columns)


def edge_case_rows(first_id: int, long_words: int = 60_000) -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII and long text, a duplicate and a null ID."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "É 😀\u00a0x\x00\x1c\u2028 y",
        random_text("long", long_words),
    ]
    duplicate = (first_id + len(texts), random_text("repeated", 60))
    return [
        *enumerate(texts, first_id),
        duplicate,
        duplicate,
        (None, random_text("nameless", 60)),
    ]


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> None:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_same_rows([tuple(row) for row in result.collect()], expected.fetchall())
