"""Render conversations as training text with a loss mask, and parse that text back into turns.

Each turn is rendered as `<|turn|>role<|text|>text<|end|>` plus a newline. Control strings in a role
or text are escaped with a backslash after their first character; already escaped ones get an extra
backslash. This prevents content from injecting a turn and leaves all other text unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks.llm.chat_layouts import ASSISTANT, LAYOUTS, Layout, normalize_turns
from claimworks.llm.chunks import arrow_schema, chunk_slices

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"

# This template's delimiters, plus special tokens reserved by common tokenizers and templates.
CONTROL_STRINGS = (
    TURN,
    TEXT,
    END,
    "<s>",
    "</s>",
    "<unk>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|startoftext|>",
    "<|endoftext|>",
)

_CONTROL = re.compile(
    "|".join(
        rf"{re.escape(text[0])}\\*{re.escape(text[1:])}" for text in CONTROL_STRINGS
    )
)
_RENDERED_TURN = re.compile(
    f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}\n", re.S
)

_BATCH_SIZE = 1_000


def escape(text: str) -> str:
    return _CONTROL.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda match: match[0].replace("\\", "", 1), text)


def render_turns(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return the rendered training text and the character spans of the assistant messages."""
    rendered, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{TURN}{escape(role)}{TEXT}"
        body = escape(text)
        if role == ASSISTANT:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        rendered.append(f"{header}{body}{END}\n")
        offset += len(rendered[-1])
    return "".join(rendered), spans


def parse_turns(text: str) -> list[tuple[str, str]]:
    return [
        (unescape(role), unescape(body)) for role, body in _RENDERED_TURN.findall(text)
    ]


def format_conversations(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Apply the chat template to each record without a shuffle.

    Returns `(conv_id, part, fingerprint, layout, text, loss_spans)`. Records are parsed by
    `normalize_turns`, and those without turns get empty text. A conversation's training text is
    the concatenation of its parts, so no task has to hold all of it in memory. `loss_spans` marks
    assistant messages as zero-based, end-exclusive code point ranges. Empty input yields no rows.
    """
    ddl = """conv_id long, part long, fingerprint string, layout string,
        text string, loss_spans array<struct<start long, end long>>"""
    schema = arrow_schema(ddl)

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_SIZE):
                *passthrough_columns, turns = batch.slice(start, _BATCH_SIZE).columns
                rendered = (
                    render_turns(map(dict.values, row)) for row in turns.to_pylist()
                )
                yield pa.record_batch(
                    [*passthrough_columns, *zip(*rendered)], schema=schema
                )

    return normalize_turns(records_df, layouts).mapInArrow(render_partition, ddl)


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for each conversation by parsing its training text.

    `turns_sha256` hashes every turn's role and text, each followed by a newline. `loss_sha256`
    hashes the unescaped text in the loss spans. Null part numbers sort last, and ties are broken
    by text. Null IDs are grouped as one conversation. Digests must be computed sequentially, so
    Spark sorts the parts and they are streamed through the hash.
    """
    ddl = """conv_id long, n_turns long, turns_sha256 string,
        loss_chars long, loss_sha256 string, formatted_chars long"""
    schema = arrow_schema(ddl)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        )
        parts = (part for chunk in chunks for part in chunk.to_pylist())
        audits = (
            _audit_conversation(*group)
            for group in groupby(parts, lambda part: part["conv_id"])
        )
        for rows in batched(audits, _BATCH_SIZE):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("part"), "text")
        .select("conv_id", "text", "loss_spans")
        .mapInArrow(audit_partition, ddl)
    )


def _audit_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = total_chars = 0
    for part in parts:
        total_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        total_chars,
    )
