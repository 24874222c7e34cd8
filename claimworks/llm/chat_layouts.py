"""Normalize conversations in different layouts to canonical turns using schema fingerprints.

A record's fingerprint is a hash of its nested field paths, such as `messages[].role`. Each
fingerprint maps to a declared layout, which defines how to extract the turns. Count unmatched
records by fingerprint to decide which layout to add next.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimworks.llm.chunks import map_chunks
from claimworks.llm.text import sanitize_text

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"


@dataclass(frozen=True)
class TurnSpec:
    """A rule for extracting turns from a record.

    Each value at the path `each` (by default, the record itself) yields a turn if it has a text
    field. The role is `role` if set, and is otherwise read from `role_at`. Non-empty strings at
    the `text_at` paths are joined with a blank line.
    """

    text_at: tuple[str, ...]
    role: str | None = None
    role_at: str = "role"
    each: str = ""


@dataclass(frozen=True)
class Layout:
    """A chat format matching records with all `required` paths. `roles` maps role aliases."""

    name: str
    required: tuple[str, ...]
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    turns = (
        TurnSpec(("system",), SYSTEM),
        TurnSpec(prompt_paths, USER),
        TurnSpec((response_path,), ASSISTANT),
    )
    return Layout(name, (prompt_paths[0], response_path), turns)


# Listed in priority order: a record uses the first matching layout.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        (
            TurnSpec(("system",), SYSTEM),
            TurnSpec(("content", "content[].text"), each="messages[]"),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            TurnSpec(("system",), SYSTEM),
            TurnSpec(("value",), role_at="from", each="conversations[]"),
        ),
        roles={"human": USER, "gpt": ASSISTANT},
    ),
    _prompt_response_layout("instruction", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_with_context", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt", ("prompt",), "completion"),
    _prompt_response_layout("question", ("question",), "answer"),
    Layout("turn", ("role", "text"), (TurnSpec(("text",)),)),
)


def to_json_records(
    df: DataFrame, id_column: str, part_column: str | None = None
) -> DataFrame:
    """Serialize rows to JSON as `(conv_id, part, record)`, so any tables can be unioned."""
    return df.select(
        F.col(id_column).alias("conv_id"),
        (F.col(part_column) if part_column else F.lit(0)).alias("part"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"),
    )


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON `record` to `(conv_id, part, fingerprint, layout, turns)` without a shuffle.

    A long conversation may span several records, ordered by `part`. `conv_id` and `part` pass
    through even if null or duplicated. A null role or text becomes an empty string. Records that
    are null, are invalid JSON or match no layout get a null layout and no turns.
    """

    def normalize_chunk(chunk: pa.RecordBatch) -> dict:
        layout_cache: dict[str, Layout | None] = {}
        columns: dict[str, list] = {"fingerprint": [], "layout": [], "turns": []}
        for record, paths in map(_parse, chunk["record"].to_pylist()):
            fingerprint = xxhash.xxh3_128_hexdigest(json.dumps(sorted(paths)).encode())
            if fingerprint not in layout_cache:
                matches = (
                    layout for layout in layouts if paths.issuperset(layout.required)
                )
                layout_cache[fingerprint] = next(matches, None)
            layout = layout_cache[fingerprint]
            columns["fingerprint"].append(fingerprint)
            columns["layout"].append(layout and layout.name)
            columns["turns"].append(
                list(_extract_turns(record, layout)) if layout else []
            )
        return {"conv_id": chunk["conv_id"], "part": chunk["part"], **columns}

    key_columns = (F.col(name).cast("long") for name in ("conv_id", "part"))
    ddl = """conv_id long, part long, fingerprint string, layout string,
        turns array<struct<role string, text string>>"""
    input_df = records_df.select(*key_columns, sanitize_text("record").alias("record"))
    return map_chunks(input_df, normalize_chunk, ddl, sized_by="record")


def _parse(text: str) -> tuple[object, set[str]]:
    try:
        record = json.loads(text, parse_int=str, parse_float=str)
        return record, set(_field_paths(record, ""))
    except (ValueError, RecursionError):
        return None, set()


def _field_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from _field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _field_paths(child, f"{path}[]")


def _values_at(record: object, path: str) -> list:
    values = [record]
    for segment in filter(None, path.split(".")):
        name = segment.removesuffix("[]")
        values = [
            value[name] for value in values if isinstance(value, dict) and name in value
        ]
        if name != segment:
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _extract_turns(record: object, layout: Layout) -> Iterator[tuple[str, str]]:
    def join_strings(values: list) -> str:
        text = "\n\n".join(
            value for value in values if value and isinstance(value, str)
        )
        # Replace lone surrogates, which JSON can represent but UTF-8 cannot.
        return text.encode(errors="replace").decode()

    for spec in layout.turns:
        for entry in _values_at(record, spec.each):
            if texts := [
                value for path in spec.text_at for value in _values_at(entry, path)
            ]:
                role = spec.role or join_strings(_values_at(entry, spec.role_at))
                yield layout.roles.get(role, role), join_strings(texts)
