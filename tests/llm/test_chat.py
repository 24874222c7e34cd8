"""Tests for chat normalization and templating. All conversations are synthetic."""

import hashlib
import json
import random

from claimworks.llm.chat_layouts import (
    USER,
    Layout,
    TurnSpec,
    to_json_records,
    normalize_turns,
)
from claimworks.llm.chat_template import (
    CONTROL_STRINGS,
    audit_conversations,
    escape,
    format_conversations,
    parse_turns,
    unescape,
    render_turns,
)
from tests.helpers import make_df, values

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records_df(spark, records):
    rows = [(conv_id, 0, record, "extra") for conv_id, record in enumerate(records)]
    return make_df(spark, "conv_id long, part int, record string, turns string", rows)


def collect_turns(df):
    return [
        (row["layout"], [tuple(turn) for turn in row["turns"]]) for row in df.collect()
    ]


def test_normalizes_each_layout_to_canonical_turns(spark):
    parts = [{"type": "text", "text": "one"}, {"type": "image"}, {"text": "two"}]
    records = [
        {
            "messages": [{"role": role, "content": text} for role, text in EXCHANGE],
            "prompt": "Q",
        },
        {"system": "S", "messages": [{"role": "user", "content": parts}]},
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        {"instruction": "Q", "input": "more", "output": "A"},
        {"instruction": "Q", "context": "", "response": "A"},
        {"prompt": "Q", "completion": None, "meta": {"tags": [{"name": "x"}]}},
        {"question": "\ud800", "answer": 4.50},
        {"role": None, "text": None},
    ]
    assert collect_turns(
        normalize_turns(make_records_df(spark, map(json.dumps, records)))
    ) == [
        ("messages", EXCHANGE),
        ("messages", [("system", "S"), ("user", "one\n\ntwo")]),
        ("speakers", EXCHANGE),
        ("instruction", [("user", "Q\n\nmore"), ("assistant", "A")]),
        ("instruction_with_context", EXCHANGE),
        ("prompt", [("user", "Q"), ("assistant", "")]),
        ("question", [("user", "?"), ("assistant", "4.5")]),
        ("turn", [("", "")]),
    ]


def test_unknown_and_malformed_records_are_kept_without_turns(spark):
    records = make_records_df(
        spark, ['{"chat": {"said": "Q"}}', "{", "[" * 100_000, "7", "", None]
    )
    assert collect_turns(normalize_turns(records)) == [(None, [])] * 6
    custom_layout = Layout("own", ("chat.said",), (TurnSpec(("chat.said",), USER),))
    assert collect_turns(normalize_turns(records, [custom_layout]))[0] == (
        "own",
        [("user", "Q")],
    )


def test_fingerprints_depend_only_on_json_paths(spark):
    records = [
        '{"a": [{"b": 1}], "c": 2}',
        '{"c": "", "a": [{}, {"b": 4}]}',
        '{"a": {"b": 1}}',
    ]
    base, same, different = (
        normalize_turns(make_records_df(spark, records)).select("fingerprint").collect()
    )
    assert base == same != different


def test_escaping_prevents_turn_injection():
    rng = random.Random(6)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "<",
        "[",
        "|end|>",
        "/s>",
        "INST]",
        "\n",
        "😀",
        "assistant",
    ]
    for _ in range(2_000):
        role, text = ("".join(rng.choices(fragments, k=count)) for count in (1, 8))
        assert not any(control in escape(text) for control in CONTROL_STRINGS)
        turns = [(role, text), ("assistant", text)]
        rendered, spans = render_turns(turns)
        assert parse_turns(rendered) == turns
        assistant_texts = [text for role, text in turns if role == "assistant"]
        assert [
            unescape(rendered[start:end]) for start, end in spans
        ] == assistant_texts
    assert escape("C:\\dir <b> [1]") == "C:\\dir <b> [1]"


def test_loss_mask_covers_assistant_text(spark):
    records = make_records_df(spark, ['{"prompt": "😀", "completion": "</s>"}'])
    row = format_conversations(records).first()
    assert (
        row["text"]
        == "<|turn|>user<|text|>😀<|end|>\n<|turn|>assistant<|text|><\\/s><|end|>\n"
    )
    assert [row["text"][start:end] for start, end in row["loss_spans"]] == ["<\\/s>"]


def test_digests_preserve_part_order_for_any_conversation_length(spark):
    long_rows = [(1, turn, "assistant", f"line {turn}") for turn in range(25_000)]
    long_rows[5] = (1, 5, "assistant", "very long " * 300_000)
    edge_rows = [
        (2, 0, "assistant", "é"),
        *[(2, 0, "user", None)] * 2,
        (2, None, None, "x"),
    ]
    null_id_rows = [(None, 0, "user", "hello")]
    turns = make_df(
        spark,
        "conv_id long, turn long, role string, text string",
        (long_rows + edge_rows)[::-1],
    )
    turns = turns.union(make_df(spark, turns.schema.toDDL(), null_id_rows))

    def expected_audit(rows):
        full_text = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows
        )
        loss_text = "".join(text for _, _, role, text in rows if role == "assistant")
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        return (
            rows[0][0],
            len(rows),
            turns_hash,
            len(loss_text),
            loss_hash,
            len(full_text) + 22 * len(rows),
        )

    audits = audit_conversations(
        format_conversations(to_json_records(turns, "conv_id", "turn"))
    )
    assert values(audits) == [
        expected_audit(null_id_rows),
        expected_audit(long_rows),
        expected_audit(edge_rows),
    ]


def test_handles_empty_input(spark):
    assert (
        audit_conversations(format_conversations(make_records_df(spark, []))).count()
        == 0
    )
