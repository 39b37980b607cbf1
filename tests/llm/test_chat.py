"""Tests for chat layouts, the chat template and round-trip parsing. All conversations are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from cardiolake.llm.chat_audit import digest_conversations
from cardiolake.llm.chat_layouts import (
    Layout,
    TurnMapping,
    extract_canonical_turns,
    convert_records,
    table_as_records,
)
from cardiolake.llm.chat_template import ChatTemplate, format_conversations
from cardiolake.operators.reshape import create_local_dataframe
from tests.llm.corpora import LONG_TEXT, sorted_tuples
from tests.support import get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [(0, "user", "Hi"), (1, "assistant", "Hello")]


def records(spark, values):
    lines = (
        value if isinstance(value, str | None) else json.dumps(value)
        for value in values
    )
    return create_local_dataframe(
        spark, "conv_id long, record string", enumerate(lines)
    ).withColumn("turns", F.lit("clash"))


def expected_digests(conv_id, turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text)
    )
    return conv_id, len(turns), full_digest, len(assistant_text), assistant_digest


def test_common_layouts_produce_identical_turns(spark):
    content_parts = [{"type": "image"}, {"type": "text", "text": "Hello"}]
    records_by_layout = {
        "messages": {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"content": content_parts, "role": "assistant"},
            ]
        },
        "speakers": {
            "id": 3,
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ],
        },
        "instruction_output": {"instruction": "Hi", "input": "", "output": "Hello"},
        "instruction_response": {
            "instruction": "Hi",
            "context": None,
            "response": "Hello",
        },
        "prompt_completion": {
            "prompt": "Hi",
            "completion": "Hello",
            "meta": {"messages": [{"role": "x"}]},
        },
        "prompt_response": {"prompt": "Hi", "response": "Hello"},
        "question_answer": {"answer": "Hello", "question": "Hi"},
    }
    actual = convert_records(records(spark, records_by_layout.values())).collect()
    assert [(row.layout, row.turns) for row in actual] == [
        (name, EXCHANGE) for name in records_by_layout
    ]


def test_fingerprint_depends_only_on_json_paths(spark):
    inputs = [
        {"a": [{"b": 1}], "c": 2},
        {"c": None, "a": [{"b": "x"}, {"b": 3}]},
        {"a": {"b": 1}, "c": 2},
    ]
    baseline, same_paths, different_paths = convert_records(
        records(spark, inputs)
    ).collect()
    assert baseline.fingerprint == same_paths.fingerprint != different_paths.fingerprint
    assert (baseline.layout, baseline.turns) == (None, [])


def test_handles_malformed_and_edge_case_records(spark):
    edge_cases = [
        None,
        '{"prompt": ',
        "[" * 200_000,
        {"system": "Be brief", "instruction": "Add", "input": 2, "output": "\ud800"},
        {"messages": [{"role": None}, 5, {"role": "tool", "content": True}]},
        {"turn": "first", "role": "user", "text": None},
    ]
    actual = convert_records(records(spark, edge_cases)).collect()
    assert [row[1:] for row in actual[:3]] == [(None, None, [])] * 3
    assert [row.turns for row in actual[3:]] == [
        [(0, "system", "Be brief"), (1, "user", "Add\n\n2"), (2, "assistant", "?")],
        [(0, "", ""), (1, "", ""), (2, "tool", "true")],
        [(None, "user", "")],
    ]


def test_custom_layout_can_be_defined_declaratively(spark):
    post_mapping = TurnMapping(("body",), role_at="by.kind", each="thread.posts[]")
    layout = Layout("ticket", ("thread.posts[].by.kind",), (post_mapping,))
    posts = [
        {"by": {"kind": "human"}, "body": "Hi"},
        {"by": {"kind": "bot"}, "body": "Hello"},
    ]
    turns_df = extract_canonical_turns(
        records(spark, [{"thread": {"posts": posts}}, {"unknown": 1}]), [layout]
    )
    assert get_physical_plan(turns_df).count("evaluate(") == 1
    assert [row[1:] for row in turns_df.collect()] == EXCHANGE


def test_markers_delimit_turns_and_loss_mask_covers_only_assistant_text(spark):
    turns = [
        (1, 1, "assistant", "\U0001f642</s>"),
        (1, 0, "user", r"a[0]<b \n [\INST]"),
        (1, 2, "to[TEXT]ol", "x"),
    ]
    (row,) = format_conversations(
        create_local_dataframe(spark, TURNS_SCHEMA, turns)
    ).collect()
    escaped_answer = "\U0001f642<\\/s>"
    assert (
        row.formatted
        == rf"[INST]a[0]<b \n [\\INST][/INST][REPLY]{escaped_answer}</s>[ROLE]to[\TEXT]ol[TEXT]x[/ROLE]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        escaped_answer
    ]


def test_adversarial_texts_round_trip(spark):
    rng = random.Random(3)
    fragments = [
        *ChatTemplate().controls(),
        *"\\\\<[]/\n é$\U0001f642",
        "/s>",
        "INST]",
        "<\\/s>",
        "[/IN",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def generate_turn():
        return (
            rng.choice(["system", "user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )

    conversations = {
        conv_id: [generate_turn() for _ in range(rng.randint(1, 7))]
        for conv_id in range(400)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    parts_df = format_conversations(
        extract_canonical_turns(
            table_as_records(create_local_dataframe(spark, TURNS_SCHEMA, rows))
        ),
        part_turns=3,
    )
    assert sorted(row[:5] for row in digest_conversations(parts_df).collect()) == [
        expected_digests(*item) for item in conversations.items()
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    turns_df = create_local_dataframe(
        spark,
        TURNS_SCHEMA,
        [*rows, (1, -9, None, None), (None, 0, "assistant", LONG_TEXT)],
    )
    conflicting_df = turns_df.withColumns(
        dict.fromkeys(("place", "part", "stretch", "record"), F.lit(7))
    )
    expected = [
        expected_digests(
            1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        expected_digests(None, [("assistant", LONG_TEXT)]),
    ]
    for canonical_df in (
        conflicting_df,
        extract_canonical_turns(table_as_records(conflicting_df)),
    ):
        assert (
            sorted_tuples(
                row[:5]
                for row in digest_conversations(
                    format_conversations(canonical_df)
                ).collect()
            )
            == expected
        )
    assert digest_conversations(
        format_conversations(
            extract_canonical_turns(table_as_records(turns_df.limit(0)))
        )
    ).isEmpty()


def test_text_with_many_brackets_round_trips(spark):
    text = "[x<" * 50_000 + "</s>"
    parts_df = format_conversations(
        create_local_dataframe(spark, TURNS_SCHEMA, [(1, 0, "assistant", text)])
    )
    assert digest_conversations(parts_df).first()[:5] == expected_digests(
        1, [("assistant", text)]
    )


def test_long_conversation_is_split_into_bounded_parts(spark):
    rows = [(1, min(turn, 150), "user", "x") for turn in range(400)]
    parts = format_conversations(
        create_local_dataframe(spark, TURNS_SCHEMA, rows), part_turns=50
    ).collect()
    assert [part.formatted for part in parts] == ["[INST]x[/INST]" * 50] * 8


@pytest.mark.parametrize(
    "markers", [("<<SYS>>", "[/U]"), ("[U]", "[U]x"), ("[ROLE]", "[/U]"), ("[U]", "")]
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate((("user", *markers),))
