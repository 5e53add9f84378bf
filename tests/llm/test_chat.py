"""Tests for chat parsing and formatting. All conversations are synthetic."""

import json
import random

from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from tillstar.llm import chat
from tillstar.session import create_small_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_records(spark, *values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return create_small_dataframe(
        spark, enumerate(texts), "conv_id long, record string"
    )


def formatted(df):
    chats_df = chat.format_chats(chat.extract_turns(chat.to_variant_records(df)))
    text = F.col("formatted")
    return chats_df.withColumns(
        {
            "spoken": chat.parse_formatted_chat(text),
            "learned": chat.extract_loss_text(text, F.col("turns")),
        }
    )


def test_all_layouts_produce_same_turns(spark, assert_native):
    records_df = make_records(
        spark,
        {"prompt": "Hi\n\nyou", "completion": "Hello", "license": "unknown"},
        {"response": "Hello", "prompt": "Hi\n\nyou", "system": None},
        {"context": "Hi", "question": "you", "answer": "Hello"},
        {"instruction": "Hi", "input": "you", "output": "Hello"},
        {"instruction": "Hi\n\nyou", "input": "", "output": "Hello"},
        {
            "messages": [
                {"role": "user", "content": "Hi\n\nyou"},
                {"content": "Hello", "role": "assistant", "n": 1},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Hi\n\nyou"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
    )
    chats_df = chat.format_chats(chat.extract_turns(records_df))
    expected_text = "<|im_start|>user\nHi\n\nyou<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    assert collect_sorted_rows(chats_df, "conv_id", "formatted") == [
        (conv_id, expected_text) for conv_id in range(7)
    ]
    assert_native(chats_df)


def test_normalizes_system_fields_and_multipart_content(spark):
    parts = [{"type": "text", "text": "Hi\n"}, {"type": "image"}, "\nyou"]
    answer = {"role": "assistant", "content": "Hello"}
    records_df = make_records(
        spark,
        {"system": "Be kind", "messages": [{"role": "user", "content": parts}, answer]},
        {"system_prompt": "Be kind", "question": "Hi\n\nyou", "response": "Hello"},
        {"system": None, "messages": [{"role": "user", "content": parts}, answer]},
        {"instruction": "Hi", "context": "you", "response": "Hello"},
    )
    expected_turns = [
        ("system", "Be kind"),
        ("user", "Hi\n\nyou"),
        ("assistant", "Hello"),
    ]
    chats = [expected_turns, expected_turns, expected_turns[1:], expected_turns[1:]]
    expected = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(chats)
        for index, turn in enumerate(turns)
    ]
    assert collect_sorted_rows(chat.extract_turns(records_df)) == expected


def test_detects_layout_per_row_with_merged_schema(spark, tmp_path):
    records = [
        {"conv_id": 0, "prompt": "Hi", "completion": "Hello"},
        {"conv_id": 1, "instruction": "Hi", "output": "Hello"},
        {
            "conv_id": 2,
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": "Hello"},
            ],
        },
    ]
    (tmp_path / "chats.json").write_text("\n".join(map(json.dumps, records)))
    turns_df = chat.extract_turns(
        chat.to_variant_records(spark.read.json(str(tmp_path / "chats.json")))
    )
    expected_turns = [(0, "user", "Hi"), (1, "assistant", "Hello")]
    assert collect_sorted_rows(turns_df) == [
        (conv_id, *turn) for conv_id in range(3) for turn in expected_turns
    ]


def test_unknown_and_malformed_records_have_null_layout_and_no_turns(spark):
    invalid_df = make_records(
        spark,
        None,
        "not json",
        "[1]",
        {"title": "x"},
        {"prompt": "a", "answer": "b"},
        {"messages": "a"},
    )
    assert (
        collect_sorted_rows(chat.parse_records(invalid_df), "layout", "turns")
        == [(None, None)] * 6
    )
    assert chat.extract_turns(invalid_df).count() == 0


def test_custom_layout_supports_nested_paths(spark):
    layout = chat.FieldsLayout(
        "ticket",
        {"system": ["desk"], "user": ["ticket.body"], "assistant": ["reply.body"]},
        ["desk"],
    )
    ticket_df = make_records(
        spark, {"desk": "Be kind", "ticket": {"body": "Help"}, "reply": {"body": 42}}
    )
    expected = [
        (0, 0, "system", "Be kind"),
        (0, 1, "user", "Help"),
        (0, 2, "assistant", "42"),
    ]
    assert collect_sorted_rows(chat.extract_turns(ticket_df, [layout])) == expected


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        ">",
        "\\",
        "\n",
        "$1",
        "%",
        "+",
        " ",
        "é😀",
        "\0",
        '"',
    ]

    def generate_payload() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_payload()]), generate_payload())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(chats)
        for index, turn in enumerate(turns)
    ]
    for row in formatted(
        create_small_dataframe(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    ).collect():
        assistant_texts = [
            text for role, text in chats[row.conv_id] if role == "assistant"
        ]
        assert row.formatted.count("<|") == 8
        assert list(map(tuple, row.spoken)) == chats[
            row.conv_id
        ] and row.learned == "".join(assistant_texts)
        loss_text = "".join(
            row.formatted[turn.loss_start : turn.loss_end] for turn in row.turns
        )
        assert loss_text.replace("\\", "") == "".join(assistant_texts).replace("\\", "")


def test_null_and_duplicate_turns_have_deterministic_order(spark):
    long_text = "a long answer " * 200_000
    rows = [(None, None, "user", "last"), (None, 1, "user", "b"), (None, 1, None, None)]
    rows += [(None, 0, "assistant", long_text)] * 2
    parts_df = formatted(
        with_conflicting_columns(create_small_dataframe(spark, rows, TURNS_SCHEMA))
    )
    first, last = parts_df.orderBy(F.asc_nulls_last("part")).collect()
    assert list(map(tuple, first.spoken)) == [("assistant", long_text)] * 2 + [
        ("", ""),
        ("user", "b"),
    ]
    assert (first.conv_id, first.learned, last.part, last.spoken) == (
        None,
        2 * long_text,
        None,
        [("user", "last")],
    )


def test_splits_long_conversation_into_bounded_parts_without_losing_turns(spark):
    turns_df = spark.range(30_000).selectExpr(
        "1L AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    parts = collect_sorted_rows(
        formatted(turns_df).withColumn("size", F.size("turns")),
        "part",
        "size",
        "learned",
    )
    assert max(size for _, size, _ in parts) == 1024
    assert "".join(loss_text for _, _, loss_text in parts) == "".join(
        map(str, range(30_000))
    )


def test_empty_input_returns_empty_result(spark):
    assert formatted(create_small_dataframe(spark, [], TURNS_SCHEMA)).count() == 0
