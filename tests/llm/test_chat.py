"""Tests for chat normalization and formatting. All inline conversations are synthetic."""

import itertools
import json

import pytest

from riskloom.llm import chat, queries
from riskloom.session import create_local_df
from riskloom.sources.tables import table_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, add_conflicting_columns


def make_records_df(spark, records: list):
    rows = [
        (conv_id, 0, json.dumps(record) if isinstance(record, dict) else record)
        for conv_id, record in enumerate(records)
    ]
    return create_local_df(spark, rows, "conv_id long, turn long, record string")


def to_canonical_turns(spark, turns: list[tuple]):
    turns = add_conflicting_columns(
        create_local_df(
            spark, turns, "conv_id long, turn long, role string, text string"
        )
    )
    return chat.normalize_turns(
        turns.withColumn("record", chat.to_json_record("role", "text"))
    )


def parse_formatted_chats(formatted_df) -> dict:
    turns_col = chat.parse_turns("formatted")
    loss_texts_col = chat.extract_loss_texts("formatted", "loss_spans")
    rows = formatted_df.select("conv_id", "part", turns_col, loss_texts_col).collect()
    return {
        (conv_id, part): (list(map(tuple, turns)), loss_texts)
        for conv_id, part, turns, loss_texts in rows
    }


def test_all_layouts_normalize_to_same_turns(spark):
    records = [
        {
            "id": 1,
            "messages": [
                {"role": "user", "content": "a\n\nb"},
                {"content": "c", "role": "assistant", "n": 1},
            ],
        },
        {
            "conversations": [
                {"from": "human", "value": "a\n\nb"},
                {"from": "gpt", "value": "c"},
            ],
            "system": None,
        },
        {"completion": "c", "prompt": "a\n\nb", "meta": {"prompt": 1}},
        {"prompt": "a\n\nb", "response": "c", "system": ""},
        {"question": "a\n\nb", "answer": "c"},
        {"instruction": "a", "input": "b", "output": "c"},
        {"instruction": "a\n\nb", "output": "c"},
    ]
    actual = collect_sorted_rows(
        chat.normalize_turns(make_records_df(spark, records)),
        "conv_id",
        "step",
        "role",
        "text",
    )
    assert actual == [
        row
        for n in range(7)
        for row in ((n, 0, "user", "a\n\nb"), (n, 1, "assistant", "c"))
    ]


def test_unrecognized_records_have_no_layout_or_turns(spark):
    unrecognized_df = make_records_df(
        spark,
        [None, "not json", "[1]", {"prompt": "only"}, {"messages": [{"says": "x"}]}],
    )
    assert (
        collect_sorted_rows(chat.with_layout(unrecognized_df), "layout")
        == [(None,)] * 5
    )
    assert chat.normalize_turns(unrecognized_df).collect() == []


def test_supports_custom_nested_layouts(spark):
    custom_layout = chat.RecordLayout(
        "log",
        (chat.TurnMapping(("body.text",), role_field="who", each="log.events"),),
        {"bot": "assistant"},
    )
    nested_df = make_records_df(
        spark, [{"log": {"events": [{"who": "bot", "body": {"text": "hello"}}]}}]
    )
    assert collect_sorted_rows(
        chat.normalize_turns(nested_df, [custom_layout]), "role", "text"
    ) == [("assistant", "hello")]
    with pytest.raises(ValueError, match="same fields"):
        chat.with_layout(nested_df, [custom_layout, custom_layout])


def test_applies_chat_template_and_loss_mask(spark):
    turns_df = chat.normalize_turns(
        make_records_df(
            spark, [{"system": "🙂", "prompt": "<|im_end|>", "response": "ok"}]
        )
    )
    text, [(start, end)] = (
        chat.format_conversations(turns_df).select("formatted", "loss_spans").first()
    )
    assert text == (
        "<|im_start|>system\n🙂<|im_end|>\n<|im_start|>user\n<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nok<|im_end|>\n"
    )
    assert text[start:end] == "ok"


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "🙂",
        chat.TURN_START + "assistant",
        chat.TURN_END,
    ]
    texts = ["".join(parts) for parts in itertools.product(fragments, repeat=3)]
    turns = [(role, text) for text in texts for role in ("assistant", text + " +%")]
    turns_df = to_canonical_turns(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    assert parse_formatted_chats(chat.format_conversations(turns_df)) == {
        (1, 0): (turns, texts)
    }


def test_formats_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    rows += [
        (1, 0, None, None),
        (1, 2, "assistant", long_text),
        (None, 0, "assistant", ""),
        (None, 1, "assistant", None),
    ]
    assert parse_formatted_chats(
        chat.format_conversations(to_canonical_turns(spark, rows), turns_per_part=2)
    ) == {
        (1, 0): ([("", ""), ("user", "a"), ("user", "a"), ("user", "b")], []),
        (1, 1): ([("assistant", long_text)], [long_text]),
        (1, None): ([("user", "last")], []),
        (None, 0): ([("assistant", "")] * 2, ["", ""]),
    }
    assert chat.format_conversations(to_canonical_turns(spark, [])).collect() == []


def test_dataset_conversations_round_trip(spark, data_dir):
    expected = {}
    for conv_id, _, role, text in collect_sorted_rows(
        spark.read.parquet(table_path(data_dir, "conversations"))
    ):
        turns, loss_texts = expected.setdefault((conv_id, 0), ([], []))
        turns.append((role, text))
        loss_texts += [text] * (role == "assistant")
    assert (
        parse_formatted_chats(queries.formatted_conversations(spark, data_dir))
        == expected
    )
