"""Tests for chat normalization and formatting. All conversations are synthetic."""

import hashlib
import json
import random

import pytest

from daytally.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    SingleTurn,
    normalize_turns,
    collect_turns,
)
from daytally.llm.chat_template import ChatTemplate, audit_chats, format_chats
from tests.compare import collect_sorted_rows
from tests.llm.corpora import assert_no_python_udfs, get_physical_plan

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]
RECORDS = [
    (
        {
            "id": 1,
            "messages": [
                {"content": "Hi", "role": "user"},
                {"role": "assistant", "content": "Hello", "w": 1},
            ],
        },
        "messages",
        SAMPLE_TURNS,
    ),
    (
        {"messages": [{"role": None, "content": None}], "system": "Be kind"},
        "messages",
        [("system", "Be kind"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "dialogue",
        SAMPLE_TURNS,
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello", "system": None},
        "instruction",
        SAMPLE_TURNS,
    ),
    (
        {"instruction": "Add", "input": "1, 2", "output": 3},
        "instruction",
        [("user", "Add\n\n1, 2"), ("assistant", "3")],
    ),
    (
        {"completion": "", "prompt": "{not json", "meta": {"output": [1]}},
        "completion",
        [("user", "{not json"), ("assistant", "")],
    ),
    (
        {"question": {"text": "Hi"}, "answer": {"text": "Hello", "votes": 2}},
        "question",
        SAMPLE_TURNS,
    ),
    ({"question": "Hi", "answer": "Hello"}, None, None),
    ({"messages": [{"speaker": "user", "content": "Hi"}]}, None, None),
    ([1, 2], None, None),
]


def create_records_df(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("fields", "layout", "fingerprint", "turns", "text")
        ),
    )


def as_messages(turns):
    return json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_detects_layout_from_nested_field_paths(spark):
    normalized_df = normalize_turns(
        create_records_df(
            spark,
            [
                *(json.dumps(record) for record, *_ in RECORDS),
                None,
                "",
                '{"prompt": "cut',
            ],
        )
    )
    expected = [tuple(case[1:]) for case in RECORDS] + [(None, None)] * 3
    assert [
        (row.layout, row.turns) for row in sorted(normalized_df.collect())
    ] == expected


def test_accepts_custom_layout_and_rejects_duplicate_layouts(spark):
    nested_layout = Layout("deep", ("a.b.c",), (), (SingleTurn("user", ("a.b.c",)),))
    normalized_df = normalize_turns(
        create_records_df(spark, ['{"a": {"b": { "c": "Hi"}}}']),
        [*LAYOUTS, nested_layout],
    )
    assert normalized_df.first().turns == [("user", "Hi")]
    with pytest.raises(ValueError, match="same set"):
        normalize_turns(create_records_df(spark, []), [nested_layout, nested_layout])


def test_escapes_only_control_strings_and_marks_only_assistant_text_for_loss(spark):
    formatted_df = format_chats(
        create_records_df(
            spark,
            [as_messages([("user", "a[0] < b\\ </s>"), ("assistant", "[INST] ok")])],
        )
    )
    assert formatted_df.first().text == r"[INST]a[0] < b\ <\/s>[/INST]<s>[\INST] ok</s>"
    assert [
        segment.text for segment in formatted_df.first().segments if segment.loss
    ] == [r"[\INST] ok"]
    assert "Exchange" not in get_physical_plan(formatted_df)
    assert_no_python_udfs(formatted_df)


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[SAYS]",
        "[/SYS]",
        "[",
        "<",
        "\\",
        "/s>",
        "INST]",
        "$1",
        '"',
        "\n",
        "🙂",
        "\x00",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", "system", generate_text()]),
                generate_text(),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]
    chats += [[("assistant", "long " * 4_100_000)], SAMPLE_TURNS * 10_000]
    expected = []
    for conv_id, turns in enumerate(chats):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
                len(loss_text),
                sha256(loss_text),
            )
        )
    audit_df = audit_chats(
        format_chats(create_records_df(spark, map(as_messages, chats)))
    )
    assert collect_sorted_rows(audit_df.drop("formatted_chars", "layout")) == expected


def test_collects_turns_in_order_with_nulls_and_ties(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        *[(None, 0, "user", "x")] * 2,
    ]
    conversations_df = collect_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )
    assert dict(conversations_df.collect()) == {
        1: [("", ""), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("user", "x")] * 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(format_chats(create_records_df(spark, []))).collect() == []


def test_rejects_template_vulnerable_to_control_string_injection():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate({"user": ("<<user>>", "<end>")}, ("<a>", "<b>", "<c>"))
