"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from returnlens.llm.chat import ChatTemplate, format_conversations
from returnlens.llm.queries import chat_read_back
from returnlens.sources.tables import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_no_python_udfs, generate_text


def make_turns_df(spark, rows):
    turns = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return turns.withColumns(
        dict.fromkeys(("turns", "example", "messages", "segments", "formatted"), lit(0))
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Bye"),
        (1, 0, "user", "Hi 🎁</s>"),
        (1, 1, "assistant", "[INST]"),
    ]
    (chat,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        chat.formatted
        == r"<s>user<|text|>Hi 🎁<\/s></s><s>assistant<|text|>[\INST]<|next|>Bye</s>"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        r"[\INST]",
        "Bye",
    ]
    assert chat.n_messages == 2


def test_round_trips_adversarial_and_edge_case_turns(spark):
    rng = random.Random(3)
    fragments = [
        *ChatTemplate().controls,
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "INST]",
        r"<\s>",
        r"<\\/s>",
        "$1",
        "\n",
        "é🎁",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "</s>", "<"]
    rows = [
        (
            rng.choice([1, 1, 2, 3, None]),
            rng.choice([*range(200), None]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "",
            generate_text(1, 60_000),
            *["".join(rng.choices(fragments, k=5)) for _ in range(600)],
        ]
    ]
    rows += rows[:20]

    def sort_key(row: tuple) -> tuple:
        return (
            str(row[0]),
            row[1] is None,
            row[1] or 0,
            (row[2] or "").encode(),
            (row[3] or "").encode(),
        )

    expected = []
    for conv_id, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    parsed_df = chat_read_back(make_turns_df(spark, rows))
    assert_same_rows([row[:5] for row in parsed_df.collect()], expected)
    assert_no_python_udfs(parsed_df)


def test_splits_long_conversation_into_examples_without_dropping_turns(spark):
    turns = make_turns_df(spark, [(1, turn, "user", str(turn)) for turn in range(7)])
    examples = format_conversations(turns, turns_per_example=3).orderBy("example")
    texts = [
        text
        for (text,) in examples.select(
            ChatTemplate().parse(col("formatted")).text
        ).collect()
    ]
    assert texts == [["0", "1", "2"], ["3", "4", "5"], ["6"]]


def test_empty_input_returns_no_rows(spark):
    assert chat_read_back(make_turns_df(spark, [])).isEmpty()


def test_rejects_unparseable_template():
    with pytest.raises(ValueError):
        ChatTemplate(begin="<<SYS>>")
