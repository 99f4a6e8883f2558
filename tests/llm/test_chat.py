"""Conversations round-trip exactly through formatting and parsing. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from martflow.llm import queries
from martflow.llm.chat import ChatTemplate, format_conversations, parse_turns
from tests.llm import corpus

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn>\n",
    "<text>",
    "<\\text>",
    "<\\\\/turn>",
    "<",
    "turn>",
]
ADVERSARIAL_FRAGMENTS += ["\\", "\n", "\ufeff", "😀", "$1"]


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_consecutive_turns_with_same_role_share_a_block(spark):
    rows = [
        (1, 2, "assistant", "Yes."),
        (1, 1, "user", "</turn>?"),
        (1, 0, "user", "Hé"),
        (1, 3, "assistant", None),
    ]
    (chat,) = format_conversations(corpus.table(spark, rows, TURNS_SCHEMA)).collect()
    assert (
        chat.formatted
        == "<turn>user<text>Hé<text><\\/turn>?</turn>\n<turn>assistant<text>Yes.<text></turn>\n"
    )
    assert [chat.formatted[span.start : span.end] for span in chat.loss_spans] == [
        "Yes.",
        "",
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(8)
    roles = ["user", "assistant", "assistant", None, "", "<text>\n"]
    choices = [None, *range(40)], [None, *range(6)], roles
    rows = [
        (*map(rng.choice, choices), "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=3)))
        for _ in range(400)
    ]
    rows += [
        *rows[:20],
        *((50, 1, "assistant", text) for text in corpus.EDGE_CASE_TEXTS),
    ]
    rows += [
        (51, turn_index, roles[turn_index % 2], f"turn {turn_index}")
        for turn_index in range(5000)
    ]
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn_index, role, text in rows:
        turns_by_conv_id[conv_id].append(
            (turn_index is None, turn_index or 0, role or "", text or "")
        )

    actual = {
        row.conv_id: tuple(row)[1:5]
        for row in queries.chat_digests(
            corpus.table(spark, rows, TURNS_SCHEMA)
        ).collect()
    }
    assert actual.keys() == turns_by_conv_id.keys()
    for conv_id, turns in turns_by_conv_id.items():
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assert actual[conv_id] == (
            len(turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )


def test_long_conversation_can_be_split_across_rows(spark):
    rows = [
        (
            1,
            turn_index,
            "user" if turn_index % 3 else "assistant",
            f"<|end|>{turn_index}",
        )
        for turn_index in range(50)
    ]
    template = ChatTemplate("<|start|>", "<|part|>", "<|end|>")
    segments_df = format_conversations(
        corpus.table(spark, rows, TURNS_SCHEMA), template, turns_per_row=8
    )
    parsed = (
        segments_df.select("segment", parse_turns(col("formatted"), template))
        .orderBy("segment")
        .collect()
    )
    assert len(parsed) == 7 and [
        tuple(turn) for _, turns in parsed for turn in turns
    ] == [row[2:] for row in rows]


def test_handles_empty_input_and_rejects_unsafe_templates(spark):
    assert format_conversations(corpus.table(spark, [], TURNS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        ChatTemplate(begin="### ")
