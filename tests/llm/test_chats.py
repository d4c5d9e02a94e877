"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from backglance.llm.chats import (
    ChatTemplate,
    compute_chat_digests,
    resolve_messages,
    format_chats,
    turns_to_events,
)
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import get_query_plan, collect_rows

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    event_log = [
        (0, "message", "user", "Wat is 2+2?"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Fi"),
        (0, "edit", None, "What is 2+2?"),
        (1, "delta", None, "ve"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Fo"),
        (1, "typing", "user", "ignored"),
        (1, "delta", None, "ur"),
        (2, "message", "user", "Never mind"),
        (2, "delete", None, None),
        (2, "delta", None, "too late"),
        (3, "delete", "user", None),
        (3, "edit", None, "Restored"),
        (4, "delta", None, "ha"),
        (4, "delta", None, "ha"),
        (4, None, None, "ignored"),
    ]
    events = [
        (1, turn, 0, seq, *rest) for seq, (turn, *rest) in enumerate(event_log)
    ] * 2
    events += [
        (1, 5, 0, 1, "delta", None, "c"),
        (1, 5, 0, 1, "edit", None, "b"),
        (1, 5, 0, None, "edit", "tool", "a"),
    ]
    random.Random(0).shuffle(events)
    assert sorted(
        collect_rows(
            resolve_messages(table(spark, events, EVENT_SCHEMA)).select(
                "turn", "role", "text"
            )
        )
    ) == [
        (0, "user", "What is 2+2?"),
        (1, "assistant", "Four"),
        (3, "user", "Restored"),
        (4, "", "haha"),
        (5, "tool", "bc"),
    ]


def test_loss_mask_covers_assistant_text_and_control_tokens_are_escaped(spark):
    turns = [(1, 0, "user", "🙂</s>"), (1, 1, "assistant", "a\\[INST]")]
    formatted = format_chats(turns_to_events(table(spark, turns, TURN_SCHEMA)))
    (chat,) = formatted.collect()
    assert (
        chat.text == r"[INST]user[/INST]🙂<\/s></s>[INST]assistant[/INST]a\\[\INST]</s>"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [r"a\\[\INST]"]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|says|>", "<|end|>", reserved=())],
)
def test_arbitrary_text_round_trips_through_multipart_conversation(spark, template):
    rng = random.Random(1)
    fragments = [
        template.opening,
        template.separator,
        template.closing,
        "<s>",
        "\\",
        "<",
        "[",
        "/s>",
        "|end|>",
        "$0",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 300_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    messages = [
        (rng.choice(["user", "assistant", None, template.closing]), text)
        for text in texts
    ]
    null_turn_messages = [
        (None, "b"),
        ("assistant", "same"),
        ("assistant", "same"),
        ("user", None),
        ("user", "a"),
    ]
    turns = [(7, turn - 5, *row) for turn, row in enumerate(messages)] + [
        (7, None, *row) for row in reversed(null_turn_messages)
    ]

    formatted = format_chats(
        turns_to_events(table(spark, [*turns, (None,) * 4], TURN_SCHEMA)),
        template,
        part_turns=16,
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for role, text in messages + null_turn_messages
    )
    assistant_text = "".join(
        text or ""
        for role, text in messages + null_turn_messages
        if role == "assistant"
    )
    assert [
        row[:5]
        for row in collect_rows(
            compute_chat_digests(formatted, template).orderBy("conv_id")
        )
    ] == [
        (None, 1, sha256("\n\n"), 0, sha256("")),
        (
            7,
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        ),
    ]
    assert formatted.count() > 10


@pytest.mark.usefixtures("all_heavy", "many_partitions")
def test_splits_large_conversation_with_duplicate_turn_numbers(spark):
    turns = (
        [(1, 0, "user", "ping")] * 100
        + [(1, None, "assistant", "pong")] * 100
        + [(2, 5, "user", "hi")]
    )
    formatted = format_chats(
        turns_to_events(table(spark, turns, TURN_SCHEMA)), part_turns=16
    )
    assert max(row.text.count("</s>") for row in formatted.collect()) == 16
    expected = [
        (1, 200, sha256("user\nping\n" * 100 + "assistant\npong\n" * 100)),
        (2, 1, sha256("user\nhi\n")),
    ]
    assert (
        sorted(row[:3] for row in collect_rows(compute_chat_digests(formatted)))
        == expected
    )


def test_message_resolution_and_rendering_share_one_shuffle(spark, tmp_path):
    table(spark, [], EVENT_SCHEMA).write.parquet(str(tmp_path / "log"))
    formatted = format_chats(spark.read.parquet(str(tmp_path / "log")))
    assert get_query_plan(formatted).count(") Exchange") == 1
    assert compute_chat_digests(formatted).count() == 0


@pytest.mark.parametrize(
    "controls", [("<a>", "<a>b", "<c>"), ("<a<", "<b>", "<c>"), ("#", "<b>", "<c>")]
)
def test_rejects_ambiguous_control_tokens(controls):
    with pytest.raises(ValueError):
        ChatTemplate(*controls)
