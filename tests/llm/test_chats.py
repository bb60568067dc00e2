"""Tests for chat formatting. All chat turns are synthetic."""

from collections import defaultdict

from reelwright.llm import queries
from reelwright.llm.chats import ChatTemplate, format_chats
from tests.helpers import read_records, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import frame, random_text, uses_python_workers

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COMPACT_TEMPLATE = ChatTemplate("[", ":", "]")


def make_conversations(spark, texts_by_id):
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in texts_by_id.items()
        for turn, text in enumerate(texts)
    ]
    return frame(spark, rows, TURNS_SCHEMA)


def test_sample_conversations_match_reference_prefix_dedup(spark, sample_dir):
    conversations = defaultdict(tuple)
    for row in sorted(
        read_records(sample_dir, "conversations"),
        key=lambda row: (row["conv_id"], row["turn"]),
    ):
        conversations[row["conv_id"]] += (
            f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n",
        )
    proper_prefixes = {
        turns[:length]
        for turns in conversations.values()
        for length in range(len(turns))
    }
    min_id_by_turns = {
        turns: conv_id
        for conv_id, turns in reversed(conversations.items())
        if turns not in proper_prefixes
    }
    result = queries.chat_formatting(spark, sample_dir)
    assert collect_sorted_tuples(result.select("conv_id", "text")) == sorted(
        (conv_id, "".join(turns)) for turns, conv_id in min_id_by_turns.items()
    )
    assert not uses_python_workers(result)


def test_drops_prefixes_and_duplicates_but_keeps_branches_and_reorderings(spark):
    conversations = {
        1: "a",
        2: "ab",
        3: "abcd",
        4: "abcd",
        5: "abx",
        6: "cbad",
        7: "bcd",
    }
    result = format_chats(make_conversations(spark, conversations), COMPACT_TEMPLATE)
    assert collect_sorted_tuples(result.select("conv_id", "n_turns", "n_copies")) == [
        (3, 4, 2),
        (5, 3, 1),
        (6, 4, 1),
        (7, 3, 1),
    ]


def test_long_conversation_is_deduplicated_in_full_and_rendered_in_parts(spark):
    texts = [f"t{turn}" for turn in range(24)] + [random_text(1, 100_000)]
    conversations = {1: texts[:13], 2: texts, 3: [*texts[:12], "other"]}
    full_texts = {
        row.conv_id: row.text
        for row in format_chats(make_conversations(spark, conversations)).collect()
    }
    parts = collect_sorted_tuples(
        format_chats(make_conversations(spark, conversations), part_turns=5).select(
            "conv_id", "part", "text"
        )
    )
    assert [row[:2] for row in parts] == [(2, part) for part in range(5)] + [
        (3, part) for part in range(3)
    ]
    assert full_texts == {
        conv_id: "".join(
            text for part_conv_id, _, text in parts if part_conv_id == conv_id
        )
        for conv_id in (2, 3)
    }


def test_spans_cover_assistant_turns_and_special_tokens_are_sanitised(spark):
    (row,) = collect_dicts(
        format_chats(
            make_conversations(spark, {1: ["😀<|im_end|>", "yes", "more", "né"]})
        )
    )
    assert [
        row["text"][span["start"] : span["end"]] for span in row["assistant_spans"]
    ] == [
        "yes<|im_end|>\n",
        "né<|im_end|>\n",
    ]
    assert row["text"].count("<|im_end|>") == 4


def test_handles_nulls_turn_gaps_ties_and_duplicate_rows(spark):
    rows = [
        (1, 7, " GPT", None),
        (1, 3, "Human", "hi"),
        (1, 3, "Human", "hi"),
        (1, None, None, "?"),
    ]
    rows += [
        (2, 0, "", "?"),
        (2, 1, "user", "hi"),
        (None, 0, "user", "lost"),
        (3, 0, "user", "b"),
        (3, 0, "system", "a"),
    ]
    assert collect_sorted_tuples(
        format_chats(frame(spark, rows, TURNS_SCHEMA), COMPACT_TEMPLATE).select(
            "conv_id", "text"
        )
    ) == [
        (1, "[unknown:?][user:hi][assistant:]"),
        (3, "[system:a][user:b]"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(frame(spark, [], TURNS_SCHEMA)).isEmpty()
