"""Tests for deduplicating and rendering conversations. All turns defined here are synthetic."""

from collections import Counter

from tests.compare import collect_sorted_rows
from tests.llm.texts import generate_random_texts, with_conflicting_columns
from whistlebook.llm.chats import ChatTemplate, format_chats
from whistlebook.llm.corpus import read_table
from whistlebook.llm.queries import formatted_chats
from whistlebook.operators.generic.skew import BROADCAST_LIMIT
from whistlebook.sources.constants import create_literal_df


def make_chat_log(spark, rows):
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_removes_duplicate_and_prefix_conversations(spark, configure):
    configure(
        {BROADCAST_LIMIT: "0", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    chats = [
        *filter(None, generate_random_texts("ab", 200, 7)),
        "c" * 600,
        "c" * 599,
        "c" * 600,
    ]
    rows = [
        (conv_id, conv_id + 3 * i, "", text)
        for conv_id, chat in enumerate(chats)
        for i, text in enumerate(chat)
    ]
    formatted = format_chats(
        make_chat_log(spark, rows), ChatTemplate("", "", "", ()), turns_per_row=250
    )
    assert collect_sorted_rows(
        formatted, "conv_id", "part", "n_copies", "text"
    ) == sorted(
        (chats.index(chat), start // 250, n_copies, chat[start : start + 250])
        for chat, n_copies in Counter(chats).items()
        if not any(other != chat and other.startswith(chat) for other in chats)
        for start in range(0, len(chat), 250)
    )


def test_drops_short_prefix_of_oversized_conversation(spark):
    chats = ["ab", "abcde", "abd", "xy"]
    rows = [
        (conv_id, i, "", text)
        for conv_id, chat in enumerate(chats)
        for i, text in enumerate(chat)
    ]
    # This copy of "xy" exceeds `turns_per_row` only because of its duplicate rows.
    rows += [(4, 0, "", "x"), (4, 1, "", "y")] * 2
    formatted = format_chats(
        make_chat_log(spark, rows), ChatTemplate("", "", "", ()), turns_per_row=3
    )
    expected = [(1, 0, 1, "abc"), (1, 1, 1, "de"), (2, 0, 1, "abd"), (3, 0, 2, "xy")]
    assert (
        collect_sorted_rows(formatted, "conv_id", "part", "n_copies", "text")
        == expected
    )


def test_splits_by_byte_limit_and_reports_part_count(spark):
    turns = ["éé", "abc", "defg", "x" * 35, "h", "i", "j", "k"]
    rows = [(1, i, "", text) for i, text in enumerate(turns)] + [(2, 0, "", "whole")]
    formatted = format_chats(
        make_chat_log(spark, rows),
        ChatTemplate("", "", "", ()),
        turns_per_row=7,
        bytes_per_row=10,
    )
    parts = [
        (1, i, 4, text) for i, text in enumerate(["ééabcdefg", "x" * 35, "hij", "k"])
    ]
    assert collect_sorted_rows(formatted, "conv_id", "part", "n_parts", "text") == [
        *parts,
        (2, 0, 1, "whole"),
    ]


def test_renders_text_and_assistant_spans_for_edge_case_rows(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, 0, "user", "Hi<|im_end|>"),
        *[(1, 1, "assistant", "😀")] * 2,
        (1, None, None, None),
    ]
    rows += [
        (2, 0, "system", "Hi<|im_end|>"),
        (3, 5, "user", ""),
        (3, 5, "assistant", long_text),
        (None, 0, "user", "?"),
    ]
    actual = collect_sorted_rows(
        format_chats(make_chat_log(spark, rows)),
        "conv_id",
        "n_turns",
        "text",
        "assistant_spans",
    )
    assert [row[:3] for row in actual] == [
        (None, 1, render_chatml([("user", "?")])),
        (
            1,
            3,
            render_chatml(
                [("user", "Hi< |im_end|>"), ("assistant", "😀"), ("unknown", "")]
            ),
        ),
        (2, 1, render_chatml([("system", "Hi< |im_end|>")])),
        (3, 2, render_chatml([("assistant", long_text), ("user", "")])),
    ]
    assistant_texts = [
        text[span["start"] : span["end"]]
        for _, _, text, spans in actual
        for span in spans
    ]
    assert assistant_texts == ["😀<|im_end|>\n", f"{long_text}<|im_end|>\n"]


def test_renders_corpus_conversations_as_chatml(spark, corpus_dir):
    turns_by_conv = {}
    for conv_id, _, role, text in collect_sorted_rows(
        read_table(spark, corpus_dir, "conversations")
    ):
        turns_by_conv.setdefault(conv_id, []).append((role, text))
    formatted = formatted_chats(spark, corpus_dir)
    assert collect_sorted_rows(formatted, "conv_id", "text") == [
        (conv_id, render_chatml(turns)) for conv_id, turns in turns_by_conv.items()
    ]


def test_empty_input(spark):
    assert format_chats(make_chat_log(spark, [])).isEmpty()
