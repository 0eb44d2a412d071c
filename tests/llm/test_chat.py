"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dugout.llm.chat import chat_checksums, format_chats
from dugout.llm.chat_grammar import ChatTemplate, GrammarError, Turn
from dugout.llm.tables import CONVERSATIONS
from tests.llm.texts import random_text, with_clashing_columns
from tests.support import dicts, group_by_columns, limited_session, physical_plan

DEFAULT_TEMPLATE = ChatTemplate()
NAMED_ROLES_TEMPLATE = ChatTemplate(
    "<|begin|>", roles=(), other=("<|start|>", "<|sep|>", "<|end|>")
)

FRAGMENTS = [*DEFAULT_TEMPLATE.controls, *NAMED_ROLES_TEMPLATE.controls]
FRAGMENTS += ["<", "[", "\\", "/s>", "INST]", "|end|>", "a\n"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, NAMED_ROLES_TEMPLATE])
@given(st.lists(st.builds(Turn, ROLES, ADVERSARIAL_TEXT), max_size=5))
def test_turns_round_trip_and_mask_covers_assistant_text(template, turns):
    text, spans, _ = template.render(turns)
    assert [turn for turn, _ in template.parse(text)] == turns
    masked = [text[start:end] for start, end in spans]
    assert not any(control in part for part in masked for control in template.controls)
    assert list(map(template.unescape, masked)) == [
        t.text for t in turns if t.role == "assistant"
    ]


def test_escapes_only_turns_with_control_tokens():
    turns = [Turn("user", "a\\b [x] <y>"), Turn("assistant", "</s>[INST] ok [/INST]")]
    assert DEFAULT_TEMPLATE.render(turns) == (
        "<s>[INST]a\\b [x] <y>[/INST][REPLY]<\\/s>[\\INST] ok [\\/INST]</s>",
        [(34, 58)],
        1,
    )


@pytest.mark.parametrize("text", ["<s>stray", "<s>[INST]open", "<s>[INST]wrong</s>"])
def test_parse_rejects_malformed_text(text):
    with pytest.raises(GrammarError):
        list(DEFAULT_TEMPLATE.parse(text))


@pytest.mark.parametrize("group_rows", [1_000_000, 5])
def test_edge_case_conversations_round_trip_with_and_without_segmentation(
    spark, group_rows
):
    long_chat = [
        (n, ("user", "assistant")[n % 2], f"</s>{random_text(30, n)}")
        for n in range(40)
    ]
    chats = {
        1: [
            (0, "user", None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", ""),
        ],
        2: [
            (5, None, "x"),
            (6, "assistant", random_text(20_000, 1)),
            (None, "tool", "last"),
        ],
        3: long_chat,
        None: [(0, "assistant", "same")] * 12,
    }
    rows = [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns]
    turns = limited_session(spark, group_rows).createDataFrame(
        rows[::-1], CONVERSATIONS.schema
    )
    formatted = format_chats(with_clashing_columns(turns))
    segments = group_by_columns(dicts(formatted), "conv_id")
    checksums = group_by_columns(dicts(chat_checksums(formatted)), "conv_id")
    assert (len(segments[(3,)]) > 1) == (group_rows == 5)

    for conv_id, conv_turns in chats.items():
        expected = [Turn(role or "", text or "") for _, role, text in conv_turns]
        sorted_segments = sorted(segments[(conv_id,)], key=lambda row: row["segment"])
        text = "".join(row["text"] for row in sorted_segments)
        assert text == DEFAULT_TEMPLATE.render(expected).text
        transcript = "".join(f"{role}\n{content}\n" for role, content in expected)
        assistant_text = "".join(
            content for role, content in expected if role == "assistant"
        )
        digests = [
            hashlib.sha256(part.encode()).hexdigest()
            for part in (transcript, assistant_text)
        ]
        (row,) = checksums[(conv_id,)]
        assert list(row.values())[1:] == [
            len(conv_turns),
            digests[0],
            len(assistant_text),
            digests[1],
            len(text),
        ]


def test_typical_conversations_require_one_shuffle(spark, small_tables):
    formatted = format_chats(CONVERSATIONS.read(spark, small_tables))
    assert physical_plan(chat_checksums(formatted)).count("hashpartitioning") == 1


def test_empty_input_returns_no_rows(spark):
    assert chat_checksums(
        format_chats(spark.createDataFrame([], CONVERSATIONS.schema))
    ).isEmpty()
