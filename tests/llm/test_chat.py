"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import itertools

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.chat import ChatTemplate, audit_formatting, format_conversations
from tests.comparison import assert_same_rows
from tests.llm.odd_rows import LONG_TEXT

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()
FRAGMENTS = [
    *TEMPLATE.control_strings,
    "\\",
    "[",
    "</",
    "INST]",
    "s>",
    "\n",
    "é\U0001f600",
]


def summary(conv_id, turns):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256_hex(transcript),
        len(assistant_text),
        sha256_hex(assistant_text),
    )


def test_turns_are_delimited_and_loss_spans_cover_only_assistant_text(frame):
    turns = [
        (1, 2, "assistant", "né</s>"),
        (1, 0, "system", "Be kind"),
        (1, 1, "user", "a\\b"),
    ]
    [row] = format_conversations(frame(SCHEMA, turns)).collect()
    assert row.formatted == r"[SYS]Be kind[/SYS][INST]a\\b[/INST][REPLY]né<\/s></s>"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"né<\/s>"]


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaped_text_has_no_control_strings_and_round_trips(text):
    [escaped] = TEMPLATE.escape(pa.array([text])).to_pylist()
    assert not any(control in escaped for control in TEMPLATE.control_strings)
    assert TEMPLATE.unescape(escaped) == text


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_texts_and_roles_containing_control_strings_round_trip(frame, turns_per_part):
    texts = list(map("".join, itertools.product(FRAGMENTS, repeat=2)))
    roles = itertools.cycle(
        ["user", "assistant", "tool", "[TURN]\\", "assistant", "system", ""]
    )
    turns = list(zip(roles, texts))
    conversations = {0: turns[:150], 1: turns[150:152], 2: turns[152:]}
    rows = [
        (conv_id, n, *turn)
        for conv_id, conv in conversations.items()
        for n, turn in enumerate(conv)
    ]
    audit = audit_formatting(frame(SCHEMA, rows[::-1]), turns_per_part=turns_per_part)
    expected = itertools.starmap(summary, conversations.items())
    assert_same_rows(audit.drop("formatted_chars"), expected)


def test_concatenated_parts_match_unsplit_conversation(frame):
    turns = frame(SCHEMA, [(1, n, "user", str(n)) for n in range(-5, 20)])
    parts = sorted(format_conversations(turns, turns_per_part=4).collect())
    assert [(p.part, p.formatted.count("[INST]")) for p in parts] == [
        *enumerate([4] * 6 + [1])
    ]
    assert (
        "".join(p.formatted for p in parts)
        == format_conversations(turns).first().formatted
    )


def test_part_size_limit_holds_with_duplicate_and_null_turn_numbers(frame, as_if_large):
    rows = [(1, 0, "user", "again")] * 300 + [
        (1, None, "user", f"{n:03}") for n in range(200)
    ]
    turns = frame(SCHEMA, rows[::-1]).repartition(3)
    parts = sorted(format_conversations(turns, turns_per_part=50).collect())
    texts = [[text for _, text in TEMPLATE.parse(part.formatted)] for part in parts]
    assert list(map(len, texts)) == [50] * 10
    assert list(itertools.chain(*texts)) == [text for *_, text in rows]


def test_edge_case_rows_have_deterministic_order_and_content(frame):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (2, 0, "assistant", LONG_TEXT),
        (None, 0, "user", "lost"),
    ]
    turns = frame(SCHEMA, rows).selectExpr(
        "*", "1 AS part", "2 AS turns", "3 AS formatted"
    )
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("assistant", "last"),
    ]
    expected = [summary(1, expected_turns), summary(2, [("assistant", LONG_TEXT)])]
    assert_same_rows(audit_formatting(turns).drop("formatted_chars"), expected)
    assert audit_formatting(frame(SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "frame_strings", [("[U]", "[U]]"), ("<u<", "[/U]"), ("#", "[/U]")]
)
def test_ambiguous_templates_are_rejected(frame_strings):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(roles=(("user", *frame_strings),))
