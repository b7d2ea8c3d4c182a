"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

from collections import defaultdict
from itertools import groupby
from random import Random

import pytest

from crewload.llm.chat import CLOSE, END_ROLE, NEXT, OPEN, audit_chats, format_chats
from tests.helpers import tuples
from tests.llm.corpus import sha256_hex, make_corpus_df, sort_rows, generate_text

FRAGMENTS = [
    OPEN,
    END_ROLE,
    NEXT,
    CLOSE,
    "&",
    "lt;",
    "&lt;",
    "&amp;",
    "\\",
    "😀",
    "\ufeff",
    "\n",
]


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(
    spark, tmp_path
):
    messages = [
        ("user", "a<b"),
        ("assistant", "😀 &"),
        ("assistant", "yes"),
        ("user", None),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    (row,) = format_chats(
        make_corpus_df(spark, tmp_path, rows[::-1], "conversations")
    ).collect()
    assert row.transcript == (
        "<turn><role>user</role>a&lt;b</turn>\n"
        "<turn><role>assistant</role>😀 &amp;<next/>yes</turn>\n"
        "<turn><role>user</role></turn>\n"
    )
    assert [row.transcript[start:end] for start, end in row.loss_spans] == [
        "😀 &amp;",
        "yes",
    ]


def reference_render_chat(messages: list[tuple[str, str]]) -> str:
    escaped = (
        [part.replace("&", "&amp;").replace("<", "&lt;") for part in turn]
        for turn in messages
    )
    return "".join(
        f"{OPEN}{role}{END_ROLE}{NEXT.join(text for _, text in block)}{CLOSE}"
        for role, block in groupby(escaped, lambda turn: turn[0])
    )


@pytest.mark.parametrize("turns_per_part", [1000, 3, 1])
def test_random_conversations_match_reference_and_round_trip(
    spark, tmp_path, turns_per_part
):
    rng = Random(1)
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-2, 9)]),
            rng.choice(["user", "assistant", "assistant", None, f"a{END_ROLE}"]),
            rng.choice(
                [None, *("".join(rng.choices(FRAGMENTS, k=n)) for n in range(6))]
            ),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (50, 0, "assistant", generate_text(1, 30_000))]
    rows += [
        (51, turn, ("user", "assistant")[turn % 2], f"é{turn}") for turn in range(3000)
    ]
    turns = sorted(
        (str(n), turn is None, turn or 0, r or "", t or "", n) for n, turn, r, t in rows
    )
    expected_audit, expected_transcripts = [], {}
    for conv_id, group in groupby(turns, lambda turn: turn[-1]):
        messages = [turn[3:5] for turn in group]
        serialized = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = expected_transcripts[conv_id] = reference_render_chat(messages)
        expected_audit.append(
            (
                conv_id,
                len(messages),
                sha256_hex(serialized),
                len(loss_text),
                sha256_hex(loss_text),
                len(transcript),
            )
        )
    chats = make_corpus_df(spark, tmp_path, rows, "conversations")
    formatted = format_chats(chats, turns_per_part=turns_per_part)
    actual_transcripts = defaultdict(str)
    for row in sorted(
        formatted.collect(), key=lambda row: (row.part is None, row.part)
    ):
        actual_transcripts[row.conv_id] += row.transcript
    assert actual_transcripts == expected_transcripts
    assert tuples(audit_chats(formatted)) == sort_rows(expected_audit)
    assert formatted.filter("conv_id = 51").count() == 3000 / turns_per_part
    assert not set(chats.inputFiles()) & set(formatted.inputFiles())


def test_preserves_control_strings_from_other_templates(spark, tmp_path):
    text = r"\### Assistant: </turn> ok"
    rows = [(-7, 0, "user", text), (-7, 1, "assistant", text)]
    (row,) = audit_chats(
        format_chats(make_corpus_df(spark, tmp_path, rows, "conversations"))
    ).collect()
    turns_hash = sha256_hex(f"user\n{text}\nassistant\n{text}\n")
    assert row[:5] == (-7, 2, turns_hash, len(text), sha256_hex(text))


def test_empty_input_returns_no_conversations(spark, tmp_path):
    assert audit_chats(
        format_chats(make_corpus_df(spark, tmp_path, [], "conversations"))
    ).isEmpty()
