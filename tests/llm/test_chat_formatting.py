"""Exact round-trip tests for chat formatting. All turns defined here are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.llm.chat_formatting import compute_chat_digests, format_chats
from knotwork.llm.chat_templates import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Rendering,
    Turn,
)
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import assert_rows_equal, frame, rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
CHAT = [
    Turn("system", "Be brief."),
    Turn("user", "user"),
    Turn("assistant", "(hmm) 0"),
    Turn("user", " 1 "),
    Turn("assistant", "(well) assistant"),
]


def reference_digests(records: list[tuple]) -> list[tuple]:
    """Compute ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256`` from the raw turns."""
    chats = {}
    for conv_id, turn, role, text in records:
        chats.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    expected = []
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_hash, len(loss_text), loss_hash)
        )
    return expected


def extract_span_texts(rendering: Rendering) -> list[str | None]:
    text, spans, _ = rendering
    return [
        None if s.text_start is None else text[s.text_start : s.text_end] for s in spans
    ]


def format_tagged_turns(turns) -> str:
    return "".join(f"<|{role}|>{text}<|end|>" for role, text in turns)


TEMPLATE_FRAGMENTS = "<s> </s> [INST] [/INST] <<SYS>> <</SYS>> [ANSWER] [SAYS] [ROLE] < [ / \\ s> INST] 0 😀"
adversarial_text_strategy = st.lists(
    st.sampled_from([*TEMPLATE_FRAGMENTS.split(), "\n", " "]), max_size=6
).map("".join)
role_strategy = (
    st.sampled_from(["user", "assistant", "system"]) | adversarial_text_strategy
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.builds(Turn, role_strategy, adversarial_text_strategy),
        min_size=1,
        max_size=5,
    )
)
def test_text_and_role_cannot_inject_turns(turns):
    rendering = INSTRUCTION_TEMPLATE.locate(turns)
    assert INSTRUCTION_TEMPLATE.read(rendering.text) == turns
    assert list(map(INSTRUCTION_TEMPLATE.unescape, extract_span_texts(rendering))) == [
        turn.text for turn in turns
    ]
    boundaries = [0, *(span.end for span in rendering.turns)]
    assert [span.start for span in rendering.turns] + [
        len(rendering.text)
    ] == boundaries
    assert not rendering.rewritten_at


def test_template_can_number_and_trim_turns():
    def render(turns):
        return "".join(
            f"#{n} {role}: {text.strip()}\n" for n, (role, text) in enumerate(turns)
        )

    rendering = ChatTemplate(render, []).locate(CHAT)
    assert extract_span_texts(rendering) == [turn.text.strip() for turn in CHAT]
    assert rendering.turns[1] == ("user", 21, 35, 30, 34)
    assert not rendering.rewritten_at


def test_dropping_earlier_reasoning_rewrites_history():
    def render(turns):
        return format_tagged_turns(
            [(role, text.split(") ")[-1]) for role, text in turns[:-1]] + [turns[-1]]
        )

    rendering = ChatTemplate(render, ["<|"]).locate(CHAT)
    assert rendering.rewritten_at == [3]
    assert extract_span_texts(rendering) == [
        "Be brief.",
        "user",
        "0",
        " 1 ",
        "(well) assistant",
    ]


def test_moving_system_prompt_rewrites_history():
    def render(turns):
        last_user_index = max(
            (n for n, turn in enumerate(turns) if turn.role == "user"), default=1
        )
        return format_tagged_turns(
            [*turns[1:last_user_index], turns[0], *turns[last_user_index:]]
        )

    rendering = ChatTemplate(render, ["<|"]).locate(CHAT)
    assert rendering.rewritten_at == [3]
    assert extract_span_texts(rendering) == [turn.text for turn in CHAT]


def test_end_marker_and_sliding_window_rewrite_history():
    terminated = ChatTemplate(
        lambda turns: format_tagged_turns(turns) + "THE END", ["<|"]
    ).locate(CHAT)
    assert (terminated.rewritten_at, extract_span_texts(terminated)) == (
        [1, 2, 3, 4],
        [turn.text for turn in CHAT],
    )
    windowed = ChatTemplate(
        lambda turns: format_tagged_turns(turns[-2:]), ["<|"]
    ).locate(CHAT)
    assert windowed.rewritten_at == [2, 3, 4]
    assert extract_span_texts(windowed) == [None, None, None, " 1 ", "(well) assistant"]


def test_omitted_text_is_excluded_from_loss(spark):
    records = [(1, position, *turn) for position, turn in enumerate(CHAT)]
    window_template = ChatTemplate(
        lambda turns: "".join(f"{role}={text};" for role, text in turns[-2:]), []
    )
    formatted_df = format_chats(frame(spark, records, TURNS_SCHEMA), window_template)
    result_df = formatted_df.select("text", "loss", "rewritten_at")
    assert rows(result_df) == [
        ("user= 1 ;assistant=(well) assistant;", [(19, 35)], [2, 3, 4])
    ]


def test_conversation_digests_match_reference(spark, data_dir):
    records = table(data_dir, "conversations", "conv_id", "turn", "role", "text")
    actual = rows(
        compute_chat_digests(format_chats(frame(spark, records, TURNS_SCHEMA)))
    )
    assert_rows_equal([row[:5] for row in actual], reference_digests(records))


@pytest.mark.parametrize("part_turns", [256, 3])
def test_edge_case_rows(spark, part_turns):
    records = [(1, 0, "user", None), (1, 1, "assistant", ""), (1, None, None, "last")]
    records += [(2, 5, "assistant", "b")] * 2 + [
        (2, 5, "assistant", "a"),
        (2, -1, "tool", "\x00"),
    ]
    records += [(None, n, "assistant", "é😀\\") for n in range(4)]
    records += [(3, 0, "assistant", generate_text("long", 200_000) + "</s>")]
    conflicting_df = with_conflicting_columns(
        frame(spark, records, TURNS_SCHEMA)
    ).selectExpr("*", "9 part", "9 place")
    actual = rows(
        compute_chat_digests(
            format_chats(conflicting_df.repartition(3), part_turns=part_turns)
        )
    )
    assert_rows_equal([row[:5] for row in actual], reference_digests(records))


def test_long_conversation_is_split_into_equal_parts(spark):
    records = [
        (7, n // 400, ["user", "assistant"][n % 2], f"turn {n}") for n in range(1000)
    ]
    records += [(8, 0, "user", "hello")]
    formatted_df = format_chats(
        frame(spark, records, TURNS_SCHEMA).repartition(4), part_turns=100
    )
    part_sizes = rows(
        formatted_df.selectExpr("conv_id", "part", "n_parts", "size(turns)")
    )
    assert part_sizes == [*((7, part, 10, 100) for part in range(10)), (8, 0, 1, 1)]
    actual = rows(compute_chat_digests(formatted_df))
    assert [row[:5] for row in actual] == reference_digests(records)
    assert actual[1][5:] == (len("<s>[INST]hello[/INST]"), False)


def test_empty_input(spark):
    assert (
        rows(compute_chat_digests(format_chats(frame(spark, [], TURNS_SCHEMA)))) == []
    )
