"""Tests for chat templates, the role state machine, and round-trip parsing of formatted conversations.

All conversation turns are synthetic.
"""

from dataclasses import replace
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewarden.llm.chat import (
    format_conversations,
    compute_round_trip_digests,
    filter_valid_segments,
)
from tablewarden.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate, RoleFormat
from tablewarden.sources.literals import create_literal_df
from tests.helpers import records, rows

# These markers overlap themselves and each other, which is the worst case for escaping.
CUSTOM_MARKER_TEMPLATE = ChatTemplate(
    roles={
        "user": RoleFormat("#>", "##"),
        "assistant": RoleFormat("><", "##", loss=True, loss_on_closing=True),
    },
    other=RoleFormat("<#", "<<"),
    name_end=">>",
    start="any",
    transitions={"any": {"user": "any", "assistant": "any"}},
    final=frozenset({"any"}),
)
TEXT_FRAGMENTS = (
    sorted(INSTRUCTION_TEMPLATE.markers) + list("\\<>[]/#s\n😀") + ["INST", "SYS"]
)
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


def make_turns_df(spark, turns):
    ddl = "conv_id long, turn long, role string, text string, loss string"
    return create_literal_df(spark, [(*turn, "clash") for turn in reversed(turns)], ddl)


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, CUSTOM_MARKER_TEMPLATE])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=4,
    )
)
def test_arbitrary_turns_round_trip_with_markers_escaped(template, turns):
    segments = [template.segments(role, text) for role, text in turns]
    formatted = template.prefix + "".join(
        segment_text for turn in segments for segment_text, _ in turn
    )
    assert [turn[:2] for turn in template.parse(formatted)] == turns
    assert not any(
        marker in body for _, (body, _), _ in segments for marker in template.markers
    )


def test_rejects_ambiguous_templates_and_text_outside_turns():
    with pytest.raises(ValueError, match="part of another"):
        replace(INSTRUCTION_TEMPLATE, prefix="INST")
    with pytest.raises(ValueError, match="unexpected"):
        list(INSTRUCTION_TEMPLATE.parse("[INST]hi[/INST] stray [ANSWER]"))


def test_loss_applies_only_to_assistant_text(spark):
    segments_df = format_conversations(
        make_turns_df(spark, [(1, 0, "user", "Hi </s>"), (1, 1, "assistant", "a\\b")])
    )
    assert rows(segments_df.orderBy("segment").select("text", "loss")) == [
        ("<s>", False),
        ("[INST]", False),
        ("Hi <\\/s>", False),
        ("[/INST]", False),
        ("[ANSWER]", False),
        ("a\\\\b", True),
        ("</s>", False),
    ]


@pytest.mark.parametrize("stretch_turns", [4096, 2, 1])
def test_state_machine_flags_invalid_role_order_for_any_chunk_size(
    spark, stretch_turns
):
    role_sequences = [
        "system user assistant",
        "user user assistant",
        "assistant",
        "user assistant user",
        "user tool assistant",
    ]
    turns = [
        (conv_id, turn, role, "")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles.split())
    ]
    segments_df = format_conversations(
        make_turns_df(spark, turns), stretch_turns=stretch_turns
    )
    assert dict(
        rows(compute_round_trip_digests(segments_df).select("conv_id", "fault"))
    ) == {
        0: None,
        1: "role not allowed in state asked",
        2: "role not allowed in state opened",
        3: "ends in state asked",
        4: "role not allowed in state asked",
    }
    assert set(rows(filter_valid_segments(segments_df).select("conv_id"))) == {(0,)}


def test_edge_case_conversations_round_trip(spark):
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (0, None, None),
            (1, "assistant", "b"),
            *[(1, "user", "a")] * 2,
            (None, "assistant", "[INST]\\"),
        ],
        2: [(0, "user", ""), (1, "assistant", "é😀</s>" * 50_000)],
        3: [
            (turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(12_000)
        ],
    }
    turns_df = make_turns_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id, conv_turns in conversations.items()
            for turn in conv_turns
        ],
    )
    digests = {
        row["conv_id"]: row
        for row in records(compute_round_trip_digests(format_conversations(turns_df)))
    }
    assert digests.keys() == conversations.keys() and digests[3]["fault"] is None
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        row = digests[conv_id]
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(conv_turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )


@pytest.mark.parametrize("stretch_turns", [4096, 3])
def test_round_trip_is_independent_of_segment_order_and_partitioning(
    spark, stretch_turns
):
    turns = [
        (size, turn, ("user", "assistant")[turn % 2], f"<s>{turn}")
        for size in range(9)
        for turn in range(size)
    ]
    segments_df = format_conversations(
        make_turns_df(spark, turns), stretch_turns=stretch_turns
    )
    assert dict(rows(segments_df.where("is_last").select("conv_id", "segment"))) == {
        n: 3 * n for n in range(1, 9)
    }
    expected = sorted(rows(compute_round_trip_digests(segments_df)))
    assert [row[:2] for row in expected] == [(size, size) for size in range(1, 9)]
    reversed_df = segments_df.orderBy("conv_id", "segment", ascending=False)
    noncontiguous_df = segments_df.repartitionById(
        2, segments_df.loss.cast("int")
    ).sortWithinPartitions("conv_id", "segment")
    assert (
        sorted(rows(compute_round_trip_digests(reversed_df)))
        == sorted(rows(compute_round_trip_digests(noncontiguous_df)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(compute_round_trip_digests(format_conversations(make_turns_df(spark, []))))
        == []
    )
