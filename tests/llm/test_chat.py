"""Tests for chat formatting. All chat turns are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from orderlake.llm.chat import (
    INSTRUCT,
    START_STATE,
    ChatTemplate,
    Role,
    assemble_conversations,
    build_chat_segments,
)
from orderlake.operators.sequences import SKEW_THRESHOLD_ROWS
from tests.llm.support import add_conflicting_columns
from tests.support import values

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "n": "narrator"}


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def collect_parsed_turns(turns_df):
    parsed_df = assemble_conversations(build_chat_segments(turns_df)).withColumn(
        "turns", INSTRUCT.parse(col("formatted"))
    )
    return {
        conv_id: [tuple(turn.values()) for turn in parsed_turns]
        for conv_id, parsed_turns in values(parsed_df, "conv_id", "turns")
    }


def test_loss_mask_includes_only_assistant_text(spark):
    segments_df = build_chat_segments(
        turns(spark, [(1, 5, "assistant", "Bye </s>"), (1, 2, "user", "Hi")])
    )
    assert [
        row[2:] for row in values(segments_df, "position", "part", "text", "loss")
    ] == [
        ("[INST]", False),
        ("Hi", False),
        ("[/INST]", False),
        ("<s>", False),
        ("Bye <\\/s>", True),
        ("</s>", False),
    ]
    assert values(assemble_conversations(segments_df), "formatted") == [
        "[INST]Hi[/INST]<s>Bye <\\/s></s>"
    ]


def test_template_can_include_closing_marker_in_loss(spark):
    assistant = replace(INSTRUCT.roles["assistant"], loss_on_closer=True)
    template = replace(INSTRUCT, roles={**INSTRUCT.roles, "assistant": assistant})
    segments_df = build_chat_segments(
        turns(spark, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Bye")]), template
    )
    assert values(segments_df.where("loss"), "text") == ["</s>", "Bye"]


def test_state_machine_finds_first_out_of_order_turn(spark):
    expected = {
        "sua": (None, True),
        "uata": (None, True),
        "uau": (None, False),
        "a": (0, True),
        "uua": (1, True),
        "uasua": (2, True),
        "uan": (2, False),
    }
    rows = [
        (conv_id, turn, ROLES[role], "…")
        for conv_id, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    actual = values(
        assemble_conversations(build_chat_segments(turns(spark, rows))),
        "conv_id",
        "first_fault",
        "is_complete",
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_texts_and_roles_containing_control_markers_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT.markers,
        "\\",
        "\\\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "🧺",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (
                rng.choice([*ROLES.values(), make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for conv_id in range(150)
    }
    turns_df = turns(
        spark,
        [
            (conv_id, position, *turn)
            for conv_id in conversations
            for position, turn in enumerate(conversations[conv_id])
        ],
    )
    assert collect_parsed_turns(turns_df) == conversations
    escaped_texts = values(build_chat_segments(turns_df).where("part = 1"), "text")
    assert not any(
        marker in text for text in escaped_texts for marker in INSTRUCT.markers
    )


def test_turn_order_is_deterministic_with_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "[INST] \\ " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    input_df = add_conflicting_columns(
        turns(spark, [*rows, (None, 0, "user", long_text)]), "position", "state", "loss"
    )
    assert collect_parsed_turns(input_df) == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("user", long_text)],
    }


def test_skewed_conversation_is_formatted_and_validated_across_partitions(
    spark, as_if_large
):
    n_turns = SKEW_THRESHOLD_ROWS + 10
    turn = col("id")
    role = when((turn % 2 == 0) | (turn == 30_001), "user").otherwise("assistant")
    turns_df = spark.range(n_turns).withColumns(
        {"conv_id": lit(1), "turn": turn, "role": role, "text": lit("…")}
    )
    texts_df = build_chat_segments(turns_df).where("part = 1").cache()
    assert values(texts_df.where("NOT in_order"), "position") == [30_001, 30_002]
    assert (
        max(values(texts_df.groupBy(spark_partition_id()).count(), "count"))
        < n_turns * 0.6
    )
    texts_df.unpersist()


def test_empty_input_returns_no_segments(spark):
    assert collect_parsed_turns(turns(spark, [])) == {}


@pytest.mark.parametrize("opener", ["{", "<a\\>", "</>x", "###", "[ROLE]"])
def test_rejects_template_with_unparseable_markers(opener):
    with pytest.raises(ValueError):
        ChatTemplate(
            {"user": Role(opener, "</>", allowed_in=(START_STATE,), leads_to="asked")},
            ("asked",),
        )
