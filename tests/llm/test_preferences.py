"""Tests that prompt and completion reconstruct the conversation and masks cover the responses. Chats are synthetic."""

from __future__ import annotations

import random

import pytest

from shelfline.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import create_documents_df
from tests.support import collect_sorted_rows

DDL = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(
    start="<", after_role=":", end=">", after_turn="", trained_role="bot"
)


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return create_documents_df(spark, rows + rows[::3], DDL)


def test_formats_valid_and_invalid_preference_pairs(spark, capsys):
    question = ("me", "Tea?")
    yes = ("bot", "Yes 🍵")
    no = ("bot", "No")
    pairs = {
        None: ([question, yes], [question, no]),
        1: ([question, yes, question, yes], [question, no, question, yes]),
        2: ([question, yes], [question, yes]),
        3: ([question, yes], [question]),
        4: ([question, yes], []),
        5: ([yes], [no]),
        6: ([question, ("bot", "x><me:y")], [question, no]),
        7: ([(None, None), ("bot", None)], [("", ""), question, no]),
    }
    chosen_df, rejected_df = (
        create_turns_df(spark, {conv_id: pair[side] for conv_id, pair in pairs.items()})
        for side in (0, 1)
    )
    formatted_df = format_preferences(chosen_df, rejected_df, PLAIN_TEMPLATE).drop(
        "part"
    )
    assert collect_sorted_rows(formatted_df) == [
        (None, 1, "<me:Tea?><bot:", "Yes 🍵>", "No>", [(0, 6)], [(0, 3)], "ok"),
        (
            1,
            1,
            "<me:Tea?><bot:",
            "Yes 🍵><me:Tea?><bot:Yes 🍵>",
            "No><me:Tea?><bot:Yes 🍵>",
        )
        + ([(0, 6), (20, 26)], [(0, 3), (17, 23)], "ok"),
        (2, 2, "<me:Tea?><bot:Yes 🍵>", "", "", [], [], "identical"),
        (3, 1, "<me:Tea?>", "<bot:Yes 🍵>", "", [(5, 11)], [], "no_answer"),
        (4, 0, "", "<me:Tea?><bot:Yes 🍵>", "", [(14, 20)], [], "one_sided"),
        (5, 0, "<bot:", "Yes 🍵>", "No>", [(0, 6)], [(0, 3)], "no_prompt"),
        (6, 1, "<me:Tea?><bot:", "x><me:y>", "No>", [(0, 8)], [(0, 3)], "has_marker"),
        (7, 1, "<:>", "<bot:>", "<me:Tea?><bot:No>", [(5, 6)], [(14, 17)], "ok"),
    ]
    formatted_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("turns_per_row", [1024, 4])
def test_conversations_round_trip_for_any_turns_per_row(spark, turns_per_row):
    rng = random.Random(1)

    def generate_turns(n_turns):
        texts = ["", "é", "so\nso", "long " * 9000]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(n_turns)
        ]

    prefixes = {conv_id: generate_turns(rng.randint(1, 10)) for conv_id in range(60)}
    sides = [
        {
            conv_id: prefix + generate_turns(rng.randint(0, 7))
            for conv_id, prefix in prefixes.items()
        }
        for _ in range(2)
    ]
    formatted_df = format_preferences(
        *(create_turns_df(spark, side) for side in sides), turns_per_row=turns_per_row
    )
    rows = formatted_df.sort("conv_id", "part").collect()

    for conv_id in prefixes:
        parts, pair = [row for row in rows if row.conv_id == conv_id], [
            side[conv_id] for side in sides
        ]
        common_prefix_len = [
            *(
                chosen_turn == rejected_turn
                for chosen_turn, rejected_turn in zip(*pair)
            ),
            False,
        ].index(False)
        assert sum(row.n_prompt_turns for row in parts) == common_prefix_len
        for column, conversation in zip(("chosen", "rejected"), pair):
            expected_text = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in conversation
            )
            assert (
                "".join(
                    [*(row.prompt for row in parts), *(row[column] for row in parts)]
                )
                == expected_text
            )
            masked_spans = [
                row[column][start:end]
                for row in parts
                for start, end in row[f"{column}_mask"]
            ]
            assert masked_spans == [
                f"{text}<|im_end|>"
                for role, text in conversation[common_prefix_len:]
                if role == "assistant"
            ]


def test_handles_null_and_tied_turn_numbers_and_empty_input(spark):
    turns_df = create_documents_df(
        spark, [(1, 0, "me", "b"), (1, 0, "me", "a"), (1, None, "note", "c")], DDL
    )
    assert collect_sorted_rows(
        format_preferences(turns_df, turns_df, PLAIN_TEMPLATE), "prompt"
    ) == [("<note:c><me:a><me:b>",)]
    assert format_preferences(turns_df.limit(0), turns_df.limit(0)).isEmpty()
