"""All conversations here are synthetic test data."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epipanel.llm.chat import (
    INSTRUCT,
    START,
    ChatTemplate,
    Role,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from tests.llm.corpora import make_dataframe
from tests.support import tuples

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "n": "narrator"}


def turns(spark, rows):
    return make_dataframe(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def test_segments_and_their_loss_flags(spark):
    (part,) = format_chats(
        turns(spark, [(1, 1, "assistant", "No</s>"), (1, 0, "user", "a\\b")])
    ).collect()
    assert part.text == r"[INST]a\\b[/INST][ANSWER]No<\/s></s>"
    assert list(map(tuple, part.segments[3:])) == [
        ("[ANSWER]", False),
        (r"No<\/s>", True),
        ("</s>", False),
    ]
    assert not any(segment.loss for segment in part.segments[:3])


@pytest.mark.parametrize("turns_per_part", [256, 2])
def test_flags_invalid_role_transitions(spark, turns_per_part):
    expected = {
        "suaua": [],
        "uattaua": [],
        "su": [1],
        "aua": [0],
        "uua": [1],
        "uasua": [2],
        "uanua": [2, 3],
    }
    rows = [
        (n, 3 * turn, ROLES[role], "")
        for n, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    parts = format_chats(turns(spark, rows), turns_per_part=turns_per_part)
    violations_df = parts.groupBy("conv_id").agg(
        F.sort_array(F.flatten(F.collect_list("violations")))
    )
    assert tuples(violations_df) == list(enumerate(expected.values()))


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT.control_strings,
        *"\\\\[]<>/s$\n é",
        "INST]",
        "[\\INST]",
        "$1",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    rows = [
        tuple(
            map(
                rng.choice,
                (
                    [None, 1, 2],
                    [None, *range(-9, 40)],
                    [role],
                    [None, generate_text(), generate_text()],
                ),
            )
        )
        for role in [*ROLES.values(), None, "", "[SAYS]\\"] * 40
    ]
    rows += [rows[0], (3, 0, "assistant", "long </s> " * 50_000)]
    parts = format_chats(turns(spark, rows), turns_per_part=4)
    parsed = tuples(
        parts.select(
            "conv_id",
            "first_turn",
            "n_turns",
            parse_turns("text"),
            extract_loss_text("segments"),
        )
    )
    assert max(row[2] for row in parsed) == 4
    for conv_id in (None, 1, 2, 3):
        expected = sorted(
            (t is None, t or 0, role or "", text or "")
            for c, t, role, text in rows
            if c == conv_id
        )
        actual = [row for row in parsed if row[0] == conv_id]
        assert [tuple(turn) for row in actual for turn in row[3]] == [
            turn[2:] for turn in expected
        ]
        assert "".join(row[4] for row in actual) == "".join(
            text for *_, role, text in expected if role == "assistant"
        )


def test_closing_loss_includes_closing_marker_in_loss_text(spark):
    template = ChatTemplate(
        {
            **INSTRUCT.roles,
            "assistant": replace(INSTRUCT.roles["assistant"], closing_loss=True),
        }
    )
    parts = format_chats(
        turns(spark, [(1, 0, "user", "q"), (1, 1, "assistant", "a")]), template
    )
    assert tuples(parts.select(extract_loss_text("segments", template))) == [("a</s>",)]


@pytest.mark.parametrize(
    "markers",
    [("<", "</u>"), ("##", "</u>"), ("<u>", "<u>"), ("<u>", "<u>>"), ("<\\u>", "</u>")],
)
def test_rejects_unparseable_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate({"user": Role(*markers, follows=[START])})


def test_empty_input_returns_no_parts(spark):
    assert format_chats(turns(spark, [])).collect() == []
