import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.chat import compute_chat_digests, format_chats
from playmart.llm.chat_template import CONTROL_STRINGS, escape, parse_turns, render_turn
from tests.llm.plain import make_df, with_conflicting_columns

# All conversations in this file are synthetic.
EVENTS_SCHEMA = (
    "conv_id bigint, turn bigint, message_id string, "
    "seq bigint, kind string, role string, text string"
)

FRAGMENTS = [part for s in CONTROL_STRINGS for part in (s, s[0], s[1:], s[:-1], s[-1])]
FRAGMENTS += ["\\", "é\n"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXTS), max_size=4))
def test_escaping_prevents_turn_injection(turns):
    assert (
        list(parse_turns("".join("".join(render_turn(*turn)) for turn in turns)))
        == turns
    )
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


@pytest.mark.parametrize("formatted", ["stray", "[INST]never closed", "<s>a</s> "])
def test_parse_turns_rejects_malformed_text(formatted):
    with pytest.raises(ValueError):
        list(parse_turns(formatted))


def test_reconstructs_final_messages_from_out_of_order_events(spark):
    events = [
        (1, 0, "a", 1, "message", "user", "Helo"),
        (1, 1, "b", 2, "message", "assistant", None),
        (1, 1, "b", 3, "delta", None, "First try"),
        (1, 0, "a", 4, "edit", None, "Hello </s>"),
        (1, 1, "b", 5, "regenerate", None, ""),
        (1, 1, "b", 6, "delta", None, "😀 [IN"),
        (1, 1, "b", 7, "delta", None, "ST]"),
        (1, 1, "b", 7, "delta", None, "ST]"),
        (1, 1, "b", 8, "delta", None, "!"),
        (1, 1, "b", 9, "delta", None, "!"),
        (1, 2, "c", 10, "message", "user", "Oops"),
        (1, 2, "c", 11, "delete", None, None),
        (1, 2, "c", 12, "delta", None, "late"),
        (1, 1, "b", 13, "rating", None, "5"),
        (1, 1, "b", 14, None, None, "?"),
        (2, 0, "a", 1, "delete", None, None),
        (None, None, None, None, "delta", None, "last"),
        (None, 5, "b", 1, "delta", "tool", "y"),
        (None, 5, "b", 1, "message", "tool", "x"),
        (None, 5, "a", 2, "message", "system", None),
    ]
    random.Random(1).shuffle(events)
    events_df = with_conflicting_columns(make_df(spark, events, EVENTS_SCHEMA))
    parts = format_chats(events_df).sort("conv_id", "part").collect()
    assert [
        (row.conv_id, row.formatted, list(map(tuple, row.loss_spans))) for row in parts
    ] == [
        (None, "<<SYS>><</SYS>>[ROLE]tool[TEXT]xy[/ROLE]", []),
        (None, "[ROLE][TEXT]last[/ROLE]", []),
        (1, r"[INST]Hello <\/s>[/INST]<s>😀 [\INST]!!</s>", [(27, 38)]),
    ]


def test_long_conversations_are_split_and_round_trip(spark):
    chats = {
        1: [
            (["user", "assistant"][turn % 2], f"</s> é {turn}") for turn in range(3000)
        ],
        2: [("assistant", "\\<s>" * 400_000), ("user", ""), ("assistant", "bye")],
        3: [("user", "no answer")],
    }
    rows = [
        (conv_id, turn - 1, "m", turn, "message", role, text)
        for conv_id, turns in chats.items()
        for turn, (role, text) in enumerate(turns, conv_id - 1)
    ]
    events_df = with_conflicting_columns(
        make_df(spark, rows[::-1], EVENTS_SCHEMA)
    ).selectExpr("*", "0 AS part")
    assert dict(format_chats(events_df).groupBy("conv_id").count().collect()) == {
        1: 13,
        2: 2,
        3: 1,
    }

    digests = compute_chat_digests(events_df).collect()
    assert len(digests) == len(chats)
    for row in digests:
        turns = chats[row.conv_id]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        assert row.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (
            len(turns),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_handles_empty_input(spark):
    assert compute_chat_digests(make_df(spark, [], EVENTS_SCHEMA)).collect() == []
