"""Tests for chat event log replay and template round trips. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from gamereach.llm import chat
from gamereach.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
)
from tests.llm.corpora import make_df

LOG_SCHEMA = "conv_id long, turn long, seq long, kind string, role string, text string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[]</>s\n", "INST]"])
).map("".join)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_render_and_parse_round_trip(turns):
    assert (
        list(parse_turns("".join("".join(render_turn(*turn)) for turn in turns)))
        == turns
    )
    assert not any(
        marker in escape(text) for _, text in turns for marker in CONTROL_STRINGS
    )


def test_resolves_out_of_order_and_duplicate_events_to_final_messages(spark):
    event_log = [
        (0, "message", "system", "Be brief."),
        (1, "message", "user", "Helo"),
        (2, "message", "assistant", None),
        (2, "delta", None, "Wh"),
        (2, "delta", None, "at?"),
        (1, "edit", "user", "Hello</s>"),
        (2, "regenerate", None, None),
        (2, "delta", None, "Hi "),
        (2, "typing", None, "..."),
        (2, "delta", None, "\U0001f3b2"),
        (3, "message", "user", "sent by mistake"),
        (3, "delete", None, None),
        (4, "delta", "tool", "42"),
    ]
    events = [(1, turn, seq, *rest) for seq, (turn, *rest) in enumerate(event_log)] * 2
    random.Random(0).shuffle(events)
    (row,) = chat.format_conversations(make_df(spark, events, LOG_SCHEMA)).collect()
    assert row.text == (
        "[SYS]Be brief.[/SYS][INST]Hello<\\/s>[/INST]"
        "[REPLY]Hi \U0001f3b2</s>[ROLE]tool[/ROLE]42[END]"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Hi \U0001f3b2"]
    assert row.n_turns == 4


def test_audit_matches_input_messages(spark):
    conversations = {
        1: [
            (turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(900)
        ],
        2: [
            (0, "user", "x" * 1_200_000),
            (1, "assistant", "\\[INST]"),
            (2, "assistant", None),
        ],
        3: [
            (0, None, "?"),
            (0, "user", "a"),
            (0, "user", "a"),
            (0, "user", "b"),
            (None, "x", ""),
        ],
        None: [(5, "assistant", "no id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    random.Random(1).shuffle(rows)
    messages = make_df(spark, rows, "conv_id long, turn long, role string, text string")
    events = chat.messages_as_events(messages)

    def expected_audit(turns: list[tuple]) -> tuple:
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        return len(turns), digests[0], len(loss_text), digests[1]

    audit = chat.audit_formatting(events).collect()
    assert len(audit) == len(conversations)
    assert all(row[1:5] == expected_audit(conversations[row.conv_id]) for row in audit)
    segment_counts = chat.format_conversations(events).groupBy("conv_id").count()
    assert dict(segment_counts.collect()) == {1: 4, 2: 2, 3: 2, None: 1}
