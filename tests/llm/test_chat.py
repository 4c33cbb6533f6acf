"""Tests for chat event merging, rendering and parsing. All chat turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm.chat.formatting import format_chats, transcripts_to_events
from reelmine.llm.chat.template import ChatTemplate
from reelmine.llm.queries import formatted_chat_audit
from tests.llm.support import sha256, with_clashing_columns
from tests.support import assert_same_rows, stored

EVENTS = "conv_id int, turn int, message_id string, seq int, kind string, role string, text string"
TRANSCRIPTS = "conv_id bigint, turn bigint, role string, text string"

token_fragments = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[TEXT]",
    "&#91;",
    "&",
    "#",
    "[",
    "<",
    "s>",
    "é😀\n",
]
adversarial_text = st.lists(st.sampled_from(token_fragments), max_size=8).map("".join)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | adversarial_text,
            adversarial_text,
        )
    )
)
def test_text_and_roles_cannot_inject_turns(turns):
    template = ChatTemplate()
    rendered, spans = template.render(turns)
    assert list(template.parse(rendered)) == turns
    assistant_texts = [text for role, text in turns if role == "assistant"]
    assert [
        template.unescape(rendered[start:end]) for start, end in spans
    ] == assistant_texts
    assert rendered.count("</s>") == len(assistant_texts)


def test_rejects_ambiguous_templates():
    for turns in (
        {"user": ("User:", "\n")},
        {"user": ("[A]", "[B]"), "tool": ("[A]", "[C]")},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(turns=turns)


def test_merges_out_of_order_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, "q", 1, "message", "user", "Helo"),
        (1, 1, "a", 2, "delta", "assistant", "Wrong "),
        (1, 1, "a", 3, "delta", None, "start"),
        (1, 0, "q", 4, "edit", None, "Hello"),
        (1, 1, "a", 5, "regenerate", None, None),
        (1, 1, "a", 6, "delta", None, "Hi"),
        (1, 1, "a", 6, "delta", None, "Hi"),
        (1, 1, "a", 7, "thumbs_up", None, "ignored"),
        (1, 1, "a", 10, "delta", None, " </s>"),
        (1, 2, "x", 11, "message", "user", "Oops"),
        (1, 2, "x", 12, "delete", None, None),
        (1, 2, "x", 13, "delta", None, "too late"),
        (None, None, None, None, None, None, None),
    ]
    random.Random(0).shuffle(events)
    result = format_chats(
        with_clashing_columns(stored(spark, events, EVENTS)).repartition(3)
    )
    expected = [
        (
            1,
            0,
            "<s>[INST]Hello[/INST][ASST]Hi &#60;/s></s>",
            [{"start": 27, "end": 38}],
        ),
        (None, 0, "<s>[ROLE][TEXT][/ROLE]", []),
    ]
    assert_same_rows(result.drop("part"), expected)


def test_transcripts_round_trip(spark):
    conversations = {
        1: [
            (0, "user", None),
            (1, "assistant", ""),
            (2, None, "x"),
            (None, "assistant", "last"),
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "user", "a"),
        ],
        3: [(-1, "tool", "[/ROLE]"), (5, "assistant", "😀 &#38; " * 50_000)],
        4: [
            (turn, ["user", "assistant"][turn % 2], f"[INST]{turn}")
            for turn in range(-70, 1000)
        ],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    events = transcripts_to_events(
        with_clashing_columns(stored(spark, reversed(rows), TRANSCRIPTS))
    )
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert_same_rows(formatted_chat_audit(events).drop("formatted_chars"), expected)
    assert format_chats(events).filter("conv_id = 4").count() > 15


@pytest.mark.parametrize("turn", [3, None])
def test_messages_with_same_turn_number_are_split_into_bounded_rows(spark, turn):
    texts = [f"{i:03d}" for i in range(640)]
    events = stored(
        spark, [(1, turn, text, 0, None, "assistant", text) for text in texts], EVENTS
    )
    sizes = format_chats(events).selectExpr("piece", "size(loss_spans) AS n_messages")
    assert_same_rows(sizes, [(piece, 64) for piece in range(10)])
    audit = formatted_chat_audit(events).select("n_turns", "loss_sha256")
    assert_same_rows(audit, [(640, sha256("".join(texts)))])


def test_conversation_with_all_messages_deleted_has_no_turns(spark):
    events = [
        (1, 0, "q", 1, "message", "user", "Oops"),
        (1, 0, "q", 2, "delete", None, None),
    ]
    assert_same_rows(
        format_chats(stored(spark, events, EVENTS)), [(1, 0, 0, "<s>", [])]
    )


def test_empty_input(spark):
    assert formatted_chat_audit(stored(spark, [], EVENTS)).count() == 0
