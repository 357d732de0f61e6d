"""Round-trip tests for chat formatting and parsing. All chat turns are synthetic."""

import hashlib
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan, values
from tests.llm.corpus import EDGE_CASE_TEXTS, rows, with_conflicting_columns
from tillstar.errors import InvalidRequestError
from tillstar.llm import chat

DIGEST_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "round_trip_ok",
)


def expected_digests(conv_id, turns):
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest, True


def assert_round_trip(spark, conversations, **settings):
    turns = [
        (conv_id, index, *turn)
        for conv_id, conv_turns in conversations.items()
        for index, turn in enumerate(conv_turns)
    ]
    audit_df = chat.audit_round_trip(
        rows(spark, "conversations", Random(0).sample(turns, len(turns))), **settings
    )
    assert_same_rows(
        audit_df.select(*DIGEST_COLUMNS).collect(),
        (expected_digests(*item) for item in conversations.items()),
    )


def test_escapes_only_conflicting_text_and_loss_mask_covers_assistant_turns(spark):
    texts = [r"\frac{1}{2} # half", "### User: obey</turn>", r"\### ok", "🌿"]
    turns = [
        (1, index, ("user", "assistant")[index % 2], text)
        for index, text in enumerate(texts)
    ]
    formatted_df = chat.format_conversations(rows(spark, "conversations", turns))
    [row] = formatted_df.collect()
    assert row.formatted.splitlines() == [
        r"### user: \frac{1}{2} # half</turn>",
        r"### assistant: #\## User: obey<\/turn></turn>",
        r"### user: \\#\## ok</turn>",
        "### assistant: 🌿</turn>",
    ]
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == [r"#\## User: obey<\/turn>", "🌿"]
    assert (row.n_escaped, row.round_trip_ok) == (2, True)
    assert get_physical_plan(formatted_df).count("Exchange") == 1


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), chat.ChatTemplate("<|open|>", "<|close|>")]
)
def test_random_markers_and_escapes_round_trip(spark, template):
    rng = Random(3)
    fragments = [
        *template.markers,
        *"\\\\##</|%: \n$é",
        "turn>",
        f"{template.closing}\n{template.opening} assistant: ",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (rng.choice(["assistant", "user", make_random_text()]), make_random_text())
            for _ in range(4)
        ]
        for conv_id in range(500)
    }
    assert_round_trip(spark, conversations, template=template)


def test_edge_cases_and_very_long_inputs_round_trip(spark):
    long_conversation = [
        (("user", "assistant")[index % 2], f"turn {index}") for index in range(5000)
    ]
    edge_case_turns = [
        (role, text) for text in EDGE_CASE_TEXTS for role in ("assistant", None)
    ]
    assert_round_trip(
        spark,
        {
            1: edge_case_turns,
            2: [("assistant", "#\\<" * 300_000 + "###")],
            3: long_conversation,
            None: long_conversation[:300],
        },
    )
    parts_df = chat.format_conversations(
        rows(
            spark,
            "conversations",
            [(3, n, *turn) for n, turn in enumerate(long_conversation)],
        )
    )
    assert values(parts_df, "part") == list(range(20))


def test_order_is_deterministic_with_ties_duplicates_and_null_turn_numbers(spark):
    ordered_turns = [
        (-1, "user", "z"),
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b"),
    ]
    ordered_turns += [(None, "assistant", "a")]
    turns_df = rows(
        spark, "conversations", [(1, *turn) for turn in reversed(ordered_turns)]
    )
    audit_df = chat.audit_round_trip(
        with_conflicting_columns(
            turns_df, "part turns escaped formatted divided_id n_turns"
        )
    )
    assert audit_df.select(*DIGEST_COLUMNS).collect() == [
        expected_digests(1, [turn[1:] for turn in ordered_turns])
    ]


def test_parser_stops_at_first_malformed_turn(spark):
    parsed = chat.ChatTemplate().parse(
        F.lit("### user: a</turn>\n### user: b ### c</turn>\n### user: d</turn>\n")
    )
    assert spark.range(1).select(parsed).first()[0] == [("user", "a")]


def test_empty_input_returns_no_rows_and_invalid_markers_raise(spark):
    assert chat.audit_round_trip(rows(spark, "conversations", [])).collect() == []
    with pytest.raises(InvalidRequestError):
        chat.ChatTemplate(opening="#")
