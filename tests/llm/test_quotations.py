"""Tests for quote parsing and reply threading. All messages defined here are synthetic."""

import random
import textwrap

import pytest

from millrace.llm import jobs
from millrace.llm.quotations import conversations, quote_levels, order_by_reply_tree
from tests.llm.made_up import random_text
from tests.support import to_multiset, connect_duckdb

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize(
    "text, passages",
    [
        ("", []),
        (
            "Ann wrote:\r\n\r\n> Bo wrote:\r\n> > deep\r\n>> er\r\n> less\r\n\r\nmine",
            [(2, "deep\ner"), (1, "less"), (0, "mine")],
        ),
        (
            "> one\nyes\n\n  really\n> two\nno",
            [(1, "one"), (0, "yes\n\n  really"), (1, "two"), (0, "no")],
        ),
        ("```\n>>> 1 + 1\n```\nas I wrote:", [(0, "```\n>>> 1 + 1\n```\nas I wrote:")]),
        (
            "ok\n-----Original Message-----\nFrom: Bo\n\nold\n> older",
            [(0, "ok"), (1, "old"), (2, "older")],
        ),
    ],
)
def test_quote_levels(text, passages):
    assert quote_levels(text) == passages


def test_rebuilds_large_reply_tree_from_rewrapped_partial_and_nested_quotes(
    documents, as_if_large
):
    rng, num_turns = random.Random(0), 700
    bodies = [
        f"{random_text(turn, 9)}. {random_text(1000 + turn, 9)}?"
        for turn in range(num_turns)
    ]
    parents = [
        None,
        *(
            rng.choice([None, 0, *[turn - 1] * 9, rng.randrange(turn)])
            for turn in range(1, num_turns)
        ),
    ]
    rows, expected = [], []
    for turn, parent in enumerate(parents):
        quoted_lines = (
            []
            if parent is None
            else textwrap.wrap(rng.choice(bodies[parent].split(".")).upper(), 20)
        )
        if parent and parents[parent] is not None:
            quoted_lines.insert(0, f"> {bodies[parents[parent]]}")
        rows += [
            (
                conv_id,
                turn,
                "user",
                "\n".join([*(f"> {line}" for line in quoted_lines), bodies[turn]]),
            )
            for conv_id in (1, 2)
        ]

    def traverse_preorder(parent, reply_to, depth):
        for turn in (turn for turn in range(num_turns) if parents[turn] == parent):
            expected.append((len(expected), turn, reply_to, depth, bodies[turn]))
            traverse_preorder(turn, len(expected) - 1, depth + 1)

    traverse_preorder(None, None, 0)
    ordered_df = order_by_reply_tree(documents(rows, MESSAGE_SCHEMA)).select(
        "conv_id", "position", "turn", "reply_to", "depth", "text"
    )
    assert to_multiset(ordered_df) == to_multiset(
        (conv_id, *row) for conv_id in (1, 2) for row in expected
    )


def test_handles_edge_case_rows(documents):
    long_text = random_text(1, 100_000)
    rows = [
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
        (1, None, None, None),
        (1, 1, "bot", "> later\n> \n> lost\nhm"),
    ]
    rows += [
        (1, 2, "user", f"> {long_text}\nlater"),
        (None, 5, "user", f"> {long_text}"),
    ]
    assert to_multiset(
        order_by_reply_tree(documents(rows, MESSAGE_SCHEMA))
    ) == to_multiset(
        [
            (1, 0, None, None, None, 0, "", 0, 0),
            (1, 1, 0, "user", None, 0, long_text, 0, 0),
            (1, 2, 2, "user", 1, 1, "later", 1, 1),
            (1, 3, 1, "bot", None, 0, "hm", 2, 0),
            (None, 0, 5, "user", None, 0, "", 1, 0),
        ]
    )


def test_splits_long_conversation_with_tied_turns_into_parts(documents):
    parts = sorted(
        conversations(
            documents([(1, 0, "user", f"n{n}") for n in range(5)], MESSAGE_SCHEMA), 2
        ).collect()
    )
    assert [[message.position for message in part.messages] for part in parts] == [
        [0, 1],
        [2, 3],
        [4],
    ]
    assert {message.content for part in parts for message in part.messages} == {
        f"n{n}" for n in range(5)
    }


def test_handles_empty_input(documents):
    assert conversations(documents([], MESSAGE_SCHEMA)).isEmpty()


def test_conversations_without_quotes_preserve_order_and_text(spark, data_dir):
    messages_df = jobs.threaded_conversations(spark, data_dir).selectExpr(
        "conv_id", "inline(messages)"
    )
    position_expr = "row_number() OVER (PARTITION BY conv_id ORDER BY turn) - 1"
    expected = connect_duckdb(data_dir).sql(
        f"SELECT conv_id, {position_expr}, turn, role, NULL, 0, text FROM conversations"
    )
    assert to_multiset(messages_df) == to_multiset(expected.fetchall())
