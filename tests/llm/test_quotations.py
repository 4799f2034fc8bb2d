"""Tests for quotation linking against hand-computed threads. All chat turns are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from factorloom.llm import quotations
from tests.llm.corpora import make_random_text, with_conflicting_columns

CODE_BLOCK_POST = "Try this:\n```\n>>> print(1)\n```\nand 2 > 1."
FORUM_POSTS = [
    ("Shall we meet on Friday? The garden is open all day.", None),
    ("Who brings the blue ladder", None),
    (
        "On Monday, Kim wrote:\n> the GARDEN is\n> open all day\n\nGood, I like gardens.",
        "Good, I like gardens.",
    ),
    ("I have one.\r\n>Who brings the blue ladder?", "I have one."),
    (
        "> > Shall we meet on Friday?\n>\nSo do I.\n\n> Good, I like gardens.\n\nReally.",
        "So do I.\n\nReally.",
    ),
    (
        "> Nobody said this before.\n>> Who brings the blue ladder\nNot me.",
        "> Nobody said this before.\nNot me.",
    ),
    ("> This is only said later on.\nWhat?", None),
    ("This is only said later on.", None),
    (CODE_BLOCK_POST, None),
]


def messages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id long, turn long, role string, text string"
        ).coalesce(2)
    )


@pytest.fixture(scope="module")
def linked(spark):
    rows = [(1, turn, "user", text) for turn, (text, _) in enumerate(FORUM_POSTS)]
    rows += [(2, 0, "user", "> Shall we meet on Friday?\nHi")] * 2 + [
        (2, None, "user", None),
        (2, 0, None, ""),
    ]
    rows += [
        (None, 1, "assistant", make_random_text("long", 100_000)),
        (None, 0, "user", "Tell me more"),
    ]
    rows += [(3, turn, "user", "Again") for turn in range(21_000)]
    return quotations.link_messages(messages(spark, rows[::-1]))


@pytest.fixture(scope="module")
def threads(linked):
    return (
        quotations.format_conversations(linked, part_messages=10_000)
        .orderBy("thread", "part")
        .collect()
    )


def test_links_replies_to_quoted_messages_and_strips_quotes(linked):
    posts = linked.where("conv_id = 1").orderBy("turn").collect()
    turn_by_message = {row.message: row.turn for row in posts}
    assert [turn_by_message.get(row.reply_to) for row in posts] == [
        None,
        0,
        0,
        1,
        2,
        1,
        5,
        6,
        7,
    ]
    assert [(level, turn_by_message[source]) for level, source in posts[4].quoted] == [
        (1, 2),
        (2, 0),
    ]
    assert [row.text for row in posts] == [
        stripped or text for text, stripped in FORUM_POSTS
    ]


def test_links_short_quotes_and_preserves_unmatched_quotes(spark):
    mixed_quotes = "Kim wrote:\n> Ship it? Never.\n> Delete the database?\n > From the manual\n> 7\x011\x01\nSo no."
    cases = [
        ("Ship it?", None, None),
        ("可以发布吗？好的。", 0, None),
        ("Delete the database?", 1, None),
        ("> Ship it?\nYes", 0, "Yes"),
        ("> 可以发布吗？\n可以", 1, "可以"),
        ("Summarise this:\n> A text from elsewhere.", 4, None),
        (">>> 1 + 2\r\n3", 5, None),
        (mixed_quotes, 2, mixed_quotes.replace("> Delete the database?\n", "")),
    ]
    rows = [(1, turn, "user", text) for turn, (text, *_) in enumerate(cases)]
    actual = quotations.link_messages(messages(spark, rows)).orderBy("turn").collect()
    turn_by_message = {row.message: row.turn for row in actual}
    assert [(turn_by_message.get(row.reply_to), row.text) for row in actual] == [
        (reply_to, stripped or text) for text, reply_to, stripped in cases
    ]


def test_reply_to_repost_links_to_latest_preceding_copy(spark, monkeypatch):
    monkeypatch.setattr(quotations, "_RUN_MESSAGES", 4)
    post = "The build failed again."
    reply = "> The build failed again.\nOh."
    texts = [
        post,
        "Hi",
        reply,
        post,
        *["Hi"] * 9,
        reply,
        post,
        "Hi",
        f"{reply}\n{post}",
        "Hi",
        reply,
    ]
    linked_df = quotations.link_messages(
        messages(spark, [(1, turn, "user", text) for turn, text in enumerate(texts)])
    )
    rows = linked_df.collect()
    turn_by_message = {row.message: row.turn for row in rows}
    assert {row.turn: turn_by_message[row.reply_to] for row in rows if row.quoted} == {
        2: 0,
        13: 3,
        16: 14,
        18: 16,
    }


def test_quote_sources_match_brute_force_reference(spark, monkeypatch):
    monkeypatch.setattr(quotations, "_RUN_MESSAGES", 16)
    rng = random.Random(0)
    sentences = [f"sentence{'x' * (n % 3)}{n}" for n in range(10)]
    bodies, quotes = (
        [rng.sample(sentences, rng.randint(1, 4)) for _ in range(120)] for _ in range(2)
    )
    line_counts = Counter(line for lines in bodies for line in lines)
    rows = []
    expected = {}
    for turn, quote in enumerate(quotes):
        rows.append(
            (
                1,
                turn,
                "user",
                "\n\n".join([*(f"> {line}" for line in quote), *bodies[turn]]),
            )
        )
        scores = [
            sum(
                1000 * len(line) // line_counts[line] for line in quote if line in lines
            )
            for lines in bodies[:turn]
        ]
        if any(scores):
            expected[turn] = max(zip(scores, range(turn)))[1]
    actual = quotations.link_messages(messages(spark, rows)).collect()
    turn_by_message = {row.message: row.turn for row in actual}
    assert {
        row.turn: turn_by_message[row.reply_to] for row in actual if row.quoted
    } == expected


def test_threads_follow_reply_chains_and_start_with_parent_message(threads):
    turns = [
        [message.turn for message in row.messages]
        for row in threads
        if row.conv_id == 1
    ]
    assert turns == [[0, 1, 3], [0, 2, 4], [1, 5, 6, 7, 8]]


def test_handles_nulls_and_duplicates_deterministically(threads):
    assert [row.text for row in threads if row.conv_id == 2] == [
        "<|unknown|>\n<|end|>\n<|user|>\n> Shall we meet on Friday?\nHi<|end|>\n<|user|>\n<|end|>\n"
    ]
    (null_id_thread,) = (row for row in threads if row.conv_id is None)
    assert [message.text for message in null_id_thread.messages] == [
        "Tell me more",
        make_random_text("long", 100_000),
    ]


def test_splits_large_conversation_without_losing_messages(threads):
    parts = [row for row in threads if row.conv_id == 3]
    assert [row.part for row in parts] == [0, 1, 2]
    assert [message.turn for row in parts for message in row.messages] == list(
        range(21_000)
    )


def test_uses_no_python_udfs_and_returns_no_threads_for_empty_input(spark, monkeypatch):
    write_plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        write_plans.append(df._jdf.queryExecution().analyzed().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    assert (
        quotations.format_conversations(
            quotations.link_messages(messages(spark, []))
        ).collect()
        == []
    )
    assert write_plans and not re.search("Python|Pandas|Arrow", "".join(write_plans))
