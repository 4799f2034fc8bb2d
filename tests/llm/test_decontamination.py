"""Test benchmark matching against a dynamic-programming edit distance. The benchmark items are synthetic."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import decontamination, pigeonholes
from factorloom.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
    unordered,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_closest_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_token in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_token != text_token),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def corrupt_text(text, rng):
    words = text.split()
    for _ in range(rng.randint(0, 8)):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
    return " ".join(words)


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert decontamination.find_closest_match(pattern, text) == reference_closest_match(
        pattern, text
    )


def test_finds_exactly_the_matches_within_max_edit_distance(spark):
    rng = random.Random(0)
    items = [make_random_text(("item", n), 9 + 3 * n) for n in range(10)]
    texts = [
        f"{make_random_text(n, n % 7)} {corrupt_text(items[n % 10], rng)} {make_random_text(-n, n % 5)}"
        for n in range(150)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, words in enumerate(map(str.split, items)):
            if (edits := reference_closest_match(words, text.split())[0]) <= len(
                words
            ) // 5:
                expected.append((doc_id, item_id, edits))
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    actual = decontamination.find_leaks(
        documents(spark, enumerate(texts)), benchmark, block_bytes=800
    ).collect()
    assert 60 < len(expected) < 145
    assert sorted((row.doc_id, row.item_id, row.edits) for row in actual) == expected
    for row in actual:
        span = texts[row.doc_id][row.start : row.end]
        assert (
            reference_closest_match(items[row.item_id].split(), span.split())[0]
            == row.edits
        )


def test_decontamination_handles_edge_case_rows(spark):
    item = "What is the airspeed of an unladen swallow?"
    cjk_item = "一只空载的燕子飞得多快"
    uppercase_item = re.sub(" ", ",\n", item.upper())
    contaminated_rows = [
        (1, f"é {uppercase_item}"),
        (None, item),
        (2, make_random_text("x", 200_000) + " " + item),
        (3, f"问题{cjk_item}呢"),
    ]
    partial_rows = [(4, "What is the airspeed"), (5, "of an unladen swallow yet")]
    df = documents(
        spark,
        [
            *make_edge_case_rows(),
            *contaminated_rows,
            contaminated_rows[0],
            *partial_rows,
        ],
    )
    items = [
        (7, item),
        (7, item),
        (6, item),
        (None, cjk_item),
        (8, None),
        (9, ""),
        (10, "yes"),
    ]
    leaks = decontamination.find_leaks(
        df, with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    )
    assert leaks.filter("doc_id = 1").select("start", "end").distinct().collect() == [
        (2, len(uppercase_item) + 1)
    ]
    flagged_df = decontamination.with_contamination(df, leaks).filter("contaminated")
    actual = flagged_df.select("doc_id", "n_items", "closest_item").collect()
    assert unordered(actual) == unordered(
        [(1, 2, 6), (1, 2, 6), (None, 2, 6), (2, 2, 6), (3, 1, None)]
    )
    filtered_df = decontamination.without_leaks(df, leaks)
    assert filtered_df.columns == df.columns
    assert unordered(row[:2] for row in filtered_df.collect()) == unordered(
        [*make_edge_case_rows(), *partial_rows]
    )


def test_short_items_match_anywhere_and_whole_line_matches_are_flagged(spark):
    items = [
        (0, "Who wrote Hamlet?"),
        (1, "yes"),
        (2, "燕子"),
        (3, "?"),
        (4, "Name the largest planet"),
    ]
    whole_line_texts = [
        "WHO wrote\nHamlet",
        "Ask who wrote Hamlet\r\n- Who wrote Hamlet?\r\nNo idea",
        "é\nYes.\nyes",
        "问\n燕子",
    ]
    inline_texts = [
        "I know who wrote Hamlet",
        "yes and no",
        "一只燕子",
        "Now name the largest planet, please",
    ]
    df = documents(
        spark,
        enumerate(
            [
                *whole_line_texts,
                *inline_texts,
                "Who wrote",
                "Hamlet",
                "Who wrote Faust",
                "?",
                None,
            ]
        ),
    )
    leaks = decontamination.find_leaks(df, spark.createDataFrame(items, ITEM_SCHEMA))
    actual = (
        leaks.filter("whole_line")
        .select("doc_id", "item_id", "edits", "start", "end")
        .collect()
    )
    assert sorted(actual) == [
        (0, 0, 0, 0, 16),
        (1, 0, 0, 24, 40),
        (2, 1, 0, 2, 5),
        (3, 2, 0, 2, 4),
    ]
    assert sorted(leaks.filter("NOT whole_line")[["doc_id", "item_id"]].collect()) == [
        (4, 0),
        (5, 1),
        (6, 2),
        (7, 4),
    ]


def test_common_prefix_causes_no_bloom_filter_hits_or_missed_matches(spark):
    prefix = "which of the following is true"
    rng = random.Random(1)
    items = [
        f"{prefix} {make_random_text(('item', n), 6 + n % 12)}" for n in range(2000)
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    clean_rows = [
        (1000 + n, f"{prefix} {make_random_text(n, 20, 'bb')} " * 5) for n in range(80)
    ]
    pieces = materialize(
        pigeonholes.select_rare_pieces(
            materialize(decontamination._patterns(benchmark, 20))
        )
    )
    assert pigeonholes.with_bloom_filter_hits(
        documents(spark, clean_rows).select("text"), pieces
    ).isEmpty()

    contaminated_rows = [
        (n, f"{prefix} no {corrupt_text(items[n * 97], rng)}") for n in range(8)
    ]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in contaminated_rows
        for item_id, words in enumerate(map(str.split, items))
        if (edits := reference_closest_match(words, text.split())[0]) <= len(words) // 5
    ]
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = (
        documents(spark, clean_rows + contaminated_rows)
        .select("doc_id", "text")
        .mapInArrow(count_rows, "doc_id long, text string")
    )
    actual = decontamination.find_leaks(df, benchmark, block_bytes=1000).select(
        "doc_id", "item_id", "edits"
    )
    assert expected and sorted(actual.collect()) == expected
    assert rows_scanned.value == len(clean_rows + contaminated_rows)


def test_finds_all_near_duplicate_items_when_pieces_are_split_across_tasks(
    cramped_spark,
):
    prefix = make_random_text("stem", 19)
    long_item = make_random_text("long item", 3000)
    items = cramped_spark.createDataFrame(
        [*((n, f"{prefix} w{n}") for n in range(30)), (30, long_item)], ITEM_SCHEMA
    )
    rows = [(n, f"{make_random_text(n, 5)} {prefix} w{n}") for n in range(5)] + [
        (5, replace_random_words(long_item, 0, 500)),
        (6, prefix[:70]),
    ]
    actual = decontamination.find_leaks(documents(cramped_spark, rows), items).select(
        "doc_id", "item_id", "edits"
    )
    expected = [
        (n, item_id, int(n != item_id)) for n in range(5) for item_id in range(30)
    ]
    assert sorted(actual.collect()) == [*expected, (5, 30, 500)]


@settings(max_examples=60)
@given(st.integers(1, 9), st.integers(1, 3), st.integers(0, 99))
def test_min_cost_pieces_match_exhaustive_search(num_words, num_pieces, seed):
    num_pieces, costs = min(num_pieces, num_words), np.random.default_rng(seed).random(
        (pigeonholes.MAX_PIECE_WORDS, num_words)
    )
    spans = [
        (start, length)
        for start in range(num_words)
        for length in range(1, min(num_words - start, len(costs)) + 1)
    ]
    non_overlapping = (
        subset
        for subset in combinations(spans, num_pieces)
        if all(sum(a) <= b[0] for a, b in pairwise(subset))
    )
    expected = min(
        non_overlapping,
        key=lambda subset: sum(costs[length - 1, start] for start, length in subset),
    )
    assert sorted(pigeonholes.select_min_cost_pieces(costs, num_pieces)) == list(
        expected
    )


def test_empty_inputs_produce_no_leaks(spark):
    non_empty_rows = [(1, make_random_text(1, 20))]
    for rows, items in ((non_empty_rows, []), ([], non_empty_rows)):
        assert decontamination.find_leaks(
            documents(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA)
        ).isEmpty()
