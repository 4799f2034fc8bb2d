"""Test the Jaccard join and its similarity search against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.concurrency import run_concurrently
from factorloom.llm import divide_skip, jaccard
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_random_text,
    unordered,
)

# Use slices of about a dozen texts to exercise every code path in the join.
SMALL_SLICE_JOIN = jaccard.JaccardJoin(shingle_words=4, percent=85, slice_shingles=2500)


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}
        if words
        else set()
    )


def links(sets, percent):
    for a, b in combinations(range(len(sets)), 2):
        intersection = len(sets[a] & sets[b])
        if intersection and 100 * intersection >= percent * (
            union := len(sets[a]) + len(sets[b]) - intersection
        ):
            yield a, b, intersection, union


def groups(sets, percent):
    components = [{i} for i in range(len(sets))]
    for a, b, *_ in links(sets, percent):
        for i in (merged := components[a] | components[b]):
            components[i] = merged
    return components


@pytest.fixture(scope="module")
def rows():
    base = make_random_text("base", 200)
    passage = make_random_text("passage", 60)
    chain = [make_random_text("chain", 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    unique_words = [f"w{i}" for i in range(23)]
    texts = [
        *(replace_random_words(base, i, 1 + i % 4) for i in range(90)),
        *chain,
        *[make_random_text("copy", 40)] * 20,
        *(passage + " " + make_random_text(i, 3 + 2 * i) for i in range(20)),
        *(" ".join(unique_words[:num_words]) for num_words in (23, 20, 16)),
        *("a b", "A\tB ", "a b c", "É x", "é x", "a\xa0b", "go " * 9, "go " * 30),
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, chain[3]),
        (None, chain[4].upper()),
    ]


@pytest.fixture(scope="module")
def results(spark, rows):
    df = documents(spark, rows)
    empty_df = documents(spark, [])
    actions = {
        "components": lambda: jaccard.components(df, SMALL_SLICE_JOIN).collect(),
        "pairs": lambda: jaccard.find_similar_pairs(df, SMALL_SLICE_JOIN).collect(),
        "kept": lambda: jaccard.one_per_component(df).collect(),
        "empty": lambda: jaccard.one_per_component(empty_df).collect(),
    }
    return dict(zip(actions, run_concurrently(spark, *actions.values())))


def get_min_id(rows, indices):
    return min((rows[i][0] for i in indices if rows[i][0] is not None), default=None)


def test_components_match_brute_force(rows, results):
    sets = [shingles(text, 4) for _, text in rows]
    expected = [
        (row[0], len(shingle_set), get_min_id(rows, group))
        for row, shingle_set, group in zip(rows, sets, groups(sets, 85))
    ]
    assert unordered(row[:3] for row in results["components"]) == unordered(expected)


def test_finds_all_similar_pairs_of_distinct_texts(rows, results):
    texts = list({text for _, text in rows})
    ids = [
        get_min_id(rows, [i for i, row in enumerate(rows) if row[1] == text])
        for text in texts
    ]
    expected = [
        (frozenset([ids[a], ids[b]]), *sizes)
        for a, b, *sizes in links([shingles(t, 4) for t in texts], 85)
    ]
    assert Counter(
        (frozenset(row[:2]), *row[2:]) for row in results["pairs"]
    ) == Counter(expected)
    assert len(expected) > 1000 and any(sizes == [17, 20] for _, *sizes in expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(rows, results):
    components = {
        frozenset(group)
        for group in groups([shingles(text, 5) for _, text in rows], 80)
    }
    assert Counter(row.doc_id for row in results["kept"]) == Counter(
        get_min_id(rows, group) for group in components
    )
    assert all(
        row[:2] in rows and row.text_hash == row.carried == "extra"
        for row in results["kept"]
    )
    assert results["empty"] == []


@settings(max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 20), min_size=1), max_size=10), st.integers(1, 6)
)
def test_merge_skip_counts_match_full_merge(posting_lists, threshold):
    counts = sorted(
        Counter(value for values in posting_lists for value in values).items()
    )
    assert list(
        divide_skip.merge_skip(list(map(sorted, posting_lists)), threshold)
    ) == [c for c in counts if c[1] >= threshold]


@settings(max_examples=200)
@given(
    st.lists(st.sets(st.integers(-4, 6), min_size=1), min_size=1, max_size=25),
    st.sampled_from([30, 60, 85, 100]),
)
def test_divide_skip_finds_all_similar_pairs_and_components(sets, percent):
    arrays = [np.array(list(values)) for values in sets]
    indices = np.arange(len(sets))
    actual = [
        pair
        for pair in divide_skip.find_similar_sets(arrays, indices, indices, percent)
        if pair[0] < pair[1]
    ]
    assert actual == [pair[:3] for pair in links(sets, percent)]
    labels = divide_skip.label_connected_components(arrays, indices, percent)
    assert [set(indices[labels == label]) for label in labels] == groups(sets, percent)
