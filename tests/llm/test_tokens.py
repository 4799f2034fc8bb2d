"""Tests for tokenization, token files and packing against the reference tokenizer and hand-computed cases."""

import zlib
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factorloom.llm import packing, token_files
from factorloom.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    make_random_text,
    get_tokenizer_path,
    unordered,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\0.,!'1aZé×ςж中\xa0\x85 　😀",
    "  ",
    "\n\n",
    "'s",
    " the",
    "<|endoftext|>",
    "...",
]


def compute_crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return Encoder(
        Vocabulary.load(get_tokenizer_path(request.param))
    ), Tokenizer.from_file(get_tokenizer_path(request.param))


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, encoders[1])


def test_encodes_values_as_separate_control_and_data_bytes():
    control, data = token_files.encode_values(np.array([7, 256, 65536, 2**32 - 1, 1]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [7, 0, 1, 0, 0, 1, 255, 255, 255, 255, 1, 0, 0, 0]


@settings(max_examples=100)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_value_encoding_round_trips(values):
    assert (
        token_files.decode_values(
            *token_files.encode_values(np.array(values)), len(values)
        ).tolist()
        == values
    )


def test_token_files_store_all_rows_in_order_and_detect_corruption(spark, tmp_path):
    rows = [
        (n * 37 % 101, make_random_text(n, 5 * n, "bb")) for n in range(100)
    ] + make_edge_case_rows()
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    token_files.write_token_files(
        documents(no_coalesce_session, rows),
        str(tmp_path),
        Vocabulary.load(),
        block_tokens=5000,
    )

    stored_rows = (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )
    expected = zip(
        (doc_id for doc_id, _ in rows), reference_token_ids(text for _, text in rows)
    )
    actual = [
        (row.doc_id, row.n_tokens, row.ids_crc32, zlib.crc32(row.ids))
        for row in stored_rows
    ]
    assert unordered(actual) == unordered(
        (doc_id, len(ids), compute_crc32(ids), compute_crc32(ids))
        for doc_id, ids in expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    files = [path.read_bytes() for path in sorted(tmp_path.glob("blocks/*/part-*"))]
    rank_counts = np.bincount(
        np.concatenate([token_files.Block.from_file(file).ranks for file in files])
    )
    assert len(files) > 10 and (np.diff(rank_counts) <= 0).all()
    assert sum(map(len, files)) < 1.5 * rank_counts.sum()
    for corrupt_file in (files[0][:-20], b"something else" * 5):
        with pytest.raises(ValueError):
            token_files.Block.from_file(corrupt_file)


def test_empty_input_produces_no_tokens_or_chunks(spark, tmp_path):
    token_files.write_token_files(
        documents(spark, []), str(tmp_path), Vocabulary.load()
    )
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()
    assert packing.pack(
        packing.tokenize_and_chunk(documents(spark, []), Vocabulary.load())
    ).isEmpty()


def test_best_two_fit_swaps_smallest_chunk_for_pair_to_beat_greedy_packing():
    sequences, offsets = packing.best_two_fit(np.array([4, 4, 3, 3, 3, 3]), 10)
    assert list(zip(sequences, offsets)) == [
        (0, 0),
        (1, 0),
        (0, 4),
        (0, 7),
        (1, 4),
        (1, 7),
    ]
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.best_two_fit(np.array([11]), 10)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_sequences_have_no_gaps_and_at_most_one_is_half_empty(lengths):
    sequences, offsets = packing.best_two_fit(np.array(lengths, int), 30)
    used_capacity = dict.fromkeys(sequences, 0)
    for sequence, offset, length in sorted(zip(sequences, offsets, lengths)):
        assert offset == used_capacity[sequence] <= 30 - length
        used_capacity[sequence] += length
    assert sum(used <= 15 for used in used_capacity.values()) <= 1


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_packing_matches_brute_force_pair_search(lengths):
    unpacked, expected = list(lengths), []
    while unpacked:
        current_bin = []
        for length in sorted(unpacked, reverse=True):
            if sum(current_bin) + length <= 30:
                current_bin.append(length)
                unpacked.remove(length)
        free_capacity = 30 - sum(current_bin)
        pairs = [
            (a + b, a, b)
            for a, b in combinations(sorted(unpacked), 2)
            if 0 < a + b - current_bin[-1] <= free_capacity
        ]
        if pairs and len(current_bin) > 1:
            unpacked.append(current_bin.pop())
            for length in max(pairs)[:0:-1]:
                current_bin.append(length)
                unpacked.remove(length)
        expected.append(current_bin)
    placements = sorted(zip(*packing.best_two_fit(np.array(lengths, int), 30), lengths))
    assert [
        [length for sequence, _, length in placements if sequence == n]
        for n in range(len(expected))
    ] == expected


def test_packing_preserves_all_tokens_with_little_unused_capacity(spark):
    rows = [
        (doc_id, make_random_text(doc_id, 3 + doc_id * 7 % 150))
        for doc_id in range(600)
    ] + make_edge_case_rows()
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, rows), Vocabulary.load(), capacity=256
    )
    packed_df = packing.pack(
        chunks_df.selectExpr("*", "0 AS row", "0 AS carried", "0 AS offset"),
        256,
        group_pieces=1000,
    )

    expected = []
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        boundaries = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        expected += [
            (doc_id, n, start, end - start, compute_crc32(ids[start:end]))
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    packed_rows = packed_df.collect()
    assert unordered(row[:5] for row in packed_rows) == unordered(expected)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u2")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        compute_crc32(sequences[row.sequence_id][row.offset :][: row.length])
        == row.ids_crc32
        for row in packed_rows
    )
    assert max(map(len, sequences.values())) == 256
    assert len(sequences) <= 1.01 * sum(row.length for row in packed_rows) / 256
