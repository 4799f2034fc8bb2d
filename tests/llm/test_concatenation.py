"""Test concatenation and chunking against slices of a flat list of token ids."""

import zlib
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pytest

from factorloom.llm import concatenation, jobs
from factorloom.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    make_random_text,
)


def reference_boundary_records(rows, window):
    """Yield the expected boundary records for documents concatenated in the given order."""
    encoded = reference_token_ids(text for _, text in rows)
    stream = [
        (doc_index, start)
        for doc_index, ids in enumerate(encoded)
        for start in range(len(ids))
    ]
    for (sequence_id, doc_index), group in groupby(
        enumerate(stream), lambda entry: (entry[0] // window, entry[1][0])
    ):
        (position, (_, start)), *rest = group
        ids = encoded[doc_index][start : start + 1 + len(rest)]
        checksum = zlib.crc32(np.array(ids, "<u4"))
        yield rows[doc_index][0], start, len(ids), checksum, len(
            encoded[doc_index]
        ), sequence_id, position % window


@pytest.mark.parametrize("window", [7, 1024])
def test_chunks_and_sequences_match_token_stream_slices(spark, window):
    rows = [
        *((n, make_random_text(n, n % 40)) for n in range(150)),
        *make_edge_case_rows()[: -1 if window == 7 else None],
        (1, "é😀"),
    ]
    vocabulary = Vocabulary.load()
    chunks = concatenation.concatenate_and_chunk(
        documents(spark, rows), vocabulary, window
    )
    assert chunks.drop("ids").orderBy("sequence_id", "offset").collect() == list(
        reference_boundary_records(rows, window)
    )

    sequences = (
        concatenation.build_sequences(chunks, vocabulary, window)
        .orderBy("sequence_id")
        .collect()
    )
    ids = [np.frombuffer(row.ids, "<u2")[: row.n_tokens].tolist() for row in sequences]
    assert list(chain(*ids)) == list(
        chain(*reference_token_ids(text for _, text in rows))
    )
    assert {row.n_tokens for row in sequences[:-1]} == {window}
    assert sequences[0].boundaries[0].asDict() == {
        "offset": 0,
        "length": 1,
        "doc_id": 0,
        "start": 0,
    }


@pytest.mark.parametrize(
    ("empty_texts", "sizes"),
    [(0, []), (3, [8]), (4, [4]), (8, [8]), (9, [8, 1]), (14, [8, 8])],
)
def test_last_window_is_padded_unless_length_is_power_of_two(spark, empty_texts, sizes):
    vocabulary = Vocabulary.load(end_id=258)
    chunks = concatenation.concatenate_and_chunk(
        documents(spark, [(1, None)] * empty_texts), vocabulary, 8
    )
    sequences = (
        concatenation.build_sequences(chunks, vocabulary, 8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u2").tolist() for row in sequences] == [
        [258] * size for size in sizes
    ]


def test_offsets_are_preserved_when_tokens_are_read_with_different_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "7")
    rows = [(n, make_random_text(n, n % 23)) for n in range(100)]
    chunks = concatenation.concatenate_and_chunk(
        documents(session, rows), Vocabulary.load(), 64
    )
    assert chunks.drop("ids").orderBy("sequence_id", "offset").collect() == list(
        reference_boundary_records(rows, 64)
    )


def test_job_chunks_entire_sample_corpus(spark, small_market):
    docs = pd.read_parquet(f"{small_market}/documents.parquet")
    actual = jobs.concatenated_windows(spark, small_market).orderBy(
        "sequence_id", "offset"
    )
    assert actual.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert actual.collect() == list(
        reference_boundary_records(list(zip(docs.doc_id, docs.text)), 1024)
    )
