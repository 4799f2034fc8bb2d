"""Test the jobs on the sample corpus and the pipeline on a corpus with injected cases. The toxic words are synthetic."""

import re
import zlib
from functools import partial
from itertools import accumulate

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from factorloom.concurrency import run_concurrently
from factorloom.llm import jobs
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    make_edge_case_rows,
    reference_token_ids,
    make_random_text,
    unordered,
)

TOXIC_SUFFIX = " blorthead snivelwick grubnose"


def write_corpus(output_dir, rows, toxic_ids, items):
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    languages = pa.array(
        [None if row[0] is None else "aa" for row in rows], pa.string()
    )
    labels = pa.array([int(row[0] in toxic_ids) for row in rows], pa.int32())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": languages,
            **{name.strip("`"): ids for name in CONFLICTING_COLUMNS},
        },
        "labels": {"doc_id": ids, "toxic": labels},
        "benchmark": {
            "item_id": np.arange(len(items)),
            "text": pa.array(items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, medium_market):
    job_fns = (
        jobs.language_mixtures,
        jobs.toxicity_scores,
        jobs.quality_scores,
        jobs.near_duplicate_components,
    )
    job_fns += (
        jobs.stored_tokens,
        jobs.packed_pieces,
        jobs.benchmark_contamination,
        jobs.formatted_threads,
    )
    return dict(
        zip(
            job_fns,
            run_concurrently(
                spark,
                *(
                    lambda job=job: job(spark, medium_market).toPandas()
                    for job in job_fns
                ),
            ),
        )
    )


@pytest.mark.parametrize(
    ("job", "fold", "truth", "prediction", "accuracy"),
    [
        (jobs.language_mixtures, (4, 2), "documents.lang", "lang_pred", 0.98),
        (jobs.toxicity_scores, (3, 1), "labels.toxic", "predicted", 0.92),
        (jobs.quality_scores, (5, 0), "labels.quality", "predicted", 0.97),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    medium_market, results, job, fold, truth, prediction, accuracy
):
    actual, (table, column) = results[job], truth.split(".")
    assert sorted(actual.doc_id) == sorted(
        pd.read_parquet(f"{medium_market}/documents.parquet").doc_id
    )
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]
        for doc_id in actual.doc_id
    ]
    held_out = actual[actual.held_out].merge(
        pd.read_parquet(f"{medium_market}/{table}.parquet"), on="doc_id"
    )
    assert (held_out[prediction] == held_out[column]).mean() >= accuracy


def test_near_duplicates_match_reference_sql(medium_market, results):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{medium_market}/documents.parquet')"
        )
        expected = connection.sql(jobs.NEAR_DUPLICATE_COMPONENTS_SQL).fetchall()
    assert sorted(
        results[jobs.near_duplicate_components].itertuples(index=False)
    ) == sorted(expected)


def test_stored_and_packed_tokens_match_reference_tokenizer(medium_market, results):
    docs = pd.read_parquet(f"{medium_market}/documents.parquet").sort_values("doc_id")
    ids = dict(
        zip(
            docs.doc_id,
            (np.array(tokens, "<u4") for tokens in reference_token_ids(docs.text)),
        )
    )
    sizes = list(map(len, ids.values()))
    expected = zip(
        ids, accumulate(sizes, initial=0), sizes, map(zlib.crc32, ids.values())
    )
    assert sorted(results[jobs.stored_tokens].itertuples(index=False)) == list(expected)

    chunks = results[jobs.packed_pieces]
    assert all(
        zlib.crc32(ids[row.doc_id][row.start :][: row.length]) == row.ids_crc32
        for row in chunks.itertuples()
    )
    assert list(chunks.groupby("doc_id").length.sum()) == sizes and set(
        chunks.length[chunks.piece > 0]
    ) == {2048}
    assert chunks.groupby("sequence_id").length.sum().max() == 2048


def test_contamination_flags_match_benchmark_ngram_overlap(medium_market, results):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[shift:] for shift in range(7))))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, pd.read_parquet(f"{medium_market}/benchmark.parquet").text)
    )
    docs = pd.read_parquet(f"{medium_market}/documents.parquet")
    actual = results[jobs.benchmark_contamination]
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in zip(docs.doc_id, docs.text)
    }
    assert dict(zip(actual.doc_id, actual.contaminated)) == expected and any(
        expected.values()
    )


def test_conversations_without_quotes_are_rendered_turn_by_turn(medium_market, results):
    turns = pd.read_parquet(f"{medium_market}/conversations.parquet").sort_values(
        "turn"
    )
    expected = (
        ("<|" + turns.role + "|>\n" + turns.text + "<|end|>\n")
        .groupby(turns.conv_id)
        .agg("".join)
    )
    actual = results[jobs.formatted_threads]
    assert sorted(zip(actual.conv_id, actual.text)) == list(expected.items())


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, make_edge_case_rows(), [], [make_random_text("item", 20)]
    )
    docs = jobs.read_table(spark, corpus_dir, "documents")
    *filtered_dfs, packed_df = run_concurrently(
        spark,
        *(
            partial(stage, spark, docs, corpus_dir)
            for _, stage in corpus_pipeline.STAGES
        ),
    )
    expected = [
        [row for row in make_edge_case_rows() if (row[1] or "").strip()],
        make_edge_case_rows(),
        set(make_edge_case_rows()),
        make_edge_case_rows(),
    ]
    assert [unordered(row[:2] for row in df.collect()) for df in filtered_dfs] == list(
        map(unordered, expected)
    )
    assert all(df.columns == docs.columns for df in filtered_dfs)
    assert packed_df.where("piece = 0").count() == len(make_edge_case_rows())


def test_pipeline_packs_only_clean_documents(spark, tmp_path_factory):
    item = make_random_text("item", 20)
    clean_rows = [(n, make_random_text(n, 120)) for n in range(120)]
    toxic_rows = [(n, make_random_text(n, 120) + TOXIC_SUFFIX) for n in range(200, 240)]
    injected_rows = [
        (300, clean_rows[0][1]),
        (301, replace_random_words(clean_rows[1][1], 0, 1)),
        (302, f"{make_random_text(302, 50)} {replace_random_words(item, 0, 3)}"),
    ]
    unknown_lang_rows = [(None, "αβγδ εζηθ " * 20), (303, "1 2 3")]
    rows = (
        clean_rows
        + toxic_rows
        + injected_rows
        + unknown_lang_rows
        + make_edge_case_rows()
    )
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), rows, range(200, 240), [item]
    )
    empty_corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), [], [], [])
    chunks, empty_result = run_concurrently(
        spark,
        *(
            lambda path=path: corpus_pipeline.run(spark, path).collect()
            for path in (corpus_dir, empty_corpus_dir)
        ),
    )

    valid_rows = clean_rows + list(
        {row for row in make_edge_case_rows() if (row[1] or "").strip()}
    )
    expected = [
        (row[0], ids[: (len(ids) - 1) % 2048 + 1])
        for row, ids in zip(
            valid_rows, reference_token_ids(row[1] for row in valid_rows)
        )
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u2").tolist())
        for row in chunks
        if row.piece == 0
    ]
    assert unordered(actual) == unordered(expected)
    assert empty_result == []
