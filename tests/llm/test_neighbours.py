"""Test graph-based nearest neighbour search against brute-force scoring."""

import math

import numpy as np
import pandas as pd
import pytest

from factorloom.concurrency import run_concurrently
from factorloom.llm import jobs, neighbours
from tests.llm.corpora import with_conflicting_columns

INVALID_VECTORS = [
    (90, None),
    (91, []),
    (92, [0.0, -0.0]),
    (93, [None, 1.0]),
    (94, [math.nan, 1.0]),
    (95, [math.inf, 1.0]),
]


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), "vec_id long, embedding array<float>"
        ).coalesce(2)
    )


@pytest.fixture(scope="module")
def vectors():
    """Return vectors with random directions and magnitudes. A third of the rows are duplicates of one vector."""
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(3600, 24)) * rng.uniform(0.7, 1.4, (3600, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    return matrix.astype(float)


@pytest.fixture(scope="module")
def results(spark, vectors):
    def search_large_index():
        df = table(spark, enumerate(vectors.tolist()))
        index = neighbours.build_index(df)
        queries = df.where("vec_id % 50 = 0")
        approximate = neighbours.search(index, queries, 10, beam=40, min_recall=0)
        exact = neighbours.brute_force_search(index, queries, 10)
        return (
            sorted(approximate.collect()),
            sorted(exact.collect()),
            neighbours.compute_recall(approximate, exact),
        )

    def search_small_index(rows):
        return sorted(
            neighbours.search(
                neighbours.build_index(table(spark, rows)), table(spark, rows), 5
            ).collect()
        )

    edge_case_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [1.0]),
        (None, [1.0, 1.0]),
    ]
    return run_concurrently(
        spark,
        search_large_index,
        lambda: search_small_index(edge_case_rows + INVALID_VECTORS),
        lambda: search_small_index([]),
    )


def test_graph_search_has_high_recall_and_exact_scores(vectors, results):
    approximate, exact, recall = results[0]
    expected = []
    for query in range(0, len(vectors), 50):
        scores = (vectors * vectors[query]).sum(axis=1)
        nearest = [row for row in np.argsort(-scores, kind="stable") if row != query][
            :10
        ]
        expected += [(query, rank, row) for rank, row in enumerate(nearest, 1)]
    assert [row[:3] for row in exact] == expected
    assert [row[:2] for row in approximate] == [row[:2] for row in expected]
    assert (
        recall
        == len(
            {(row[0], row[2]) for row in approximate}
            & {(q, row) for q, _, row in expected}
        )
        / len(expected)
        >= 0.95
    )
    dot_products = [vectors[row.query_id] @ vectors[row.vec_id] for row in approximate]
    assert [row.score for row in approximate] == pytest.approx(dot_products, rel=1e-12)


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(results):
    assert results[1] == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (2, 1, 3, 3),
        (2, 2, 1, 2),
        (3, 1, 2, 3),
        (3, 2, 1, 2),
    ]
    assert results[2] == []


def test_beam_widens_until_unindexed_queries_reach_their_cluster(spark, monkeypatch):
    rng = np.random.default_rng(1)
    beam_widths = []
    original_walk = neighbours._walk
    centres = rng.normal(size=(30, 12))
    index_vectors, query_vectors = (
        centres.repeat(n, axis=0) + rng.normal(0, 0.003, (30 * n, 12)) for n in (20, 1)
    )
    monkeypatch.setattr(
        neighbours,
        "_walk",
        lambda *args: beam_widths.append(args[-1]) or original_walk(*args),
    )
    index = neighbours.build_index(
        table(spark, enumerate(index_vectors.tolist())), degree=8, max_passes=2
    )
    actual = neighbours.search(
        index,
        table(spark, enumerate(query_vectors.tolist(), 1000)),
        10,
        beam=88,
        min_recall=1,
    )
    expected = np.argsort(-query_vectors @ index_vectors.T)[:, :10]
    assert [
        row.vec_id for row in sorted(actual.collect())
    ] == expected.ravel().tolist() and beam_widths[:2] == [88, 176]
    joined_df = (
        spark.range(9).toDF("node").join(index.neighbourhoods.hint("merge"), "node")
    )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_job_finds_top_20_neighbours_for_every_20th_sample_row(spark, medium_market):
    embeddings = pd.read_parquet(f"{medium_market}/embeddings.parquet")
    ids = embeddings.vec_id.to_numpy()
    matrix = np.stack(embeddings.embedding).astype(float)
    ranked = {
        query: ids[np.argsort(-matrix @ vector)]
        for query, vector in zip(ids, matrix)
        if query % 20 == 0
    }
    expected = {
        (query, vec_id)
        for query, candidates in ranked.items()
        for vec_id in candidates[candidates != query][:20]
    }
    actual = (
        jobs.nearest_neighbours(spark, medium_market)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.99 * len(
        expected
    )
