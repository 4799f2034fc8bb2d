"""Tests for whitening against exact integer arithmetic and NumPy."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm import jobs, whitening
from tests.llm.corpora import with_conflicting_columns

INVALID_VECTORS = [
    (90, None),
    (91, [None, 1.0]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
]


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), "vec_id long, embedding array<double>"
        ).coalesce(3)
    )


def quantise_vectors(vectors):
    dims = max(map(len, vectors))
    return np.array(
        [
            [math.floor(1024 * c) + 100_000 for c in [*v, *[0] * (dims - len(v))]]
            for v in vectors
        ],
        object,
    )


@settings(max_examples=40)
@given(st.integers(1, 62), st.integers(1, 150), st.integers(1, 4))
def test_popcount_cross_products_are_exact(bit_planes, row_count, dims):
    block = np.random.default_rng(row_count).integers(
        0, 2**bit_planes, (row_count, dims)
    )
    actual = whitening.combine_limbs(
        whitening.compute_cross_products(block, bit_planes)
    )
    assert (
        actual.tolist()
        == np.triu(block.astype(object).T @ block.astype(object)).tolist()
    )


def test_job_matches_numpy_on_sample_data(spark, medium_market):
    embeddings_pdf = pd.read_parquet(f"{medium_market}/embeddings.parquet").sort_values(
        "vec_id"
    )
    x = quantise_vectors([vector.tolist() for vector in embeddings_pdf.embedding])
    centred = x.astype(float) - x.astype(float).mean(axis=0)
    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / len(x))
    )
    expected = centred @ eigenvectors[:, :8] / np.sqrt(variances[:8])

    actual = (
        jobs.whitened_embeddings(spark, medium_market)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    values = actual.whitened.to_numpy().reshape(-1, 8)
    assert list(actual.component) == list(range(1, 9)) * len(x) and set(actual.n) == {
        len(x)
    }
    assert (
        list(actual.deviation[::8])
        == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert values == pytest.approx(
        expected * np.sign(expected[0] * values[0]), abs=1e-8
    )
    assert list(actual.explained[:8]) == pytest.approx(variances[:8] / variances.sum())
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-12


def test_scatter_matrix_is_exact_for_edge_case_rows_with_large_mean(spark):
    """The squared entries need 80 bits, so summing doubles would lose the variance to catastrophic cancellation."""
    vectors = [[2.0**30 + n % 7 / 1024, -(n % 5) / 3, n % 2] for n in range(200)]
    vectors += [[2.0**30], [2.0**30, 1.0, 0.0, 4.0]]
    rows = [
        (None if n % 50 == 0 else n // 2, list(map(float, vector)))
        for n, vector in enumerate(vectors)
    ]
    input_df = table(spark, rows + INVALID_VECTORS)
    x, n = quantise_vectors(vectors), len(vectors)
    actual = whitening.scatter(input_df)
    assert (actual.n, actual.sums.tolist()) == (n, x.sum(axis=0).tolist())
    assert actual.covariance()[0, 0] == float(
        sum((value - Fraction(x[:, 0].sum(), n)) ** 2 for value in x[:, 0]) / n
    )
    assert (
        actual.centred.tolist()
        == (n * (x.T @ x) - np.outer(x.sum(axis=0), x.sum(axis=0))).tolist()
    )

    model = whitening.fit(input_df)
    result_df = model.transform(
        input_df.selectExpr("*", "'old' AS whitened", "'old' AS Deviation")
    )
    assert result_df.columns == [*input_df.columns, "whitened", "deviation"]
    assert [row.deviation for row in result_df.collect()] == (
        (n * x - x.sum(axis=0)) ** 2
    ).sum(axis=1).tolist()
    assert len(model.variances) == 4 and whitening.identity_error(result_df, 4) < 1e-9


def test_clips_extreme_values_and_whitens_components_with_equal_variance(spark):
    input_df = table(
        spark,
        enumerate(
            [[1e300, 0.0], [-1e300, 0.0], [0.0, 1e300], [0.0, -1e300]] * 2 + [[]]
        ),
    )
    model = whitening.fit(input_df)
    result_df = model.transform(input_df)
    assert (
        model.explained == pytest.approx([0.5, 0.5])
        and whitening.identity_error(result_df, 2) < 1e-12
    )
    assert [row.deviation for row in result_df.collect()] == [None] * 8 + [0]


@pytest.mark.parametrize("vectors", [[], [[]], [[0.5, 2.0]] * 3])
def test_zero_variance_produces_no_components(spark, tmp_path, vectors):
    input_df = table(spark, [*enumerate(vectors), *INVALID_VECTORS])
    assert [
        row[-2:] for row in whitening.fit(input_df).transform(input_df).collect()
    ] == [([], 0)] * len(vectors)
    input_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []
