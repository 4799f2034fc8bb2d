"""Principal component analysis (PCA) of stock returns.

The return matrix has one row per stock and one column per date. It is tall and skinny, so the tasks aggregate
its date-by-date Gram matrix, whose size is independent of the number of stocks. The loadings are then
computed from the Gram matrix's eigenvectors in one more scan.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from factorloom.functions.numbers import elementwise_sum
from factorloom.operators.factors import series_to_matrix
from factorloom.sources.scratch import materialize

# Singular values below this fraction of the largest are treated as floating-point noise.
_ZERO_TOLERANCE = 1e-6
_LOADINGS_SCHEMA = "component int, ts_code string, singular_value double, explained_share double, loading double"


def compute_principal_factors(
    series_df: DataFrame, num_components: int = 3
) -> DataFrame:
    """Compute each stock's loadings on the leading components from the output of ``factors.collect_return_series``.

    Returns are centred per stock, and missing values are then filled with 0. Each component's loadings have
    unit norm and a non-negative sum.
    """
    stocks_df = materialize(series_df)
    days = np.sort(
        stocks_df.selectExpr("explode(days) AS day")
        .distinct()
        .toArrow()["day"]
        .to_numpy()
    )
    if len(days) == 0:
        return series_df.sparkSession.createDataFrame([], _LOADINGS_SCHEMA)
    gram, column_sums = _compute_gram_and_sums(stocks_df, days)
    eigvals, eigvecs = (
        array[..., ::-1][..., :num_components] for array in np.linalg.eigh(gram)
    )
    eigvals = eigvals[eigvals > _ZERO_TOLERANCE**2 * eigvals[0]]
    projections = [
        v * np.copysign(eigval**-0.5, column_sums @ v)
        for eigval, v in zip(eigvals, eigvecs.T)
    ]
    variance_ratios = eigvals / np.trace(gram)

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = _build_centred_matrix(batch, days)
            for i, projection in enumerate(projections):
                yield batch[["ts_code"]].assign(
                    component=i + 1,
                    singular_value=eigvals[i] ** 0.5,
                    explained_share=variance_ratios[i],
                    loading=matrix @ projection,
                )

    return stocks_df.mapInPandas(compute_loadings, _LOADINGS_SCHEMA)


def _build_centred_matrix(stocks: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    matrix = series_to_matrix(stocks, days)
    return np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))


def _compute_gram_and_sums(
    stocks_df: DataFrame, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix and the column sums. Spark aggregates each partition's partial sums by date."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_sums = np.zeros((len(days), len(days) + 1))
        for batch in batches:
            matrix = _build_centred_matrix(batch, days)
            partial_sums += np.column_stack([matrix.T @ matrix, matrix.sum(axis=0)])
        yield pd.DataFrame({"day": days, "share": list(partial_sums)})

    partial_sums_df = stocks_df.mapInPandas(
        compute_partial_sums, "day int, share array<double>"
    )
    totals_table = (
        partial_sums_df.groupBy("day")
        .agg(elementwise_sum("share").alias("total"))
        .toArrow()
        .sort_by("day")
    )
    totals = np.stack(totals_table["total"].to_numpy())
    return totals[:, :-1], totals[:, -1]
