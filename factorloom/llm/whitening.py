"""PCA whitening of embeddings, using a covariance that is exact regardless of row count or distance from zero.

Values are quantised to integers and shifted so that each dimension's minimum is 0. Each bit plane of a dimension
is then packed across rows into 64-bit words. The cross-product of two dimensions is the popcount of the AND of
two planes, weighted by the planes' powers of two and summed over all plane pairs. Aggregation and centring use
integer arithmetic, and only the final covariance is rounded to floating point for ``eigh``.
The result is therefore independent of row order and partitioning.

Rows whose vector is null or contains a null or non-finite value are invalid and skipped. All other rows are used,
without deduplication by vector or ID. Shorter vectors are zero-padded to the length of the longest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall

from factorloom.llm.rows import struct_excluding
from factorloom.llm.words import lengths_to_bounds, bounds_to_segment_ids

_WORD_BITS = 64
# Cross-products are stored as multi-precision limbs spanning this many bits. No limb overflows below 2^41 rows.
_LIMB_BITS = 16
_BLOCK_ENTRIES = 2**19
_MAX_QUANTISED_MAGNITUDE = 2.0**61
_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class QuantisationGrid:
    """Quantises a value x to ``floor(scale * x) + offset``, saturating at 2^61 steps from zero."""

    scale: float = 1024.0
    offset: int = 100_000

    def blocks(self, vectors: pa.Array, dims: int) -> Iterator[np.ndarray]:
        """Yield bounded-size matrices of quantised vectors, truncated or zero-padded to ``dims`` dimensions."""
        block_rows = max(_BLOCK_ENTRIES // max(dims, 1), _WORD_BITS)
        for start in range(0, len(vectors), block_rows):
            block = vectors[start : start + block_rows]
            bounds = lengths_to_bounds(block.value_lengths().to_numpy())
            row_indices = bounds_to_segment_ids(bounds)
            col_indices = np.arange(len(row_indices)) - bounds[row_indices]
            matrix = np.zeros((len(block), dims))
            in_bounds = col_indices < dims
            matrix[row_indices[in_bounds], col_indices[in_bounds]] = (
                block.flatten().to_numpy()[in_bounds]
            )
            limit = _MAX_QUANTISED_MAGNITUDE / self.scale
            yield np.floor(self.scale * matrix.clip(-limit, limit)).astype(
                np.int64
            ) + self.offset


@dataclass(frozen=True)
class ScatterStats:
    """The ``sums`` of ``n`` quantised vectors and n^2 times their covariance, as arbitrary-precision integers."""

    n: int
    sums: np.ndarray
    centred: np.ndarray

    def covariance(self) -> np.ndarray:
        """Return the population covariance, with each entry rounded to the nearest double."""
        return (self.centred / max(self.n, 1) ** 2).astype(float)


@dataclass(frozen=True)
class WhiteningModel:
    """The top principal ``axes`` as columns, their ``variances``, and the ``total_variance`` across all axes."""

    grid: QuantisationGrid
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Return the valid rows with the ``whitened`` array and exact ``deviation`` added or replaced.

        ``deviation`` is n^2 times the squared distance from the mean, or null if it exceeds 38 digits.
        Dimensions beyond those seen during fitting are ignored.
        """

        def project_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                yield from map(self._project, self.grid.blocks(vectors, len(self.sums)))

        result = arrow_udf(
            project_batches,
            f"whitened array<double>, deviation decimal({_DECIMAL_PRECISION}, 0)",
        )(column)
        passthrough = struct_excluding(df, ["whitened", "deviation"])
        valid_df = df.filter(_is_finite_vector(column))
        return valid_df.select(
            passthrough.alias("carried"), result.alias("result")
        ).select("carried.*", "result.*")

    def _project(self, block: np.ndarray) -> pa.Array:
        # Split the mean into an integer part, which is subtracted exactly, and a remainder below one quantisation step.
        remainders = self.sums % max(self.n, 1)
        shifted = block - (self.sums // max(self.n, 1)).astype(np.int64)
        whitened = (shifted - (remainders / max(self.n, 1)).astype(float)) @ (
            self.axes / np.sqrt(self.variances)
        )

        max_abs = int(np.abs(shifted).max(initial=0))
        dtype = (
            np.int64
            if max_abs * max(max_abs, self.n) * len(self.sums) < 2**63
            else object
        )
        shifted = shifted.astype(dtype)
        squares, products = (
            (shifted * other).sum(axis=1).astype(object)
            for other in (shifted, remainders.astype(dtype))
        )
        deviations = self.n**2 * squares - 2 * self.n * products + (remainders**2).sum()
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(
                    np.arange(len(block) + 1) * len(self.variances), whitened.ravel()
                ),
                pa.array(
                    np.where(
                        deviations < 10**_DECIMAL_PRECISION, deviations, None
                    ).tolist(),
                    pa.decimal128(_DECIMAL_PRECISION),
                ),
            ],
            ["whitened", "deviation"],
        )


def fit(
    df: DataFrame,
    components: int = 8,
    column: str = "embedding",
    grid: QuantisationGrid = QuantisationGrid(),
) -> WhiteningModel:
    """Fit a whitening model on all valid rows, keeping the top ``components`` axes in descending order of variance.

    Zero-variance axes cannot be scaled and are dropped, so an empty table, a single row or identical rows yield
    no components. Each axis is oriented so that its largest-magnitude entry is positive. Ties in variance follow
    the eigensolver's order, and the eigensolver receives the same matrix on every run.
    """
    stats = scatter(df, column, grid)
    covariance = stats.covariance()
    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps * 16
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return WhiteningModel(
        grid,
        stats.n,
        stats.sums,
        axes[:, top_indices] * signs,
        variances[top_indices],
        float(covariance.trace()),
    )


def scatter(
    df: DataFrame,
    column: str = "embedding",
    grid: QuantisationGrid = QuantisationGrid(),
) -> ScatterStats:
    """Compute exact scatter statistics for all valid rows. Scans the input twice and shuffles one matrix per task."""
    vectors = df.filter(_is_finite_vector(column)).select(col(column).alias("vector"))
    n, mins, maxs = _compute_dimension_ranges(vectors, grid)
    num_planes = max(int((maxs - mins).max(initial=0)).bit_length(), 1)
    size = len(mins) + 1

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            block
            for batch in batches
            for block in grid.blocks(batch["vector"], len(mins))
        )
        # Prepend a column of ones so that the first row of the cross-products holds the per-dimension sums.
        total = sum(
            compute_cross_products(np.insert(block - mins, 0, 1, axis=1), num_planes)
            for block in blocks
        )
        if isinstance(total, np.ndarray):
            yield _to_limb_batch(dict(enumerate(total.reshape(size, -1))))

    def merge_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for dimension, limbs in zip(
                batch["dimension"].to_pylist(),
                batch["limbs"].to_numpy(zero_copy_only=False),
            ):
                totals[dimension] = totals.get(dimension, 0) + limbs
        yield _to_limb_batch(totals)

    schema = "dimension long, limbs array<long>"
    merged = (
        vectors.mapInArrow(compute_partial_products, schema)
        .repartition("dimension")
        .mapInArrow(merge_partial_products, schema)
        .toArrow()
    )
    upper = np.zeros((size, size), object)
    for dimension, limbs in zip(
        merged["dimension"].to_pylist(), merged["limbs"].to_numpy()
    ):
        upper[dimension] = combine_limbs(limbs.reshape(size, -1))
    products = (upper + np.triu(upper, 1).T)[1:, 1:]
    sums = upper[0, 1:]
    return ScatterStats(
        n, sums + n * mins.astype(object), n * products - np.outer(sums, sums)
    )


def identity_error(whitened: DataFrame, components: int) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity; 0 without rows or components."""
    errors = [
        f"abs(covar_pop(whitened[{i}], whitened[{j}]) - {int(i == j)})"
        for i, j in combinations_with_replacement(range(components), 2)
    ]
    return whitened.selectExpr(
        f"array_max(array({', '.join([*errors, '0D * count(*)'])}))"
    ).first()[0]


def to_bit_planes(block: np.ndarray, num_planes: int) -> np.ndarray:
    """Pack a non-negative integer matrix into one bit plane per dimension and bit, with 64 rows per word."""
    columns = np.pad(block.T, [(0, 0), (0, -len(block) % _WORD_BITS)])
    packed = [
        np.packbits(columns & (1 << bit) != 0, axis=1) for bit in range(num_planes)
    ]
    return np.ascontiguousarray(np.stack(packed, axis=1)).view(np.uint64)


def compute_cross_products(block: np.ndarray, num_planes: int) -> np.ndarray:
    """Compute the upper triangle of ``block.T @ block``, with limbs on the last axis. Values must be below 2 ** num_planes."""
    planes = to_bit_planes(block, num_planes)
    bits = np.arange(num_planes)
    limb_indices, shifts = np.divmod(bits[:, None] + bits, _LIMB_BITS)
    weights = (limb_indices[:, :, None] == np.arange(limb_indices.max() + 1)) << shifts[
        :, :, None
    ]
    products = np.zeros((len(planes), len(planes), weights.shape[-1]), np.int64)
    for dimension, bit in zip(*np.nonzero(planes.any(axis=2))):
        popcounts = np.bitwise_count(planes[dimension, bit] & planes[dimension:]).sum(
            axis=2, dtype=np.int64
        )
        products[dimension, dimension:] += popcounts @ weights[bit]
    return products


def combine_limbs(limbs: np.ndarray) -> np.ndarray:
    """Combine the limbs along the last axis into arbitrary-precision integers."""
    return limbs.astype(object) @ np.array(
        [1 << _LIMB_BITS * limb for limb in range(limbs.shape[-1])], object
    )


def _is_finite_vector(column: str) -> Column:
    return forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _to_limb_batch(limbs_by_dimension: dict[int, np.ndarray]) -> pa.RecordBatch:
    limbs = pa.array(list(limbs_by_dimension.values()), pa.list_(pa.int64()))
    return pa.record_batch(
        {"dimension": pa.array(list(limbs_by_dimension), pa.int64()), "limbs": limbs}
    )


def _compute_dimension_ranges(
    vectors: DataFrame, grid: QuantisationGrid
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the vector count and the minimum and maximum quantised value of each dimension."""

    def compute_block_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in grid.blocks(
                batch["vector"],
                batch["vector"].value_lengths().to_numpy().max(initial=0),
            ):
                # Prepend a dummy dimension so that empty vectors are counted too.
                block_mins = np.append(0, block.min(axis=0))
                block_maxs = np.append(0, block.max(axis=0))
                counts = np.full(len(block_mins), len(block))
                yield pa.record_batch(
                    {
                        "dimension": np.arange(len(block_mins)),
                        "n": counts,
                        "low": block_mins,
                        "high": block_maxs,
                    }
                )

    block_ranges = vectors.mapInArrow(
        compute_block_ranges, "dimension long, n long, low long, high long"
    )
    ranges = (
        block_ranges.groupBy("dimension")
        .agg(F.sum("n"), F.min("low"), F.max("high"))
        .toArrow()
        .sort_by("dimension")
    )
    _, counts, mins, maxs = (values.to_numpy() for values in ranges)
    n = int(counts.max(initial=0))
    mins = np.where(counts < n, np.minimum(mins, grid.offset), mins)
    maxs = np.where(counts < n, np.maximum(maxs, grid.offset), maxs)
    return n, mins[1:], maxs[1:]
