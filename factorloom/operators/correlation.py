"""Find stocks with correlated daily returns.

Correlations are computed over the dates both stocks share. Only qualifying pairs are emitted as rows:
each group of stocks is split into blocks of bounded size, and each task multiplies two blocks as
matrices, so a very large group only adds tasks. An industry's blocks are serialized eight at a time into
a compressed single-row bundle, and a task that receives two joined bundles compares all their blocks.
Each stock is therefore replicated once per eight thousand stocks in its industry. The full market is split
into sections of up to 32 blocks, or hashed into buckets if that requires less replication.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, size

from factorloom.operators.components import (
    PARTIAL_COMPONENT_SCHEMA,
    collapse,
    find_connected_components,
)
from factorloom.operators.factors import get_series_days, series_to_matrix
from factorloom.partitioning import (
    get_group_limit,
    disable_broadcast,
    repartition_by_keys,
    get_task_count,
)
from factorloom.sources.scratch import materialize

MIN_COMMON_DAYS = 120

_BLOCK_STOCKS = 1024
_BUNDLE_BLOCKS = 8
_SECTION_STOCKS = 32 * _BLOCK_STOCKS
# Exceeds the square root of any float32 rounding error in a sum over a unit-norm series.
_SCREEN_MARGIN = 0.01
_PAIR_SCHEMA = "code_a string, code_b string, common_days bigint, correlation double"


class _Block(NamedTuple):
    """Stock codes with stock-by-day matrices of raw ``returns`` and normalized float32 returns (``units``)."""

    codes: np.ndarray
    returns: np.ndarray
    units: np.ndarray


def find_pairs_within_industries(
    series: DataFrame,
    profiles: DataFrame,
    min_correlation: float = 0.7,
    min_days: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Return all same-industry pairs with a correlation of at least ``min_correlation``.

    ``series`` is the output of ``factors.collect_return_series``.
    """
    schema = f"{_PAIR_SCHEMA}, industry string"
    matches = _search_industries(
        series, profiles, min_correlation, min_days, lambda pairs: pairs, schema
    )
    return matches.select("code_a", "code_b", "industry", "common_days", "correlation")


def find_clusters_within_industries(
    stocks: DataFrame,
    series: DataFrame,
    profiles: DataFrame,
    min_correlation: float = 0.7,
    min_days: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Cluster ``stocks`` into connected components of correlated same-industry pairs, without emitting the pairs."""
    partial_components = _search_industries(
        series, profiles, min_correlation, min_days, collapse, PARTIAL_COMPONENT_SCHEMA
    )
    return find_connected_components(stocks, partial_components)


def find_pairs_across_market(
    series: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = MIN_COMMON_DAYS,
    miss_rate: float = 0.02,
    bucket_stocks: int = 512,
) -> DataFrame:
    """Return nearly all pairs in the market that meet ``min_correlation``, with exact correlations.

    Uses locality-sensitive hashing (LSH): stocks are hashed by the signs of random projections of their
    returns (Charikar, 2002) and compared only within a bucket. The hash length grows with the market to keep
    about ``bucket_stocks`` stocks per bucket. Enough hash tables are used that a pair exactly at the threshold,
    with the fewest common days possible for these stocks, is missed with a probability of about ``miss_rate``.

    Each hash table replicates every stock, and a large market needs hundreds of tables. When it requires less
    replication, the market is instead split into sections, with one task per section pair and no missed pairs.
    """
    stocks = materialize(_filter_eligible_series(series, min_days))
    # Safe to collect: the number of distinct lengths is bounded by the number of dates.
    counts_by_length = dict(stocks.groupBy(size("days")).count().collect())
    days = np.array(
        sorted(
            day for (day,) in stocks.selectExpr("explode(days)").distinct().collect()
        )
    )
    num_stocks = sum(counts_by_length.values())
    num_bits = math.ceil(math.log2(max(1, num_stocks / bucket_stocks)))
    min_cosine = min_correlation * _min_overlap_factor(
        list(counts_by_length), len(days), min_days
    )
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** num_bits
    num_tables = (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )
    num_sections = _choose_section_count(
        num_stocks, get_task_count(stocks.sparkSession)
    )
    if num_sections <= num_tables:
        return _search_sections(stocks, num_sections, days, min_correlation, min_days)

    def assign_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                buckets=list(_compute_lsh_buckets(batch, num_bits, num_tables))
            )

    def compare_block_pair(block_pair: pd.DataFrame) -> pd.DataFrame:
        blocks = [
            block_pair[block_pair["block"] == block]
            for block in block_pair[["first", "second"]].iloc[0].unique()
        ]
        return _compare_blocks(blocks, min_correlation, min_days)

    schema = (
        "ts_code string, days array<int>, returns array<double>, buckets array<bigint>"
    )
    bucketed = materialize(stocks.mapInPandas(assign_buckets, schema)).selectExpr(
        *stocks.columns, "explode(buckets) AS bucket"
    )
    matches = _group_by_block_pair(bucketed, "bucket").applyInPandas(
        compare_block_pair, _PAIR_SCHEMA
    )
    return matches.groupBy("code_a", "code_b", "common_days").agg(
        expr("max(correlation) AS correlation")
    )


def _filter_eligible_series(series: DataFrame, min_days: int) -> DataFrame:
    return series.where(
        f"size(returns) >= {min_days} AND array_min(returns) < array_max(returns)"
    )


def _min_overlap_factor(lengths: list[int], market_days: int, min_days: int) -> float:
    """Return the worst-case factor by which non-overlapping days scale the cosine similarity used for hashing."""
    length_a, length_b = np.meshgrid(lengths, lengths)
    return (
        np.maximum(length_a + length_b - market_days, min_days)
        / np.sqrt(length_a * length_b)
    ).min(initial=1)


def _choose_section_count(stocks: int, num_tasks: int) -> int:
    """Choose enough sections to respect the size limit and, if there are enough blocks, to use every task."""
    parallel_sections = min(
        math.ceil(math.sqrt(2 * num_tasks)), math.ceil(stocks / _BLOCK_STOCKS)
    )
    return max(1, parallel_sections, math.ceil(stocks / _SECTION_STOCKS))


def _search_sections(
    stocks: DataFrame,
    num_sections: int,
    days: np.ndarray,
    min_correlation: float,
    min_days: int,
) -> DataFrame:
    """Find all qualifying pairs, using one task per section and one per section pair."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks_by_section: dict[int, list[_Block]] = {}
        for section, rows in (
            group for batch in batches for group in batch.groupby("section")
        ):
            chunks = (
                rows.iloc[start : start + _BLOCK_STOCKS]
                for start in range(0, len(rows), _BLOCK_STOCKS)
            )
            blocks_by_section.setdefault(section, []).extend(
                _build_block(chunk, days) for chunk in chunks
            )
        left, *rest = blocks_by_section.values() or [[]]
        for blocks in (
            product(left, *rest) if rest else [*zip(left), *combinations(left, 2)]
        ):
            yield _find_correlated_pairs(blocks, min_correlation, min_days)

    replicated = stocks.selectExpr(
        "*",
        f"pmod(xxhash64(ts_code), {num_sections}) AS section",
        f"explode(sequence(0, {num_sections - 1})) AS other",
    )
    partition_id = expr(
        "int(greatest(section, other) * (greatest(section, other) + 1) DIV 2 + least(section, other))"
    )
    return replicated.repartitionById(
        math.comb(num_sections + 1, 2), partition_id
    ).mapInPandas(search_partition, _PAIR_SCHEMA)


def _assign_blocks(stocks: DataFrame, group_col: str) -> DataFrame:
    """Add each stock's ``block`` index and the number of ``blocks`` in its group."""
    block_size = min(_BLOCK_STOCKS, get_group_limit(stocks.sparkSession))
    block_counts = materialize(
        stocks.groupBy(group_col).agg(expr(f"ceil(count(*) / {block_size}) AS blocks"))
    )
    return stocks.join(block_counts, group_col).selectExpr(
        "*", "pmod(xxhash64(ts_code), blocks) AS block"
    )


def _search_industries(
    series: DataFrame,
    profiles: DataFrame,
    min_correlation: float,
    min_days: int,
    transform_pairs: Callable[[pd.DataFrame], pd.DataFrame],
    columns: str,
) -> DataFrame:
    """Apply ``transform_pairs`` to the qualifying stock pairs from each block pair within an industry."""
    industries = profiles.where("industry IS NOT NULL").select("ts_code", "industry")
    stocks = _assign_blocks(
        materialize(
            _filter_eligible_series(series, min_days).join(industries, "ts_code")
        ),
        "industry",
    )
    partitioned = repartition_by_keys(
        stocks.selectExpr("*", f"block DIV {_BUNDLE_BLOCKS} AS bundle"),
        "industry",
        "bundle",
    )
    bundle_schema = "industry string, bundle long, blocks long, packed binary"
    bundles = materialize(
        partitioned.groupBy("industry", "bundle").applyInArrow(
            _serialize_bundle, bundle_schema
        )
    )
    second_expr = (
        f"explode(sequence(bundle, (blocks - 1) DIV {_BUNDLE_BLOCKS})) AS second"
    )
    left_df = bundles.selectExpr(
        "industry", "bundle AS first", second_expr, "packed AS one"
    )
    first_expr = "explode(sequence(0, bundle - 1)) AS first"
    right_df = bundles.where("bundle > 0").selectExpr(
        "industry", first_expr, "bundle AS second", "packed AS other"
    )

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (row for batch in batches for row in batch.itertuples()):
            left = _deserialize_bundle(pair.one)
            block_pairs = (
                product(left, _deserialize_bundle(pair.other))
                if pair.other
                else [*zip(left), *combinations(left, 2)]
            )
            for blocks in block_pairs:
                yield transform_pairs(
                    _compare_blocks(blocks, min_correlation, min_days).assign(
                        industry=pair.industry
                    )
                )

    join_keys = ["industry", "first", "second"]
    return (
        repartition_by_keys(left_df, *join_keys)
        .join(
            disable_broadcast(repartition_by_keys(right_df, *join_keys)),
            join_keys,
            "left",
        )
        .mapInPandas(search_partition, columns)
    )


def _serialize_bundle(bundle: pa.Table) -> pa.Table:
    stocks = bundle.select(["block", "ts_code", "days", "returns"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, stocks.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write_table(stocks)
    return bundle.select(["industry", "bundle", "blocks"])[:1].append_column(
        "packed", [[sink.getvalue().to_pybytes()]]
    )


def _deserialize_bundle(payload: bytes) -> list[pd.DataFrame]:
    return [
        block for _, block in pa.ipc.open_stream(payload).read_pandas().groupby("block")
    ]


def _group_by_block_pair(stocks: DataFrame, group_col: str) -> GroupedData:
    """Split each group into blocks and group its stocks by (``first``, ``second``) block pair."""
    replicated = (
        _assign_blocks(stocks, group_col)
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .selectExpr(
            *stocks.columns,
            "block",
            "least(block, other) AS first",
            "greatest(block, other) AS second",
        )
    )
    return repartition_by_keys(replicated, group_col, "first", "second").groupBy(
        group_col, "first", "second"
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Mean-centre each row and scale it to unit norm, replacing NaN with 0."""
    centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _compute_lsh_buckets(
    stocks: pd.DataFrame, num_bits: int, num_tables: int
) -> np.ndarray:
    days = get_series_days(stocks)
    matrix = series_to_matrix(stocks, days)
    # Seed by day so every task generates the same projections without a broadcast.
    projections = np.array(
        [
            np.random.default_rng(int(day) % 2**32).standard_normal(
                num_tables * num_bits
            )
            for day in days
        ]
    )
    signs = (_normalize_rows(matrix) @ projections > 0).reshape(
        len(stocks), num_tables, num_bits
    )
    return signs @ (1 << np.arange(num_bits)) + (np.arange(num_tables) << num_bits)


def _build_block(stocks: pd.DataFrame, days: np.ndarray) -> _Block:
    returns = series_to_matrix(stocks, days)
    return _Block(
        stocks["ts_code"].to_numpy(),
        returns,
        _normalize_rows(returns).astype(np.float32),
    )


def _compare_blocks(
    blocks: Sequence[pd.DataFrame], min_correlation: float, min_days: int
) -> pd.DataFrame:
    days = get_series_days(pd.concat(blocks))
    return _find_correlated_pairs(
        [_build_block(block, days) for block in blocks], min_correlation, min_days
    )


def _find_correlated_pairs(
    blocks: Sequence[_Block], min_correlation: float, min_days: int
) -> pd.DataFrame:
    """Return the qualifying pairs within one block or between two blocks."""
    left, right = blocks[0], blocks[-1]
    candidate_mask = _screen_candidates(left, right, min_correlation, min_days)
    idx_a, idx_b = np.nonzero(
        np.triu(candidate_mask, 1) if len(blocks) == 1 else candidate_mask
    )

    common_days = np.zeros(len(idx_a), np.int64)
    correlation = np.zeros(len(idx_a))
    for start in range(0, len(idx_a), _BLOCK_STOCKS):
        chunk = slice(start, start + _BLOCK_STOCKS)
        common_days[chunk], correlation[chunk] = _compute_row_correlations(
            left.returns[idx_a[chunk]], right.returns[idx_b[chunk]]
        )
    code_a, code_b = np.sort([left.codes[idx_a], right.codes[idx_b]], axis=0)
    pairs = pd.DataFrame(
        {
            "code_a": code_a,
            "code_b": code_b,
            "common_days": common_days,
            "correlation": correlation,
        }
    )
    return pairs[correlation >= min_correlation]


def _screen_candidates(
    left: _Block, right: _Block, min_correlation: float, min_days: int
) -> np.ndarray:
    """Return a mask of candidate pairs between two blocks, computed in float32 and allowing false positives."""
    x, y = left.units, right.units.T
    has_x = np.isfinite(left.returns).astype(np.float32)
    has_y = np.isfinite(right.returns).T.astype(np.float32)
    common_days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    inv_days = 1 / np.maximum(common_days, 1)
    covariance = x @ y - sum_x * sum_y * inv_days
    var_product = (x**2 @ has_y - sum_x**2 * inv_days) * (
        has_x @ y**2 - sum_y**2 * inv_days
    )
    return (common_days >= min_days) & (
        covariance >= min_correlation * np.sqrt(np.abs(var_product)) - _SCREEN_MARGIN
    )


def _compute_row_correlations(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and exact correlation for each pair of corresponding rows.

    The correlation is NaN if either row is constant over the common days.
    """
    is_common = ~np.isnan(left + right)
    x = np.where(is_common, left, np.nan)
    y = np.where(is_common, right, np.nan)
    has_variance = (np.nanmin(x, axis=1) < np.nanmax(x, axis=1)) & (
        np.nanmin(y, axis=1) < np.nanmax(y, axis=1)
    )
    correlation = np.full(len(x), np.nan)
    correlation[has_variance] = (
        (_normalize_rows(x[has_variance]) * _normalize_rows(y[has_variance]))
        .sum(axis=1)
        .clip(-1, 1)
    )
    return is_common.sum(axis=1), correlation
