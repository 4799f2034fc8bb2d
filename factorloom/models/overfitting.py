"""Backtest overfitting detection using combinatorially symmetric cross-validation (Bailey et al., 2017).

The history is divided into blocks of dates, and each combination of half the blocks defines a train/test split. Each
portfolio is aggregated to a sum and a count per block, so its means on all splits take two matrix products, which
avoids a row per portfolio and split. One pass finds each split's winner on the training half, and a second counts
the portfolios that outperform it on the test half.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from factorloom.operators.calendars import distinct_dates_array, broadcast_join_by_date
from factorloom.partitioning import repartition_by_keys
from factorloom.sources.scratch import materialize

_MAX_BLOCKS = 20
_MEANS_PER_BATCH = 2**20
# Means that are equal when rounded to this many decimal places are treated as ties.
_DECIMALS = 10


def cross_validate(
    returns_df: DataFrame, blocks: int = 16, min_returns: int = 20
) -> DataFrame:
    """Return one row per split that has ``candidates``: portfolios with at least ``min_returns`` in each half.

    ``returns_df`` has an ``excess_return`` per ``portfolio_id`` and ``trade_date``; nulls are skipped. ``split_id`` is
    a bitmask of the training blocks. The winner has the highest training mean, with ties broken by lowest id. Its
    ``test_place`` is 1 plus the number of candidates that outperform it on the test half, and it is flagged
    ``overfit`` if it ranks below the median.
    """
    if blocks not in range(2, _MAX_BLOCKS + 1, 2) or min_returns < 1:
        raise ValueError(
            f"blocks must be even and from 2 to {_MAX_BLOCKS}, and min_returns must be positive"
        )
    block_totals_df = materialize(_compute_block_totals(returns_df, blocks))
    split_ids = np.array(
        sorted(
            sum(1 << block for block in half)
            for half in combinations(range(blocks), blocks // 2)
        )
    )

    def find_winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_idx = np.arange(len(split_ids))
        candidate_counts = np.zeros(len(split_ids), np.int64)
        winner_ids = np.zeros_like(candidate_counts)
        best = np.full((3, len(split_ids)), -np.inf)
        for ids, train_means, test_means in _iter_train_test_means(
            batches, split_ids, blocks, min_returns
        ):
            scores = np.nan_to_num(train_means.round(_DECIMALS), nan=-np.inf)
            top_idx = scores.argmax(axis=0)
            chunk_best = np.stack(
                [
                    means[top_idx, split_idx]
                    for means in (scores, train_means, test_means)
                ]
            )
            is_better = (chunk_best[0] > best[0]) | (
                (chunk_best[0] == best[0]) & (ids[top_idx] < winner_ids)
            )
            winner_ids = np.where(is_better, ids[top_idx], winner_ids)
            best = np.where(is_better, chunk_best, best)
            candidate_counts += (~np.isnan(train_means)).sum(axis=0)
        names = [
            "split_id",
            "candidates",
            "winner_id",
            "merit",
            "train_excess",
            "test_excess",
        ]
        yield pa.record_batch(
            [split_ids, candidate_counts, winner_ids, *best], names
        ).filter(candidate_counts > 0)

    schema = "split_id long, candidates long, winner_id long, merit double, train_excess double, test_excess double"
    winner_expr = expr(
        "min(struct(0 - merit, winner_id, train_excess, test_excess)) AS winner"
    )
    winners = block_totals_df.mapInArrow(find_winners, schema).groupBy("split_id")
    winners = materialize(
        winners.agg(F.sum("candidates").alias("candidates"), winner_expr)
    )
    # Safe to collect: there is one row per split, regardless of the number of portfolios.
    valid_split_ids, winner_test_means = (
        column.to_numpy()
        for column in winners.select("split_id", "winner.test_excess").toArrow()
    )

    def count_outperformers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(valid_split_ids), np.int64)
        for _, _, test_means in _iter_train_test_means(
            batches, valid_split_ids, blocks, min_returns
        ):
            counts += (
                test_means.round(_DECIMALS) > winner_test_means.round(_DECIMALS)
            ).sum(axis=0)
        yield pa.record_batch({"split_id": valid_split_ids, "better": counts})

    outperformers = block_totals_df.mapInArrow(
        count_outperformers, "split_id long, better long"
    ).groupBy("split_id")
    return winners.join(
        outperformers.agg(expr("1 + sum(better) AS test_place")), "split_id"
    ).selectExpr(
        "int(split_id) AS split_id",
        "candidates",
        *(f"winner.{name}" for name in ("winner_id", "train_excess", "test_excess")),
        "test_place",
        "2 * test_place > candidates + 1 AS overfit",
    )


def _compute_block_totals(returns_df: DataFrame, blocks: int) -> DataFrame:
    """Aggregate each portfolio's returns into ``sums`` and ``counts`` arrays with one entry per block of dates."""
    valid_df = materialize(
        returns_df.select("portfolio_id", "trade_date", "excess_return").dropna()
    )
    dates_df = returns_df.sparkSession.range(1, numPartitions=1).select(
        distinct_dates_array(valid_df).alias("dates")
    )
    indexed_dates_df = dates_df.selectExpr(
        "size(dates) AS n", "posexplode(dates) AS (place, trade_date)"
    )
    block_returns_df = broadcast_join_by_date(
        valid_df,
        indexed_dates_df.selectExpr("trade_date", f"{blocks} * place DIV n AS block"),
    )
    agg_exprs = (
        array(
            *(expr(f"sum(IF(block = {block}, {value}, 0))") for block in range(blocks))
        ).alias(name)
        for name, value in (("sums", "excess_return"), ("counts", "1D"))
    )
    return repartition_by_keys(
        block_returns_df.groupBy("portfolio_id").agg(*agg_exprs), "portfolio_id"
    )


def _iter_train_test_means(
    batches: Iterator[pa.RecordBatch],
    split_ids: np.ndarray,
    blocks: int,
    min_returns: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ascending ids, training means and test means per chunk of portfolios; means are NaN for non-candidates."""
    is_training = (split_ids >> np.arange(blocks)[:, None] & 1).astype(float)
    masks = (is_training, 1 - is_training)
    chunk_size = _MEANS_PER_BATCH // max(len(split_ids), 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size].sort_by("portfolio_id")
            sums, counts = (
                chunk[name].flatten().to_numpy().reshape(-1, blocks)
                for name in ("sums", "counts")
            )
            sample_sizes = [counts @ mask for mask in masks]
            is_candidate = np.minimum(*sample_sizes) >= min_returns
            means = (
                sums @ mask / np.where(is_candidate, size, np.nan)
                for mask, size in zip(masks, sample_sizes)
            )
            yield chunk["portfolio_id"].to_numpy(), *means
