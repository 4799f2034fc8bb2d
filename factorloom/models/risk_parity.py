"""Risk parity weights, which give every stock in a basket an equal risk contribution.

The risk matrix C holds the summed cross products of recent returns, with shrinkage applied to its off-diagonal
entries. Up to scale, the risk parity weights minimize the convex function w'Cw / 2 - sum(log w) (Spinu, 2013).

Baskets that fit in one task are solved in batches of thousands with Newton's method. Larger baskets are
sharded across tasks: given the basket's own daily returns, each stock's weight follows from a quadratic
equation, so Newton's method runs on that short return vector instead, using partial sums from the shards.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.functions.numbers import elementwise_sum
from factorloom.models.scenarios import MIN_RETURNS, WINDOW_DAYS, with_return_history
from factorloom.partitioning import get_group_limit, repartition_by_keys
from factorloom.sources.scratch import materialize

OFF_DIAGONAL_SHARE = 0.9

_BASKET_KEY = ["portfolio_id", "trade_date"]
_MAX_MATRIX_STOCKS = 1000
_POSITIONS_PER_BATCH = 5000
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 200


def compute_parity_weights(targets_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Compute the ``parity_weight`` of every long target with enough recent returns; weights sum to 1 per basket.

    ``targets_df`` is read several times. ``series_df`` is the output of ``factors.collect_return_series``.
    """
    positions_df = targets_df.where("weight > 0").select(*_BASKET_KEY, "ts_code")
    size_limit = min(_MAX_MATRIX_STOCKS, get_group_limit(positions_df.sparkSession))
    sizes_df = positions_df.groupBy(*_BASKET_KEY).count()
    num_positions, max_basket_size = sizes_df.selectExpr(
        "coalesce(sum(count), 1)", "coalesce(max(count), 0)"
    ).first()
    batches = math.ceil(num_positions / _POSITIONS_PER_BATCH)
    histories_df = with_return_history(positions_df, series_df)
    if max_basket_size <= size_limit:
        return _solve_in_batches(histories_df, batches)
    large_baskets_df = materialize(
        sizes_df.where(f"count > {size_limit}").selectExpr(
            *_BASKET_KEY, f"ceil(count / {size_limit}) AS shards"
        )
    )
    batched_weights_df = _solve_in_batches(
        histories_df.join(large_baskets_df, _BASKET_KEY, "left_anti"), batches
    )
    return batched_weights_df.unionByName(
        _solve_in_shards(histories_df.join(large_baskets_df, _BASKET_KEY))
    )


def _filter_and_normalize_histories(
    positions: pd.DataFrame,
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return the positions with enough returns (not all zero), their unit-norm histories and the original norms."""
    histories = np.stack(positions["history"].to_numpy()).astype(float)
    counts = (~np.isnan(histories)).sum(axis=1)
    histories = np.nan_to_num(histories)
    norms = np.linalg.norm(histories, axis=1)
    is_valid = (counts >= MIN_RETURNS) & (norms > 0)
    return (
        positions.loc[is_valid, [*_BASKET_KEY, "ts_code"]],
        histories[is_valid] / norms[is_valid, None],
        norms[is_valid],
    )


def _solve_in_batches(histories_df: DataFrame, batches: int) -> DataFrame:
    schema = histories_df.selectExpr(
        *_BASKET_KEY, "ts_code", "double(NULL) AS parity_weight"
    ).schema
    batched_df = histories_df.selectExpr(
        "*", f"pmod(xxhash64({', '.join(_BASKET_KEY)}), {batches}) AS batch"
    )
    return (
        repartition_by_keys(batched_df, "batch")
        .groupBy("batch")
        .applyInPandas(_solve_batch, schema)
    )


def _solve_batch(batch: pd.DataFrame) -> pd.DataFrame:
    positions, unit_histories, norms = _filter_and_normalize_histories(
        batch.sort_values([*_BASKET_KEY, "ts_code"])
    )
    sizes = (
        positions.groupby(_BASKET_KEY, sort=False)["ts_code"]
        .transform("size")
        .to_numpy()
    )
    weights = np.empty(len(positions))
    for size in np.unique(sizes):
        position_idx = np.flatnonzero(sizes == size).reshape(-1, size)
        raw_weights = (
            _solve_equal_risk(unit_histories[position_idx]) / norms[position_idx]
        )
        weights[position_idx] = raw_weights / raw_weights.sum(axis=1, keepdims=True)
    return positions.assign(parity_weight=weights)


def _solve_equal_risk(unit_histories: np.ndarray) -> np.ndarray:
    """Solve equally sized baskets with damped Newton steps. The input shape is (baskets, stocks, days)."""
    identity = np.eye(unit_histories.shape[1])
    risk = (
        OFF_DIAGONAL_SHARE * unit_histories @ unit_histories.transpose(0, 2, 1)
        + (1 - OFF_DIAGONAL_SHARE) * identity
    )
    weights = np.ones((len(identity), 1)) * np.sqrt(
        len(identity) / risk.sum(axis=(1, 2), keepdims=True)
    )
    for _ in range(_MAX_ITERATIONS):
        step = np.linalg.solve(
            risk + identity / weights**2, risk @ weights - 1 / weights
        )
        relative_step = np.abs(step / weights).max(axis=1, keepdims=True)
        weights -= step / (1 + relative_step)
        if relative_step.max() < _TOLERANCE:
            return weights[:, :, 0]
    raise ArithmeticError("risk parity weights did not converge")


def _solve_in_shards(histories_df: DataFrame) -> DataFrame:
    sharded_df = histories_df.repartition(
        *_BASKET_KEY, expr("pmod(xxhash64(ts_code), shards)")
    )
    positions_df = materialize(sharded_df.sortWithinPartitions(_BASKET_KEY))
    schema = positions_df.selectExpr(
        *_BASKET_KEY, "ts_code", "double(NULL) AS raw"
    ).schema
    raw_weights_df = materialize(
        positions_df.join(_solve_basket_returns(positions_df), _BASKET_KEY).mapInPandas(
            _compute_raw_weights, schema
        )
    )
    totals_df = materialize(
        raw_weights_df.groupBy(*_BASKET_KEY).agg(expr("sum(raw) AS total"))
    )
    return raw_weights_df.join(totals_df, _BASKET_KEY).selectExpr(
        *_BASKET_KEY, "ts_code", "raw / total AS parity_weight"
    )


def _solve_basket_returns(positions_df: DataFrame) -> DataFrame:
    """Solve for each basket's daily returns under parity weights, as ``guess``. Each iteration scans the input once."""
    zeros = f"array_repeat(0D, {WINDOW_DAYS})"
    state_df = materialize(
        positions_df.select(*_BASKET_KEY)
        .distinct()
        .selectExpr(
            "*",
            f"{zeros} AS guess",
            f"{zeros} AS best",
            "double('Infinity') AS best_cost",
            "false AS done",
        )
    )
    sums_schema = positions_df.selectExpr(
        *_BASKET_KEY, "array(double(NULL)) AS sums"
    ).schema
    converged_dfs = []
    for _ in range(_MAX_ITERATIONS):
        partial_sums_df = positions_df.join(
            state_df.select(*_BASKET_KEY, "guess"), _BASKET_KEY
        ).mapInPandas(_compute_partial_sums, sums_schema)
        sums_df = partial_sums_df.groupBy(*_BASKET_KEY).agg(
            elementwise_sum("sums").alias("sums")
        )
        state_df = materialize(
            state_df.join(sums_df, _BASKET_KEY).mapInPandas(
                _update_estimates, state_df.schema
            )
        )
        converged_dfs.append(state_df.where("done").select(*_BASKET_KEY, "guess"))
        state_df = state_df.where("NOT done")
        if state_df.isEmpty():
            return reduce(DataFrame.union, converged_dfs)
    raise ArithmeticError("risk parity weights did not converge")


def _compute_implied_weights(
    unit_histories: np.ndarray, guess: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights with unit risk contribution, given basket returns ``guess``, and their sensitivities."""
    shrinkage = 1 - OFF_DIAGONAL_SHARE
    basket_covariance = OFF_DIAGONAL_SHARE * unit_histories @ guess
    root = np.sqrt(basket_covariance**2 + 4 * shrinkage)
    weights = np.where(
        basket_covariance > 0,
        2 / (root + np.abs(basket_covariance)),
        (root - basket_covariance) / (2 * shrinkage),
    )
    return weights, weights / root


def _compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's contribution to a basket's cost, implied returns and Hessian, packed into one flat array."""
    for batch in batches:
        rows = []
        for basket_key, positions in batch.groupby(_BASKET_KEY):
            _, unit_histories, _ = _filter_and_normalize_histories(positions)
            weights, sensitivities = _compute_implied_weights(
                unit_histories, positions["guess"].iloc[0]
            )
            cost = np.sum(np.log(weights) + (1 - OFF_DIAGONAL_SHARE) * weights**2 / 2)
            rows.append(
                (
                    *basket_key,
                    np.concatenate(
                        [
                            [cost],
                            weights @ unit_histories,
                            (
                                (unit_histories.T * sensitivities) @ unit_histories
                            ).ravel(),
                        ]
                    ),
                )
            )
        yield pd.DataFrame(rows, columns=[*_BASKET_KEY, "sums"])


def _update_estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        updates = map(
            _damped_newton_step,
            batch["guess"],
            batch["best"],
            batch["best_cost"],
            batch["sums"],
        )
        yield batch[_BASKET_KEY].join(
            pd.DataFrame(updates, batch.index, ["guess", "best", "best_cost", "done"])
        )


def _damped_newton_step(
    guess: np.ndarray, best: np.ndarray, best_cost: float, sums: np.ndarray
) -> tuple:
    """Take a Newton step from ``guess``, or backtrack halfway to ``best`` if the cost increased."""
    cost = sums[0] + OFF_DIAGONAL_SHARE * guess @ guess / 2
    if cost > best_cost + _TOLERANCE * (abs(sums[0]) + guess @ guess):
        return (guess + best) / 2, best, best_cost, False
    implied_returns = sums[1 : WINDOW_DAYS + 1]
    curvature = sums[WINDOW_DAYS + 1 :].reshape(WINDOW_DAYS, WINDOW_DAYS)
    step = np.linalg.solve(
        np.eye(WINDOW_DAYS) + OFF_DIAGONAL_SHARE * curvature, implied_returns - guess
    )
    # Convergence is quadratic, so the error after a step is about the square of its relative size.
    return guess + step, guess, cost, step @ step <= 1e-3 * _TOLERANCE * (guess @ guess)


def _compute_raw_weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, positions in batch.groupby(_BASKET_KEY):
            valid_positions, unit_histories, norms = _filter_and_normalize_histories(
                positions
            )
            yield valid_positions.assign(
                raw=_compute_implied_weights(
                    unit_histories, positions["guess"].iloc[0]
                )[0]
                / norms
            )
