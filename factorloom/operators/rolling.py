"""Means and co-moments over long sliding windows.

Spark recomputes a sliding frame for every row, and running sums would lose precision after an
outlier. Instead, each window is merged from a few segments of 5, 25, 125 ... rows, each read
with a lag, so the cost per row is logarithmic in the window length.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

_RADIX = 5

# (length, offset): the segment's row count, and how many rows before the current row it ends.
WindowSegment = tuple[int, int]


def mean(column: str, length: int) -> str:
    """Return the column name for the rolling mean of ``column`` over the last ``length`` rows."""
    return column if length == 1 else f"_mean_{column}_{length}"


def scatter(column_a: str, column_b: str, length: int) -> str:
    """Return the column name for the co-moment (sum of products of deviations from the mean) over ``length`` rows."""
    return f"_scatter_{column_a}_{column_b}_{length}"


def with_rolling_moments(
    df: DataFrame, columns: Sequence[str], lengths: Iterable[int], window: str
) -> DataFrame:
    """Add the rolling ``mean`` and pairwise ``scatter`` of ``columns`` for each length, over a SQL ``window`` clause.

    A result is null unless its window is full and contains no nulls. The scatter of constant values is exactly 0.
    """
    pending = {length: _pieces(length) for length in lengths}
    segment_size = max(segments[0][0] for segments in pending.values())
    while segment_size > 1:
        pending[segment_size] = _pieces(segment_size)
        segment_size //= _RADIX
    while pending:
        ready = {
            length: pending.pop(length)
            for length in list(pending)
            if pending[length][0][0] == segment_size
        }
        df = _with_merged_moments(df, columns, ready, window)
        segment_size *= _RADIX
    return df


def _pieces(length: int) -> list[WindowSegment]:
    """Split a window into shorter segments whose lengths are powers of the radix, longest first."""
    if length < 2:
        raise ValueError(f"a window needs at least 2 rows, not {length}")
    segments, offset = [], 0
    while offset < length:
        segment_size = 1
        while segment_size * _RADIX <= min(length - offset, length - 1):
            segment_size *= _RADIX
        segments.append((segment_size, offset))
        offset += segment_size
    return segments


def _with_merged_moments(
    df: DataFrame,
    columns: Sequence[str],
    segments_by_length: dict[int, list[WindowSegment]],
    window: str,
) -> DataFrame:
    lags: dict[str, str] = {}

    def register_lag(name: str, offset: int) -> str:
        if offset == 0:
            return name
        lags[f"_{name}_back_{offset}"] = f"lag({name}, {offset}) OVER ({window})"
        return f"_{name}_back_{offset}"

    moment_exprs = []
    for length, segments in segments_by_length.items():
        # Center on the first segment's mean to keep the terms small and avoid catastrophic cancellation.
        origin = {c: mean(c, segments[0][0]) for c in columns}
        deltas = {
            c: [
                f"({register_lag(mean(c, n), offset)} - {origin[c]})"
                for n, offset in segments
            ]
            for c in columns
        }
        total = {
            c: " + ".join(
                f"{n} * {delta}" for (n, _), delta in zip(segments, deltas[c])
            )
            for c in columns
        }
        moment_exprs += [
            f"{origin[c]} + ({total[c]}) / {length} AS {mean(c, length)}"
            for c in columns
        ]
        for a, b in combinations_with_replacement(columns, 2):
            terms = [
                register_lag(scatter(a, b, n), offset)
                for n, offset in segments
                if n > 1
            ]
            terms += [
                f"{n} * {delta_a} * {delta_b}"
                for (n, _), delta_a, delta_b in zip(segments, deltas[a], deltas[b])
            ]
            moment_exprs.append(
                f"{' + '.join(terms)} - ({total[a]}) * ({total[b]}) / {length} AS {scatter(a, b, length)}"
            )
    lagged = df.selectExpr("*", *(f"{lag} AS {name}" for name, lag in lags.items()))
    return lagged.selectExpr(*df.columns, *moment_exprs)
