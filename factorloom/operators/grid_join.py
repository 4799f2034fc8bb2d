"""Skew-resistant many-to-many joins.

A key with m left rows and n right rows produces m * n pairs in a single task. Adaptive query execution does not split
such a key, since it only sees the small input size. This module counts rows per key first, and gives each hot key (one
with more pairs than ``get_group_limit``) a grid sized to fit (Okcan and Riedewald, 2011). Each left row is replicated
across one grid row and each right row across one grid column, so every pair is joined in exactly one cell. Cells are
as square as possible to minimize replication. All other keys use a regular join and are not replicated.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, monotonically_increasing_id

from factorloom.concurrency import run_concurrently
from factorloom.partitioning import (
    get_group_limit,
    lookup_table,
    disable_broadcast,
    get_task_count,
)
from factorloom.sources.scratch import materialize

_CELL_KEY = ["_grid_row", "_grid_column"]
_CELLS_PER_TASK = 64
_MAX_TASKS = 200_000


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for every join key on either side. Only counts are shuffled."""
    tagged = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    counts = expr("count_if(_is_left) AS left_rows"), expr(
        "count_if(NOT _is_left) AS right_rows"
    )
    return tagged.groupBy(*keys).agg(*counts)


def plan_grids(key_counts: DataFrame, max_pairs: int) -> DataFrame:
    """Filter ``count_rows_per_key`` output to keys exceeding ``max_pairs``, adding ``grid_rows`` and ``grid_columns``.

    A side with fewer rows than a square cell's edge is not split, and cells take more rows from the other side.
    """

    def bucket_count_sql(side: str, other_side: str) -> str:
        return f"ceil({side} / greatest({math.isqrt(max_pairs)}, {max_pairs} DIV {other_side}))"

    hot_keys = key_counts.filter(f"double(left_rows) * right_rows > {max_pairs}")
    return hot_keys.selectExpr(
        "*",
        f"{bucket_count_sql('left_rows', 'right_rows')} AS grid_rows",
        f"{bucket_count_sql('right_rows', 'left_rows')} AS grid_columns",
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Run an 'inner' or 'left' equi-join on ``keys`` with an extra SQL ``condition``, spreading hot keys across tasks.

    The result matches a regular join: exact duplicates fan out, and null keys never match. The output has the columns
    of ``left``, then the non-key columns of ``right``, whose names must not clash. Both sides are read more than once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    spark, keys, observation = left.sparkSession, list(keys), Observation()
    grids = plan_grids(
        count_rows_per_key(left, right, keys).dropna(), get_group_limit(spark)
    )
    grids = grids.observe(
        observation, expr("coalesce(sum(grid_rows * grid_columns), 0) AS cells")
    )
    grids = grids.selectExpr(
        *keys, "grid_rows AS _grid_rows", "grid_columns AS _grid_columns"
    )
    grids = lookup_table(
        grids, " + ".join(["64", *(f"octet_length(string({key}))" for key in keys)])
    )
    if not (num_cells := observation.get["cells"]):
        return _join(left, right, keys, how, condition)

    def materialize_hot_rows(df: DataFrame) -> DataFrame:
        # Row IDs, unlike content hashes, separate exact duplicates. Materialize them so they are stable across retries.
        return materialize(
            df.join(grids, keys).withColumn("_number", monotonically_increasing_id())
        )

    def replicate_to_cells(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        cell_exprs = (
            f"pmod(xxhash64(_number), {salt_axis}s) AS {salt_axis}",
            f"explode(sequence(0, {replica_axis}s - 1)) AS {replica_axis}",
        )
        num_tasks = max(
            get_task_count(spark), min(num_cells // _CELLS_PER_TASK, _MAX_TASKS)
        )
        return df.selectExpr(
            "* EXCEPT (_grid_rows, _grid_columns)", *cell_exprs
        ).repartition(num_tasks, *keys, *_CELL_KEY)

    hot_left, hot_right = run_concurrently(
        spark, lambda: materialize_hot_rows(left), lambda: materialize_hot_rows(right)
    )
    replicated = replicate_to_cells(hot_left, *_CELL_KEY), disable_broadcast(
        replicate_to_cells(hot_right, *_CELL_KEY[::-1]).drop("_number")
    )
    non_skewed = (
        df.join(grids, keys, "left_anti").select(df.columns) for df in (left, right)
    )
    parts = [
        _join(*non_skewed, keys, how, condition),
        _join(*replicated, keys + _CELL_KEY, "inner", condition),
    ]
    if how == "left":
        matched_ids = _join(
            *replicated, keys + _CELL_KEY, "left_semi", condition
        ).select("_number")
        parts.append(
            hot_left.join(disable_broadcast(matched_ids), "_number", "left_anti")
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    ).select(parts[0].columns)


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, condition: str
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(
            [
                *(f"{key} = {alias}" for key, alias in key_aliases.items()),
                f"({condition})",
            ]
        )
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
