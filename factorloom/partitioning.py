"""Utilities for partition sizing, join hints and data skew."""

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from factorloom.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.factorloom.maxGroupRows"

_DEFAULT_GROUP_LIMIT = 250_000
_BROADCAST_LIMIT_BYTES = 64 * 2**20
_NUM_SALTS = 16
_TASK_ROWS = 500_000
# The second setting only applies when AQE partition coalescing is enabled.
_TASK_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
# One eighth of Spark's defaults, because rows take about ten times their on-disk size during a sort.
_TASK_INPUT_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
}

_sizing = Lock()


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(_DEFAULT_GROUP_LIMIT)))


def transform_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    limit: int | None = None,
) -> DataFrame:
    """Apply ``transform(rows, is_large)`` separately to groups within and above ``limit`` (default: ``get_group_limit``).

    Triggers a count job over the key columns, which must not contain nulls.
    """
    large_keys = (
        rows.groupBy(*keys)
        .count()
        .filter(f"count > {limit or get_group_limit(rows.sparkSession)}")
        .select(*keys)
    )
    if large_keys.isEmpty():
        return transform(rows, False)
    large_keys = materialize(large_keys)
    small_groups, large_groups = (
        rows.join(large_keys, list(keys), how).select(rows.columns)
        for how in ("left_anti", "left_semi")
    )
    return transform(small_groups, False).unionByName(transform(large_groups, True))


def get_task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    counts = (int(spark.conf.get(name, None) or 0) for name in _TASK_COUNT_SETTINGS)
    return max(spark.sparkContext.defaultParallelism, *counts)


def get_task_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return ``get_task_count``, increased as needed to bound the number of rows per task."""
    return max(get_task_count(spark), math.ceil(rows / _TASK_ROWS))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``get_task_count`` partitions.

    AQE coalesces partitions by byte size, which leaves cores idle when the next step fans out rows
    or is CPU-intensive. This explicit repartition replaces that step's own shuffle.
    """
    return rows.repartition(get_task_count(rows.sparkSession), *keys)


@contextmanager
def shuffles_sized_for(
    spark: SparkSession, rows: int, task_bytes: int | None = None
) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to ``get_task_count_for_rows`` if it exceeds ``get_task_count``.

    Unlike a repartition, this still allows map-side aggregation, skew join splitting and coalescing of
    small partitions, up to ``task_bytes`` if provided.
    """
    num_tasks = get_task_count_for_rows(spark, rows)
    settings = {}
    if num_tasks > get_task_count(spark):
        settings = dict.fromkeys(_TASK_COUNT_SETTINGS, num_tasks)
        if task_bytes:
            settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = task_bytes
    with _override_conf(spark, settings):
        yield


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily limit task input sizes so that each task can sort its partition in memory.

    Shuffles are sized for the given row count, and file splits and coalesced partitions are capped at a few megabytes.
    Existing settings that are stricter are left unchanged.
    """
    with ExitStack() as stack:
        with _sizing:
            caps = {
                name: cap
                for name, cap in _TASK_INPUT_SIZE_SETTINGS.items()
                if cap < _parse_bytes(spark.conf.get(name))
            }
            stack.enter_context(_override_conf(spark, caps))
            stack.enter_context(shuffles_sized_for(spark, rows))
        yield


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join. Use when neither side has a known size bound.

    Spark estimates an exploded table from its pre-explode size and could otherwise broadcast gigabytes.
    """
    return rows.hint("merge")


def lookup_table(rows: DataFrame, row_bytes: str) -> DataFrame:
    """Materialize a lookup table, broadcasting it only if the sum of the SQL expression ``row_bytes`` is small.

    Spark relies on the on-disk size, which underestimates the in-memory size of highly compressible arrays.
    """
    observation = Observation()
    table = materialize(
        rows.observe(observation, expr(f"coalesce(sum({row_bytes}), 0) AS bytes"))
    )
    return (
        broadcast(table)
        if observation.get["bytes"] <= _BROADCAST_LIMIT_BYTES
        else disable_broadcast(table)
    )


def salted_join(
    left: DataFrame, right: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Perform a salted many-to-many inner join. Spark handles skew in join input, but not in join output."""
    salted = left.selectExpr("*", f"pmod(hash({salt_by}), {_NUM_SALTS}) AS _salt")
    replicated = right.selectExpr(
        "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS _salt"
    )
    return (
        repartition_by_keys(salted, join_key, "_salt")
        .join(disable_broadcast(replicated), [join_key, "_salt"])
        .drop("_salt")
    )
