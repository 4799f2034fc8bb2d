"""Row numbering, ranking and window functions for groups of any size.

A window processes a whole group in one task. That is fine for groups whose size has been checked (see
``partitioning.transform_by_group_size``). Other groups use ``sliced`` mode: range partitioning splits them into
ordered slices, and a row's position is its row number within its slice plus the row counts of the preceding slices.
Both modes produce the same result.

Throughout this module, ``keys`` must be non-null and ``order`` must uniquely order the rows of each group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    sort_array,
    struct,
)

from factorloom.partitioning import (
    transform_by_group_size,
    get_group_limit,
    repartition_by_keys,
)
from factorloom.sources.scratch import materialize

SortOrder = Sequence[str | Column]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Up to a configured threshold, Spark applies the limit in each map task before the shuffle. A larger
    ``n`` falls back to numbering all rows in sliced mode.
    """
    if n < 1:
        raise ValueError(f"the number of rows to keep must be positive, not {n}")
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("place", row_number).filter(f"place <= {n}")
    top_rows = with_positions(df, keys, order, sliced=True).filter(f"position <= {n}")
    return top_rows.select(*df.columns, expr("int(position) AS place"))


def with_positions(
    df: DataFrame, keys: Sequence[str], order: SortOrder, *, sliced: bool
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the group's row count as ``group_rows``."""
    if not sliced:
        window = Window.partitionBy(*keys).orderBy(*order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "position": F.row_number().over(window).cast("long"),
                "group_rows": count("*").over(full_window),
            }
        )
    # Range boundaries come from sampling, so materialize the IDs to keep them stable for downstream steps.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _id",
        )
    )
    slice_stats = partitioned.groupBy(*keys, "_slice").agg(
        expr("max(_id) AS _last_id"), expr("count(*) AS _rows")
    )
    group_window = Window.partitionBy(*keys)
    offsets = slice_stats.select(
        *keys,
        "_slice",
        (F.sum("_rows").over(group_window.orderBy("_slice")) - col("_last_id")).alias(
            "_offset"
        ),
        F.sum("_rows").over(group_window).alias("group_rows"),
    )
    numbered = partitioned.join(materialize(offsets), [*keys, "_slice"])
    return numbered.select(*df.columns, expr("_id + _offset AS position"), "group_rows")


def with_ranks(
    df: DataFrame, keys: Sequence[str], column: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``rank_from`` and ``rank_to``: the first and last position of the row's value within its group.

    Values are sorted in ascending order and must be non-null. Groups are always sliced; ``tiebreakers`` uniquely
    orders rows with equal values, which lets a very frequent value span several slices.
    """
    numbered = with_positions(df, keys, [column, *tiebreakers], sliced=True)
    bounds = numbered.groupBy(*keys, column).agg(
        expr("min(position) AS _from"), expr("max(position) AS _to")
    )
    ties = materialize(bounds.filter("_from < _to"))
    return numbered.join(ties, [*keys, column], "left").select(
        *df.columns,
        expr("coalesce(_from, position) AS rank_from"),
        expr("coalesce(_to, position) AS rank_to"),
    )


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    reach: int,
    sliced: bool,
) -> DataFrame:
    """Add window ``columns`` spanning at most ``reach`` rows in each direction, plus the ``with_positions`` columns.

    Sliced groups are split into blocks, each padded with overlapping rows from the adjacent blocks.
    """
    numbered = with_positions(df, keys, order, sliced=sliced)
    if not sliced:
        return numbered.withColumns(columns(Window.partitionBy(*keys).orderBy(*order)))
    block_size = max(2 * reach, min(get_group_limit(df.sparkSession), 1000 * reach))
    blocks = f"explode(sequence((position - {reach}) DIV {block_size}, (position + {reach}) DIV {block_size})) AS _block"
    return (
        repartition_by_keys(numbered.selectExpr("*", blocks), *keys, "_block")
        .withColumns(columns(Window.partitionBy(*keys, "_block").orderBy("position")))
        .filter(f"_block = position DIV {block_size}")
        .drop("_block")
    )


def with_global_lookback(
    df: DataFrame,
    major: str,
    minor: str,
    columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    inputs: Sequence[str],
    reach: int,
) -> DataFrame:
    """Add window ``columns`` that read ``inputs`` from at most ``reach`` preceding rows across the whole table.

    The table is ordered by ``major`` and then ``minor``. Each value of ``major`` forms a slice, or is split into bands
    of ``minor`` if it has too many rows. Each slice is padded with only the rows immediately preceding it, so global
    row numbers are not needed.
    """

    def assign_bands(groups: DataFrame, are_large: bool) -> DataFrame:
        if not are_large:
            return groups.selectExpr("*", "0L AS _band")
        numbered = with_positions(
            groups.select(minor).distinct(), [], [minor], sliced=True
        )
        bands = numbered.selectExpr(
            minor, f"position DIV {get_group_limit(df.sparkSession)} AS _band"
        )
        return materialize(groups.join(materialize(bands), minor))

    sliced_df = transform_by_group_size(
        materialize(df), [major], assign_bands
    ).selectExpr("*", f"struct({major}, _band) AS _slice")
    lookback_cols = [major, minor, *inputs]
    last_rows = top_n_per_group(
        sliced_df.select("_slice", *lookback_cols), ["_slice"], [desc(minor)], reach
    )
    tails = last_rows.groupBy("_slice").agg(
        collect_list(struct(*lookback_cols)).alias("tail")
    )
    # This window has one row per slice. Slices are never empty, so looking back `reach` slices is always enough.
    preceding = flatten(
        collect_list("tail").over(Window.orderBy("_slice").rowsBetween(-reach, -1))
    )
    lookback = tails.select(
        "_slice", F.slice(sort_array(preceding, asc=False), 1, reach).alias("lent")
    )
    overlap_rows = lookback.selectExpr("_slice", "inline(lent)", "true AS _borrowed")
    return (
        repartition_by_keys(
            sliced_df.unionByName(overlap_rows, allowMissingColumns=True), "_slice"
        )
        .withColumns(columns(Window.partitionBy("_slice").orderBy(major, minor)))
        .filter("_borrowed IS NULL")
        .drop("_slice", "_band", "_borrowed")
    )
