"""Index membership snapshots and universe filters for landed data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from factorloom.defaults import QUICK_RUN_MEMBERS
from factorloom.operators.ordering import top_n_per_group


def get_current_members(snapshots: DataFrame) -> DataFrame:
    """Return the distinct codes in each index's latest snapshot, keeping the lowest ``list_pos`` per code.

    Applying current membership to the full history introduces survivorship bias; see
    ``selection.build_point_in_time_portfolio`` for an unbiased alternative.
    """
    latest_dates = snapshots.groupBy("index_code").agg(
        expr("max(snapshot_date) AS snapshot_date")
    )
    members = snapshots.groupBy("index_code", "code", "snapshot_date").agg(
        expr("min(list_pos) AS list_pos")
    )
    return members.join(
        latest_dates, ["index_code", "snapshot_date"], "left_semi"
    ).select(*members.columns)


def with_stock_names(members: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``stock_name``, the member's first non-null name in its snapshot, if any."""
    join_keys = ["index_code", "snapshot_date", "code"]
    first_stock_name = expr(
        "min(struct(list_pos, stock_name)).stock_name AS stock_name"
    )
    return members.join(
        snapshots.filter("stock_name IS NOT NULL")
        .groupBy(*join_keys)
        .agg(first_stock_name),
        join_keys,
        "left",
    )


def limit_members(members: DataFrame, n: int = QUICK_RUN_MEMBERS) -> DataFrame:
    """Return the first ``n`` members of each index in provider order, with their rank in ``place``."""
    return top_n_per_group(members, ["index_code"], ["list_pos", "code"], n)


def restrict_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Filter rows to index members. The member list grows with the market, so Spark chooses the join strategy."""
    return df.join(members.selectExpr("code AS ts_code"), "ts_code", "left_semi")


def filter_date_range(df: DataFrame, start: date, end: date) -> DataFrame:
    """Return rows with a ``trade_date`` between ``start`` and ``end``, inclusive."""
    return df.filter(col("trade_date").between(start, end))


def find_membership_changes(snapshots: DataFrame) -> DataFrame:
    """Find the codes 'added' to or 'removed' from each index between consecutive snapshots."""
    index_window = "OVER (PARTITION BY index_code ORDER BY snapshot_date)"
    member_window = "OVER (PARTITION BY index_code, code ORDER BY snapshot_date)"
    snapshot_dates = (
        snapshots.select("index_code", "snapshot_date")
        .distinct()
        .selectExpr(
            "*",
            f"lag(snapshot_date) {index_window} AS earlier",
            f"lead(snapshot_date) {index_window} AS later",
        )
    )
    memberships = snapshots.select("index_code", "snapshot_date", "code").distinct()
    flagged = memberships.join(
        snapshot_dates, ["index_code", "snapshot_date"]
    ).selectExpr(
        "*",
        f"NOT earlier <=> lag(snapshot_date) {member_window} AS is_added",
        f"NOT later <=> lead(snapshot_date) {member_window} AS is_removed",
    )
    events_expr = """
        stack(2, is_added, snapshot_date, earlier, 'added', is_removed, later, snapshot_date, 'removed')
        AS (happened, day, previous_date, action)"""
    return (
        flagged.selectExpr("index_code", "code", events_expr)
        .filter("happened")
        .selectExpr(
            "index_code", "day AS snapshot_date", "code", "previous_date", "action"
        )
    )


def build_load_report(
    members: DataFrame, files: DataFrame, loaded_rows: DataFrame
) -> DataFrame:
    """Report the load status of each member and feed: 'loaded', 'missing', 'failed' or 'empty'.

    ``files`` has each file's ``failure`` and ``loaded_rows`` each row's ``trade_date``, by ``ts_code`` and ``feed``.
    The three inputs are unioned and aggregated once, with per-group state bounded by the number of trade dates.
    """
    group_keys = ["ts_code", "feed"]
    expected = members.selectExpr(
        "code AS ts_code",
        "explode(array('bars', 'valuation')) AS feed",
        "true AS is_due",
    )
    received = files.selectExpr(*group_keys, "failure IS NOT NULL AS has_failed")
    combined = expected.unionByName(received, True).unionByName(
        loaded_rows.select(*group_keys, "trade_date"), True
    )
    load_stats = combined.groupBy(*group_keys).agg(
        expr("any(is_due) AS is_due"),
        expr("count(has_failed) AS files"),
        expr("count_if(has_failed) AS failed_files"),
        expr("bigint(size(collect_set(trade_date))) AS loaded_rows"),
        expr("min(trade_date) AS first_date"),
        expr("max(trade_date) AS last_date"),
    )
    status_expr = """
        CASE
            WHEN loaded_rows > 0 THEN 'loaded'
            WHEN files = 0 THEN 'missing'
            WHEN failed_files = files THEN 'failed'
            ELSE 'empty'
        END AS status"""
    return load_stats.filter("is_due").selectExpr("* EXCEPT (is_due)", status_expr)
