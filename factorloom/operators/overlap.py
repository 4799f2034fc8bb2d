"""Find portfolios with similar holdings without an all-pairs comparison.

This is an exact set-similarity join using prefix filtering (Xiao, Wang, Lin and Yu, 2008). With each set
sorted by ascending stock frequency, two similar sets must share a stock in their prefixes, so widely
held stocks rarely generate candidate pairs. Portfolios with identical sets are deduplicated before
the search.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.functions.numbers import double
from factorloom.operators.ordering import with_positions
from factorloom.partitioning import (
    transform_by_group_size,
    disable_broadcast,
    salted_join,
)
from factorloom.sources.scratch import materialize

# Prevents floating-point error from pushing an integer bound above its exact value.
_EPSILON = 1e-9


def find_similar_portfolios(targets: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Return all portfolio pairs whose long holdings have a Jaccard ``overlap`` of at least ``min_overlap``."""
    if not 0 < min_overlap <= 1:
        raise ValueError(
            f"min_overlap must be above 0 and at most 1, not {min_overlap}"
        )
    holdings = materialize(
        targets.filter("weight > 0").select("portfolio_id", "ts_code").distinct()
    )
    portfolio_sets = materialize(_assign_set_ids(holdings))
    members = holdings.join(
        portfolio_sets.filter("portfolio_id = set_id"), "portfolio_id"
    ).select("set_id", "ts_code")
    frequencies = materialize(
        members.groupBy("ts_code").agg(expr("count(*) AS holders"))
    )
    ranked = materialize(
        transform_by_group_size(
            members.join(frequencies, "ts_code"), ["set_id"], _rank_by_rarity
        )
    )
    similar_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(ranked, min_overlap), ranked, min_overlap
    )
    identical_pairs = (
        portfolio_sets.filter("portfolio_id != set_id")
        .selectExpr("set_id", "set_id", "stocks", "stocks")
        .distinct()
    )
    return _expand_to_portfolio_pairs(
        similar_pairs.union(identical_pairs), portfolio_sets
    )


def _assign_set_ids(holdings: DataFrame) -> DataFrame:
    """Assign one ``set_id`` to portfolios with identical holdings, using a 128-bit fingerprint combined map-side."""
    fingerprint_columns = ["stocks", "low_bits", "high_bits"]
    fingerprints = holdings.groupBy("portfolio_id").agg(
        expr("count(*) AS stocks"),
        expr("bit_xor(xxhash64(1, ts_code)) AS low_bits"),
        expr("bit_xor(xxhash64(2, ts_code)) AS high_bits"),
    )
    set_ids = materialize(
        fingerprints.groupBy(*fingerprint_columns).agg(
            expr("min(portfolio_id) AS set_id")
        )
    )
    return fingerprints.join(set_ids, fingerprint_columns).select(
        "portfolio_id", "set_id", "stocks"
    )


def _rank_by_rarity(members: DataFrame, sliced: bool) -> DataFrame:
    return with_positions(members, ["set_id"], ["holders", "ts_code"], sliced=sliced)


def _generate_candidate_pairs(ranked: DataFrame, min_overlap: float) -> DataFrame:
    """Return the (smaller, larger) set pairs that pass the prefix and positional filters for ``min_overlap``."""
    threshold = double(min_overlap - _EPSILON)
    min_shared_ratio = double(min_overlap / (1 + min_overlap) - _EPSILON)
    entries = ranked.filter("holders > 1").selectExpr(
        "*", "group_rows - position + 1 AS remaining"
    )
    small_prefixes = entries.filter(
        f"remaining >= 2 * {min_shared_ratio} * group_rows"
    ).selectExpr(
        "ts_code",
        "set_id AS small",
        "group_rows AS small_size",
        "remaining AS small_remaining",
    )
    large_prefixes = entries.filter(
        f"remaining >= {threshold} * group_rows"
    ).selectExpr(
        "ts_code",
        "set_id AS large",
        "group_rows AS large_size",
        "remaining AS large_remaining",
    )
    return (
        salted_join(large_prefixes, small_prefixes, "ts_code", "large")
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            f"least(small_remaining, large_remaining) >= {min_shared_ratio} * (small_size + large_size)"
        )
        .selectExpr("small", "large", "small_size + large_size AS sizes")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, ranked: DataFrame, min_overlap: float
) -> DataFrame:
    """Keep candidates that meet ``min_overlap``, looking up each stock of the smaller set in the larger one."""
    intersections = (
        disable_broadcast(candidates)
        .join(ranked.selectExpr("set_id AS small", "ts_code"), "small")
        .join(ranked.selectExpr("set_id AS large", "ts_code"), ["large", "ts_code"])
        .groupBy("small", "large", "sizes")
        .agg(expr("count(*) AS shared_stocks"))
        .selectExpr(
            "small", "large", "shared_stocks", "sizes - shared_stocks AS all_stocks"
        )
    )
    return intersections.filter(f"shared_stocks / all_stocks >= {double(min_overlap)}")


def _expand_to_portfolio_pairs(
    set_pairs: DataFrame, portfolio_sets: DataFrame
) -> DataFrame:
    """Expand set pairs into the corresponding portfolio pairs."""
    small_expanded = set_pairs.join(
        portfolio_sets.selectExpr("set_id AS small", "portfolio_id AS one"), "small"
    )
    pairs = salted_join(
        small_expanded,
        portfolio_sets.selectExpr("set_id AS large", "portfolio_id AS other"),
        "large",
        "one",
    )
    return pairs.filter("small != large OR one < other").selectExpr(
        "least(one, other) AS portfolio_a",
        "greatest(one, other) AS portfolio_b",
        "shared_stocks",
        "all_stocks",
        "shared_stocks / all_stocks AS overlap",
    )
