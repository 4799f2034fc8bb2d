"""Test similarity searches and clustering against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from factorloom.operators import components, correlation, overlap
from factorloom.plans.analytics import jobs
from tests.comparison import get_expected_rows
from tests.frames import make_return_series, collect_sorted_tuples
from tests.shuffles import count_shuffled_rows


def make_return_table(stocks, themes, seed):
    """Generate 200 days of returns with about 10% missing. Stocks sharing a theme correlate at about 0.7 to 0.9."""
    rng = np.random.default_rng(seed)
    theme_returns = rng.normal(size=(200, themes))[:, np.arange(stocks) % themes]
    returns = 0.02 * (
        theme_returns + rng.normal(size=(200, stocks)) * rng.uniform(0.3, 0.7, stocks)
    )
    returns[rng.random(returns.shape) < 0.1] = np.nan
    return pd.DataFrame(returns, columns=[f"S{i:04d}" for i in range(stocks)])


def reference_correlated_pairs(table, threshold):
    correlations = table.corr(min_periods=120).stack()
    return {
        pair: corr
        for pair, corr in correlations[correlations >= threshold].items()
        if pair[0] < pair[1]
    }


def collect_pairs(df):
    rows = collect_sorted_tuples(df, "code_a", "code_b", "correlation")
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2] for row in rows}


def test_finds_all_pairs_within_an_industry(either_spark):
    table = make_return_table(stocks=16, themes=3, seed=0)
    table["copy"] = table["S0000"]
    table["flat"] = 0.0
    table["short"] = table["S0001"].where(table.index < 100)
    for name, nonzero_day in (("flat where shared 1", 0), ("flat where shared 2", 1)):
        table[name] = pd.Series({nonzero_day: 0.2} | dict.fromkeys(range(2, 200), 0.0))
    profiles = either_spark.createDataFrame(
        [(code, "steel") for code in table], "ts_code string, industry string"
    )
    actual = collect_pairs(
        correlation.find_pairs_within_industries(
            make_return_series(either_spark, table), profiles
        )
    )
    assert len(actual) > 20
    assert actual == pytest.approx(reference_correlated_pairs(table, 0.7), rel=1e-12)


def test_bundles_are_exchanged_through_a_non_local_filesystem(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(correlation, "_BUNDLE_BLOCKS", 2)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.bundles.link./shared", tmp_path.as_uri()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", "viewfs://bundles/shared")
    session.conf.set("spark.factorloom.maxGroupRows", "4")
    table = make_return_table(stocks=30, themes=3, seed=2)
    profiles = session.createDataFrame(
        [(code, "steel") for code in table], "ts_code string, industry string"
    )
    actual = collect_pairs(
        correlation.find_pairs_within_industries(
            make_return_series(session, table), profiles
        )
    )
    assert actual == pytest.approx(
        reference_correlated_pairs(table, 0.7), rel=1e-12
    ) and any(tmp_path.iterdir())


def test_hashing_finds_nearly_all_pairs_and_only_true_ones(spark):
    table = make_return_table(stocks=600, themes=150, seed=1)
    expected = reference_correlated_pairs(table, 0.8)
    actual = collect_pairs(
        correlation.find_pairs_across_market(
            make_return_series(spark, table), bucket_stocks=40
        )
    )
    assert len(actual) >= 0.95 * len(expected) > 300
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, rel=1e-12)


def test_hashing_keeps_its_recall_for_stocks_that_list_late_or_delist(spark):
    rng = np.random.default_rng(4)
    returns = rng.normal(size=(240, 2000))
    returns[:, :200] = (
        0.83 * returns[:, 200:400] + np.sqrt(1 - 0.83**2) * returns[:, :200]
    )
    returns[:115, :100] = returns[125:, 100:200] = np.nan
    table = pd.DataFrame(returns / 50, columns=[f"S{i:04d}" for i in range(2000)])
    expected = reference_correlated_pairs(table.iloc[:, :400], 0.8)
    actual = collect_pairs(
        correlation.find_pairs_across_market(
            make_return_series(spark, table), bucket_stocks=32
        )
    )
    assert len(actual.keys() & expected.keys()) >= 0.93 * len(expected) > 130


def test_hashing_keeps_its_recall_when_sections_would_replicate_more_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(correlation, "_SECTION_STOCKS", 1)
    test_hashing_finds_nearly_all_pairs_and_only_true_ones(spark)
    test_hashing_keeps_its_recall_for_stocks_that_list_late_or_delist(spark)


def test_market_wide_search_replicates_each_stock_once_per_section_and_finds_all_pairs(
    spark,
):
    table = make_return_table(stocks=1100, themes=275, seed=5)
    pairs = correlation.find_pairs_across_market(make_return_series(spark, table))
    assert count_shuffled_rows(pairs) == 2 * 1100
    assert collect_pairs(pairs) == pytest.approx(
        reference_correlated_pairs(table, 0.8), rel=1e-12
    )


def test_market_wide_search_handles_edge_case_rows(spark, awkward_market):
    returns = get_expected_rows(awkward_market, "simple_returns").query(
        "-0.25 <= simple_return <= 0.25"
    )
    table = returns.pivot(
        index="trade_date", columns="ts_code", values="simple_return"
    ).rename_axis(columns=None)
    actual = collect_pairs(
        jobs.approx_correlated_pairs(spark, awkward_market, min_correlation=0.5)
    )
    assert len(actual) > 5
    assert actual == pytest.approx(reference_correlated_pairs(table, 0.5))


def test_connected_components_handle_long_chains_and_large_hubs(spark):
    codes = random.Random(2).sample([f"S{i:03d}" for i in range(300)], 300)
    chain = codes[:180]
    hub = codes[180:280]
    ring = codes[280:298]
    isolated = codes[298:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(hub), code) for code in hub if code != max(hub)),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    pairs = pd.DataFrame(edges, columns=["code_a", "code_b"])
    partials = pd.concat(
        [
            components.collapse(batch)
            for batch in (pairs[:50], pairs[50::2], pairs[51::2], pairs[:0])
        ]
    )
    clusters = components.find_connected_components(
        spark.createDataFrame([(code,) for code in codes], "ts_code string"),
        spark.createDataFrame(partials, components.PARTIAL_COMPONENT_SCHEMA),
    )
    expected = [
        (code, min(group), len(group), sum(code in edge for edge in edges))
        for group in (chain, hub, ring, isolated[:1], isolated[1:])
        for code in group
    ]
    assert collect_sorted_tuples(
        clusters, "ts_code", "cluster_code", "cluster_size", "links"
    ) == sorted(expected)


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.7, 1.0])
def test_finds_all_portfolio_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(3)
    sets = [
        {
            *rng.sample("ABCDEFGHIJKLMN", rng.randint(0, 11)),
            rng.choice(["hot", "hot", "A"]),
        }
        for _ in range(120)
    ]
    rows = [
        (portfolio, code, 0.1) for portfolio, codes in enumerate(sets) for code in codes
    ] + [(999, "hot", -0.1)]
    targets = spark.createDataFrame(
        rows, "portfolio_id long, ts_code string, weight double"
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    actual = overlap.find_similar_portfolios(targets, threshold)
    assert collect_sorted_tuples(actual, *actual.columns[:4]) == [
        pair for pair in pairs if pair[2] / pair[3] >= threshold
    ]
