"""Test row numbers, ranks, windows and percentiles against pandas and NumPy, with and without group slicing."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from factorloom.operators import ordering, rolling
from factorloom.operators.percentiles import compute_percentiles_by_date
from factorloom.partitioning import GROUP_LIMIT_SETTING, transform_by_group_size
from tests.frames import day, collect_sorted_tuples, values


@pytest.fixture(scope="module")
def sliced_spark(spark):
    """Return a session configured to split even small tables into many slices."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    session.conf.set(GROUP_LIMIT_SETTING, "7")
    return session


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data where most rows share one key and about a third share one value."""
    rng = np.random.default_rng(0)
    keys = ["lone", *rng.choice(["hot", "warm"], 299, p=[0.85, 0.15]).tolist()]
    x_values = np.where(rng.random(300) < 1 / 3, 0.5, rng.normal(size=300).round(1))
    return pd.DataFrame({"id": range(300), "key": keys, "x": x_values})


@pytest.mark.parametrize("sliced", [False, True])
def test_row_numbers_and_group_sizes_match_pandas(sliced_spark, skewed, sliced):
    df = sliced_spark.createDataFrame(skewed)
    by_key = skewed.groupby("key")["x"]
    numbered_df = ordering.with_positions(df, ["key"], ["x", "id"], sliced=sliced)
    assert values(numbered_df, "position", "id") == by_key.rank(method="first").tolist()
    assert values(numbered_df, "group_rows", "id") == by_key.transform("size").tolist()


def test_ties_share_rank_across_slices(sliced_spark, skewed):
    ranked_df = ordering.with_ranks(
        sliced_spark.createDataFrame(skewed), ["key"], "x", ["id"]
    )
    by_key = skewed.groupby("key")["x"]
    assert values(ranked_df, "rank_from", "id") == by_key.rank(method="min").tolist()
    assert values(ranked_df, "rank_to", "id") == by_key.rank(method="max").tolist()


@pytest.mark.parametrize("sliced", [False, True])
def test_bounded_window_spans_block_boundaries(sliced_spark, skewed, sliced):
    def build_columns(window):
        return {"near": F.sum("id").over(window.rowsBetween(-3, 3))}

    actual_df = ordering.with_bounded_window(
        sliced_spark.createDataFrame(skewed),
        ["key"],
        ["id"],
        build_columns,
        reach=3,
        sliced=sliced,
    )
    expected = skewed.groupby("key")["id"].transform(
        lambda ids: ids.rolling(7, min_periods=1, center=True).sum()
    )
    assert values(actual_df, "near", "id") == expected.tolist()


def test_global_lookback_spans_small_groups_and_splits_of_large_groups(either_spark):
    def build_columns(window):
        return {"recent": F.sum("x").over(window.rowsBetween(-4, 0))}

    group_sizes = [1, 1, 30, 2, 1, 1, 1, 1, 12]
    pdf = pd.DataFrame(
        [
            (key, n * (key + 1))
            for key, size in enumerate(group_sizes)
            for n in range(size)
        ]
    )
    pdf = pdf.set_axis(["key", "code"], axis=1).assign(
        x=np.arange(sum(group_sizes)) ** 2
    )
    df = either_spark.createDataFrame(pdf.sample(frac=1, random_state=0))
    actual_df = ordering.with_global_lookback(
        df, "key", "code", build_columns, inputs=["x"], reach=4
    )
    assert actual_df.columns == [*df.columns, "recent"]
    assert (
        values(actual_df, "recent", "x")
        == pdf["x"].rolling(5, min_periods=1).sum().tolist()
    )


@pytest.mark.parametrize("n", [2, 60])
def test_top_n_below_and_above_pushdown_limit(sliced_spark, skewed, n):
    top_df = ordering.top_n_per_group(
        sliced_spark.createDataFrame(skewed), ["key"], [desc("x"), "id"], n
    )
    expected = skewed.assign(
        place=skewed.groupby("key")["x"].rank(method="first", ascending=False)
    ).query(f"place <= {n}")
    assert collect_sorted_tuples(top_df, "id", "place") == list(
        zip(expected["id"], expected["place"])
    )


def test_only_groups_above_size_limit_are_treated_as_large(spark, sliced_spark, skewed):
    def get_large_group_flags(session):
        df = session.createDataFrame(skewed)
        flagged_df = transform_by_group_size(
            df,
            ["key"],
            lambda groups_df, is_large: groups_df.withColumn("large", lit(is_large)),
        )
        assert values(flagged_df, "id") == skewed["id"].tolist()
        return dict(collect_sorted_tuples(flagged_df, "key", "large"))

    assert get_large_group_flags(spark) == {"hot": False, "warm": False, "lone": False}
    assert get_large_group_flags(sliced_spark) == {
        "hot": True,
        "warm": True,
        "lone": False,
    }


def test_rolling_moments_match_numpy_after_extreme_outlier(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(2).normal(size=(400, 2)), columns=["x", "y"]
    ).assign(id=range(400), key=1)
    pdf.loc[20, "x"], pdf.loc[200:260, "x"] = 1e9, 0.1
    window_sizes = [2, 5, 7, 25, 60, 131]
    actual = rolling.with_rolling_moments(
        spark.createDataFrame(pdf),
        ["x", "y"],
        window_sizes,
        "PARTITION BY key ORDER BY id",
    )
    actual = actual.orderBy("id").toPandas()
    for size in window_sizes:
        x, y = (
            np.lib.stride_tricks.sliding_window_view(pdf[name], size) for name in "xy"
        )
        scatter = (
            (x - x.mean(axis=1, keepdims=True)) * (y - y.mean(axis=1, keepdims=True))
        ).sum(axis=1)
        assert actual[
            rolling.scatter("x", "y", size)
        ].dropna().to_numpy() == pytest.approx(scatter, rel=1e-9)
        assert actual[rolling.mean("x", size)].dropna().to_numpy() == pytest.approx(
            x.mean(axis=1), rel=1e-9
        )
    assert actual[rolling.scatter("x", "x", 60)][260] == 0


def test_percentiles_are_exact_for_any_distribution(either_spark):
    rng = np.random.default_rng(1)
    samples = [
        [],
        [7.0],
        [1.0, 2.0],
        [5.0] * 40,
        [1.0] * 20 + [2.0] * 20,
        [-1.7e308, 1.7e308, *rng.normal(size=99)],
        [1e-320, 2e-320, 3e-320, 4e-320, 5e-320],
        1 + rng.integers(0, 9, 200) * 2.0**-52,
        rng.lognormal(sigma=8, size=3000),
    ]
    rows = [
        (day(n), x)
        for n, sample in enumerate(samples)
        for x in (*map(float, sample), None)
    ]
    quantiles = {"least": 0.0, "low": 0.01, "middle": 0.5, "most": 1.0}
    df = either_spark.createDataFrame(rows, "trade_date date, x double")
    actual_df = compute_percentiles_by_date(
        df, {name: ("x", quantile) for name, quantile in quantiles.items()}
    )
    for row, sample in zip(
        actual_df.orderBy("trade_date").collect(), samples, strict=True
    ):
        for name, quantile in quantiles.items():
            expected = (
                pytest.approx(
                    np.percentile(sample, 100 * quantile), rel=1e-12, abs=1e-322
                )
                if len(sample)
                else None
            )
            assert row[name] == expected
