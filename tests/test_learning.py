"""Test ML models against reference solutions and on held-out data."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from factorloom.models import anomalies, linear, prediction, styles
from factorloom.plans.learning import jobs
from factorloom.plans.market import Market
from factorloom.plans.quality import jobs as quality
from factorloom.sources.scratch import materialize
from tests.comparison import assert_same_rows, get_expected_rows
from tests.frames import day, collect_sorted_tuples, values

CUTOFF_DATE = date(2025, 3, 1)
KEY_COLUMNS = ["trade_date", "ts_code"]
SCORE_SCHEMA = "standardized_value double, standardized_momentum double, standardized_low_vol double"


@pytest.fixture(scope="module")
def examples(awkward_market):
    pdf = get_expected_rows(awkward_market, "learning_examples").sort_values(
        KEY_COLUMNS, ignore_index=True
    )
    return pdf.assign(
        one=1.0,
        in_training=pdf.target.notna()
        & (pdf.forward_5_date.fillna(date.max) < CUTOFF_DATE),
    )


def build_design_matrix(pdf):
    return pdf[["one", "v", "m", "l"]].to_numpy()


def test_classifier_converges_to_regularized_optimum(
    spark, awkward_market, examples, tmp_path
):
    actual = (
        jobs.outperformance_classifier(spark, awkward_market, output_dir=str(tmp_path))
        .toPandas()
        .sort_values(KEY_COLUMNS)
    )
    train_pdf = examples[examples.in_training]
    x = build_design_matrix(train_pdf)
    labels = (
        train_pdf.target - train_pdf.groupby("trade_date").target.transform("mean")
        > 1e-12
    )
    weights = np.zeros(4)
    penalty = np.diag([0, 0.01, 0.01, 0.01])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (probs - labels) / len(x) + penalty @ weights
        weights -= np.linalg.solve(
            x.T * (probs * (1 - probs)) @ x / len(x) + penalty, gradient
        )
    test_pdf = examples[examples.trade_date >= CUTOFF_DATE]
    assert (
        actual[KEY_COLUMNS].to_numpy().tolist()
        == test_pdf[KEY_COLUMNS].to_numpy().tolist()
    )
    assert actual.probability.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-build_design_matrix(test_pdf) @ weights)), abs=1e-7
    )
    saved_model = PipelineModel.load(str(tmp_path / "outperformance_model"))
    assert saved_model.stages[-1].intercept == pytest.approx(weights[0], 1e-4)


def test_classifier_returns_null_probabilities_for_single_class_data(spark):
    df = spark.range(4).selectExpr(
        "DATE '2025-01-01' AS trade_date",
        "double(id) AS value",
        "0D AS momentum",
        "0D AS low_vol",
        "0.1D AS target",
    )
    assert (
        values(
            prediction.with_probability(df, prediction.fit_outperformance(df)),
            "probability",
        )
        == [None] * 4
    )


def test_ranker_scores_every_row_and_reports_held_out_error(
    spark, awkward_market, examples, tmp_path
):
    actual = jobs.nonlinear_return_ranker(
        spark, awkward_market, output_dir=str(tmp_path)
    ).toPandas()
    actual = actual.sort_values(KEY_COLUMNS, ignore_index=True)
    assert (
        actual[[*KEY_COLUMNS, "in_training"]].equals(
            examples[[*KEY_COLUMNS, "in_training"]]
        )
        and actual.prediction.notna().all()
    )
    train_mask = examples.in_training
    test_mask = examples.trade_date >= CUTOFF_DATE
    coefficients = np.linalg.lstsq(
        build_design_matrix(examples[train_mask]), examples.target[train_mask]
    )[0]
    model_errors = (actual.prediction - examples.target) ** 2
    linear_errors = (
        build_design_matrix(examples) @ coefficients - examples.target
    ) ** 2
    assert model_errors[train_mask].mean() <= linear_errors[train_mask].mean()
    report = spark.read.parquet(str(tmp_path / "held_out_errors.parquet")).first()
    assert (report.model_error, report.linear_error) == pytest.approx(
        (model_errors[test_mask].mean(), linear_errors[test_mask].mean())
    )
    assert PipelineModel.load(str(tmp_path / "return_model")).stages


def test_ranker_learns_nonlinear_terms_and_interactions_that_generalize(spark):
    df = spark.range(4000).selectExpr(
        "id", "randn(1) AS value", "randn(200) AS momentum", "randn(300) AS low_vol"
    )
    df = df.selectExpr(
        "*",
        "0.02 * value * momentum - 0.01 * low_vol * low_vol + 0.005 * randn(400) AS target",
    )
    cubic_model, linear_model = (
        prediction.fit_return_model(df.where("id < 2000"), degree) for degree in (3, 1)
    )
    errors = prediction.compare_errors(
        df.where("id >= 2000"), curved=cubic_model, straight=linear_model
    ).first()
    assert errors.curved_error < 1.1 * 0.005**2 < errors.straight_error / 10


def test_factor_premiums_are_exact_or_null_when_collinear(spark):
    points = np.random.default_rng(0).normal(size=(8, 3)).tolist()
    rows = [(day(1), v, m, low_vol, 1 + 2 * v - m) for v, m, low_vol in points]
    rows += [(day(2), v, m, v - 3 * m, low_vol) for v, m, low_vol in points]
    rows += [(day(3), v, m, low_vol, 0.1) for v, m, low_vol in points]
    premiums_df = linear.estimate_factor_premiums(
        spark.createDataFrame(
            rows, f"trade_date date, {SCORE_SCHEMA}, forward_5 double"
        )
    )
    exact, collinear, constant = (
        row[2:] for row in collect_sorted_tuples(premiums_df, *premiums_df.columns)
    )
    assert exact == pytest.approx((1, 2, -1, 0, 1))
    assert collinear == (None,) * 5
    assert constant == pytest.approx((0.1, 0, 0, 0, None))


@pytest.mark.parametrize("market", ["medium_market", "awkward_market"])
def test_style_clusters_are_converged_compact_and_reproducible(spark, request, market):
    data_dir = request.getfixturevalue(market)
    clusters_df = jobs.style_clusters(spark, data_dir)
    actual = clusters_df.toPandas().set_index("ts_code").sort_index()
    points = (
        get_expected_rows(data_dir, "learning_examples")
        .groupby("ts_code")[["v", "m", "l"]]
        .mean()
    )
    assert actual.iloc[:, :3].to_numpy() == pytest.approx(points.to_numpy())
    assert actual["style"].unique().tolist() == [1, 2, 3, 4, 5]
    centroids = points.groupby(actual["style"]).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual["style"] - 1]
    )
    assert (distances.argmin(axis=1) == actual["style"] - 1).mean() >= 0.99
    for feature in points:
        quintiles = np.array_split(points.sort_values(feature).to_numpy(), 5)
        assert (actual.distance**2).sum() <= sum(
            ((quintile - quintile.mean(axis=0)) ** 2).sum() for quintile in quintiles
        )
    assert_same_rows(
        styles.cluster_by_style(Market(spark, data_dir).scores().repartition(5)),
        clusters_df,
    )


@pytest.mark.parametrize(
    ("positions", "wanted"),
    [
        ([1, 0, 1], [1, 2, 1]),
        ([0.1] * 20 + [1, 2, 2.5, 3], [1] * 20 + [2, 3, 4, 5]),
        ([0.1] * 9, [1] * 9),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(spark, positions, wanted):
    rows = [(f"S{n:02d}", float(x), None, 0.0) for n, x in enumerate(positions)]
    clusters_df = styles.cluster_by_style(
        spark.createDataFrame(rows, f"ts_code string, {SCORE_SCHEMA}")
    )
    assert values(clusters_df, "style", "ts_code") == wanted


def test_anomaly_model_detects_errors_injected_into_held_out_data(spark, medium_market):
    # These corruptions are synthetic. None of them violates a rule-based quality check.
    corruptions = [
        lambda bar: {
            name: bar[name] * 3
            for name in ("open", "high", "low", "close", "amount", "change")
        },
        lambda bar: {"volume": bar["volume"] * 100},
        lambda bar: {"turnover": bar["turnover"] / 100},
        lambda bar: {"high": bar["high"] * 2},
        lambda bar: {"pct_change": bar["pct_change"] + 8},
    ]
    market = Market(spark, medium_market)
    rng = random.Random(0)
    bars_df = market.current_bars()
    profiles_df = market.table("stock_profile")
    rows = bars_df.orderBy("row_id").toArrow().to_pylist()
    eligible_bars = [
        bar
        for bar in rows
        if bar["trade_date"] >= CUTOFF_DATE
        and all(bar.values())
        and min(bar["low"], bar["volume"]) > 0
    ]
    corrupted_bars = rng.sample(eligible_bars, 100)
    for bar in corrupted_bars:
        bar.update(rng.choice(corruptions)(bar))

    signals_df = materialize(
        anomalies.compute_fetch_signals(
            spark.createDataFrame(rows, bars_df.schema), profiles_df
        )
    )
    normal_ranges = anomalies.fit_normal_ranges(
        signals_df.where(signals_df.trade_date < CUTOFF_DATE)
    )
    scores = anomalies.score_anomalies(
        signals_df.where(signals_df.trade_date >= CUTOFF_DATE), normal_ranges
    ).toPandas()
    is_corrupted = scores.row_id.isin([bar["row_id"] for bar in corrupted_bars])
    assert scores.is_anomaly[is_corrupted].mean() >= 0.95
    assert scores.breaks_rule[is_corrupted].mean() <= 0.05
    assert scores.is_anomaly[~is_corrupted].mean() <= 0.01


def test_anomaly_scores_flag_bars_later_corrected_by_provider(spark, medium_market):
    scores = (
        quality.bar_anomaly_scores(spark, medium_market)
        .where("NOT breaks_rule")
        .toPandas()
    )
    merged_pdf = get_expected_rows(medium_market, "bar_fetches").merge(
        get_expected_rows(medium_market, "upsert_daily_bars"), on=KEY_COLUMNS
    )
    is_corrected = scores.row_id.isin(
        merged_pdf.query(
            "amount_x == amount_y and abs(volume_x - volume_y) > 0"
        ).row_id_x
    )
    assert is_corrected.sum() > 30
    assert scores.is_anomaly[is_corrected].mean() >= 0.85
    assert scores.is_anomaly[scores.is_current].mean() <= 0.002


def test_every_fetch_gets_a_finite_anomaly_score(spark, awkward_market):
    scores = quality.bar_anomaly_scores(spark, awkward_market).toPandas()
    assert sorted(scores.row_id) == sorted(
        set(get_expected_rows(awkward_market, "bar_fetches").row_id)
    )
    assert np.isfinite(scores.score).all()
    audit_row_ids = set(get_expected_rows(awkward_market, "bar_quality_audit").row_id)
    assert set(scores.row_id[scores.breaks_rule & scores.is_current]) == audit_row_ids
