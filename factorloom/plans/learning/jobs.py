"""Model training jobs. To avoid look-ahead bias, no model uses an outcome before it is realized."""

import logging
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from factorloom.concurrency import run_concurrently
from factorloom.defaults import STEP_DAYS, TOP_N
from factorloom.models import linear, prediction, styles, volatility
from factorloom.operators import factors
from factorloom.plans.market import Market
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import OutputFolder

log = logging.getLogger(__name__)


def factor_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate factor premiums with a cross-sectional regression of five-row forward returns on all factors.

    Returns one row per date with at least five observed returns. Premiums are per standard deviation of a factor.
    """
    return linear.estimate_factor_premiums(Market(spark, data_dir).scores(5))


def walk_forward_factor_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Refit the factor weights each month on previously realized returns only, and write them.

    The weights are ridge coefficients of five-row forward returns on z-scores, with no intercept, and may be negative.
    """
    weights = linear.fit_walk_forward_weights(
        _load_training_data(spark, data_dir), penalty=penalty
    )
    return OutputFolder(spark, output_dir, "parquet").publish("factor_weights", weights)


def learned_weight_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = TOP_N,
    step_days: int = STEP_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Select stocks with the factor weights learned for each month, and write 'portfolio_holding' as CSV.

    Until realized returns are available for training, the weights are equal and ``learned`` is false.
    """
    df = _load_training_data(spark, data_dir)
    holdings = materialize(
        linear.build_learned_portfolio(
            df, linear.fit_walk_forward_weights(df), top_n=top_n, step_days=step_days
        )
    )
    OutputFolder(spark, output_dir).write("portfolio_holding", holdings)
    return holdings


def outperformance_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = prediction.TRAINING_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a classifier for above-average stock returns, then score dates on or after the cutoff.

    The model is a logistic regression. ``probability`` is null unless the training set contains both classes.
    """
    df = materialize(_load_training_data(spark, data_dir))
    model = prediction.fit_outperformance(df.filter(prediction.is_training(cutoff)))
    if model is not None:
        path = f"{OutputFolder(spark, output_dir).path}/outperformance_model"
        model.write().overwrite().save(path)
        model = PipelineModel.load(path)
    test_df = df.filter(df.trade_date >= cutoff)
    return prediction.with_probability(test_df, model).select(
        "trade_date", "ts_code", "probability"
    )


def nonlinear_return_ranker(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = prediction.TRAINING_CUTOFF,
    degree: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a nonlinear model of five-row forward returns on the factors, and score every date.

    Saves the model and writes its holdout error (dates on or after the cutoff) alongside that of a linear baseline.
    """
    df = materialize(
        _load_training_data(spark, data_dir).withColumn(
            "in_training", prediction.is_training(cutoff)
        )
    )
    train_df = df.filter("in_training")
    model, baseline = run_concurrently(
        spark, *(partial(prediction.fit_return_model, train_df, n) for n in (degree, 1))
    )
    if model is not None:
        output = OutputFolder(spark, output_dir, "parquet")
        model.write().overwrite().save(f"{output.path}/return_model")
        errors = prediction.compare_errors(
            df.filter(df.trade_date >= cutoff), model=model, linear=baseline
        )
        log.info(
            "mean squared errors from %s: %s",
            cutoff,
            output.publish("held_out_errors", errors).first().asDict(),
        )
    return prediction.with_prediction(df, model).select(
        "trade_date", "ts_code", "in_training", "target", "prediction"
    )


def style_clusters(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Cluster stocks into styles by their mean value, momentum and volatility scores.

    Returns one row per stock, with its mean z-scores, its ``style`` and its ``distance`` from the cluster centroid.
    """
    return styles.cluster_by_style(Market(spark, data_dir).scores(), count)


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to every stock, and forecast the volatility of its next return.

    Requires 60 plausible returns per stock. ``alpha`` weights the lagged shock and ``beta`` the lagged variance.
    """
    return volatility.forecast_volatility(
        factors.collect_return_series(Market(spark, data_dir).clean())
    )


def _load_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.build_training_examples(Market(spark, data_dir).scores(5))
