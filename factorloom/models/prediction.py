"""MLlib models that train on outcomes known before a cutoff and can score any date.

All models take the output of ``linear.build_training_examples``.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from factorloom.defaults import FACTORS
from factorloom.operators.calendars import broadcast_join_by_date
from factorloom.sources.scratch import materialize

TRAINING_CUTOFF = date(2025, 3, 1)

# Regularization too small to affect a fit, but enough to keep the equations solvable with collinear features.
_EPSILON = 1e-10


def is_training(cutoff: date = TRAINING_CUTOFF) -> Column:
    """Return a predicate for rows whose outcome was known before the cutoff."""
    return expr(f"target IS NOT NULL AND known_on < DATE '{cutoff}'")


def fit_outperformance(
    training: DataFrame, penalty: float = 0.005
) -> PipelineModel | None:
    """Fit a logistic regression for outperforming the date's mean target; return None unless both classes occur.

    The objective is the mean log loss plus ``penalty`` times the sum of the squared coefficients.
    """
    means_df = training.groupBy("trade_date").agg(expr("avg(target) AS mean_target"))
    label_expr = "double(target - mean_target > 1e-12) AS label"
    examples_df = materialize(
        broadcast_join_by_date(training, means_df).selectExpr(*FACTORS, label_expr)
    )
    # Not every stock can outperform the mean, so one positive label implies that both classes are present.
    if examples_df.filter("label = 1").isEmpty():
        return None
    regression = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=500
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FACTORS), outputCol="features"),
            regression,
        ]
    ).fit(examples_df)


def with_probability(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted ``probability`` that a stock outperforms the mean, or null if ``model`` is None."""
    if model is None:
        return df.selectExpr("*", "double(NULL) AS probability")
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def fit_return_model(training: DataFrame, degree: int) -> PipelineModel | None:
    """Fit a least squares polynomial regression of the given ``degree``; return None if ``training`` is empty.

    A polynomial captures nonlinearity and interactions, fits in one pass, and nests the linear model, so
    its training error is never higher than the linear model's.
    """
    if training.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=list(FACTORS), outputCol="factors"),
        PolynomialExpansion(degree=degree, inputCol="factors", outputCol="features"),
        LinearRegression(labelCol="target", solver="normal", regParam=_EPSILON),
    ]
    return Pipeline(stages=stages).fit(training)


def with_prediction(
    df: DataFrame, model: PipelineModel | None, output_column: str = "prediction"
) -> DataFrame:
    """Add the predicted target as ``output_column``, or null if ``model`` is None."""
    if model is None:
        return df.selectExpr("*", f"double(NULL) AS {output_column}")
    return model.transform(df).selectExpr(*df.columns, f"prediction AS {output_column}")


def compare_errors(df: DataFrame, **models: PipelineModel) -> DataFrame:
    """Return one row with the number of ``examples`` and each named model's mean squared error on them."""
    df = df.filter("target IS NOT NULL")
    for name, model in models.items():
        df = with_prediction(df, model, name)
    return df.selectExpr(
        "count(*) AS examples",
        *(f"avg(pow({name} - target, 2)) AS {name}_error" for name in models),
    )
