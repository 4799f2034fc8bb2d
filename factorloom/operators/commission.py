"""Net asset value after a commission on every trade.

With fees, the cumulative product used in ``evaluation`` no longer applies: the fee at execution k is

    rate * sum over stocks of |V[k] * weight - V[k-1] * drifted|

where V is the pre-fee value, which depends on all earlier fees. Once trade directions (buy or sell) are
fixed, however, the fee is linear in V, with two sums per execution as coefficients, and a fold over these
gives all values. Directions and values are therefore updated alternately until they converge. Fees rarely
change a trade's direction, so this takes two or three iterations, and no task has to hold all of a
portfolio's positions.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from factorloom.defaults import COMMISSION
from factorloom.functions.numbers import double
from factorloom.operators.evaluation import PORTFOLIO_WINDOW, EXECUTION_KEY, Evaluation
from factorloom.sources.scratch import materialize

# Convergence tolerance for the difference between a fee and its recomputed value, relative to gross notional.
_TOLERANCE = 1e-14


def compute_net_values(evaluation: Evaluation, rate: float = COMMISSION) -> DataFrame:
    """Compute each portfolio's daily gross NAV, net NAV and cumulative fees."""
    if rate < 0:
        raise ValueError(f"rate must not be negative, not {rate}")
    fees = _solve_fees(evaluation, rate).selectExpr(
        *EXECUTION_KEY, "struct(value, fee) AS charge"
    )
    running_window = f"OVER ({PORTFOLIO_WINDOW} ROWS UNBOUNDED PRECEDING)"
    daily_values = evaluation.values().join(fees, EXECUTION_KEY, "left")
    with_cumulative_fees = daily_values.selectExpr(
        "*",
        f"last(charge, true) {running_window} AS latest",
        f"sum(charge.fee) {running_window} AS fees",
    )
    return with_cumulative_fees.selectExpr(
        "portfolio_id",
        "trade_date",
        "nav AS gross_nav",
        "coalesce(latest.value * growth_so_far - latest.fee, nav) AS net_nav",
        "coalesce(fees, 0) AS fees_paid",
    )


def _solve_fees(evaluation: Evaluation, rate: float) -> DataFrame:
    """Solve for each execution's pre-fee ``value`` and ``fee`` by fixed-point iteration.

    Each iteration corrects at least the earliest incorrect fee of each portfolio, so the loop terminates.
    """
    weight_changes = materialize(_compute_weight_changes(evaluation))
    signed_sums = _compute_signed_sums(
        weight_changes.selectExpr("*", "1D AS value", "1D AS previous", "0D AS fee")
    )
    converged = []
    while True:
        fees = _accumulate_fees(signed_sums, evaluation.capital, rate)
        implied_fee_sql = (
            f"{double(rate)} * (value * signed_weight - previous * signed_drifted)"
        )
        exceeds_tolerance = f"abs({implied_fee_sql} - fee) > {double(_TOLERANCE)} * (abs(value) + abs(previous)) * exposure"
        checked = materialize(
            _compute_signed_sums(weight_changes.join(fees, EXECUTION_KEY)).selectExpr(
                "*",
                f"bool_or({exceeds_tolerance}) OVER (PARTITION BY portfolio_id) AS is_open",
            )
        )
        converged.append(checked.filter("NOT is_open"))
        signed_sums = checked.filter("is_open")
        if signed_sums.isEmpty():
            return reduce(DataFrame.union, converged)


def _compute_weight_changes(evaluation: Evaluation) -> DataFrame:
    """Compute the target ``weight``, ``drifted`` prior weight and its gain (``gained``) per execution and stock."""
    leg_endpoints_sql = """
        stack(2,
            day, weight, 0D, 0D,
            next_day, 0D, weight * (next_price / execution_price), weight * (next_price / execution_price - 1))
        AS (at, target, drifted, gained)"""
    weight_changes = (
        evaluation.legs()
        .selectExpr("portfolio_id", "ts_code", leg_endpoints_sql)
        .filter("at IS NOT NULL")
        .groupBy("portfolio_id", expr("at AS day"), "ts_code")
        .agg(
            expr("sum(target) AS weight"),
            expr("sum(drifted) AS drifted"),
            expr("sum(gained) AS gained"),
        )
        .drop("ts_code")
    )
    return weight_changes.union(
        evaluation.executions().selectExpr(*EXECUTION_KEY, "0D", "0D", "0D")
    )


def _compute_signed_sums(weight_changes: DataFrame) -> DataFrame:
    direction_sql = "IF(value * weight >= previous * drifted, 1, -1)"
    # Group by a struct: grouping by the plain keys would reuse the preceding join's partitioning and prevent
    # Spark from splitting a large basket's skewed partition in that join.
    execution = struct(*EXECUTION_KEY, "value", "previous", "fee").alias("execution")
    signed_sums = weight_changes.groupBy(execution).agg(
        expr(f"sum({direction_sql} * weight) AS signed_weight"),
        expr(f"sum({direction_sql} * drifted) AS signed_drifted"),
        expr("1 + sum(gained) AS growth"),
        expr("sum(abs(weight) + abs(drifted)) AS exposure"),
    )
    return signed_sums.selectExpr("execution.*", "* EXCEPT (execution)")


def _accumulate_fees(signed_sums: DataFrame, capital: float, rate: float) -> DataFrame:
    """Compute values and fees by folding over each portfolio's executions in order, with trade directions fixed."""
    steps = expr(
        "sort_array(collect_list(struct(day, growth, signed_weight, signed_drifted))) AS steps"
    )
    previous_sql = "element_at(charges, -1)"
    value_sql = f"({previous_sql}.value * step.growth - {previous_sql}.fee)"
    fee_sql = f"greatest({double(rate)} * ({value_sql} * step.signed_weight - {previous_sql}.value * step.signed_drifted), 0D)"
    initial_state_sql = f"array(struct(-1, {double(capital)}, 0D, 0D))"
    fold_sql = f"""
        aggregate(
            steps,
            CAST({initial_state_sql} AS ARRAY<STRUCT<day: INT, value: DOUBLE, previous: DOUBLE, fee: DOUBLE>>),
            (charges, step) -> array_append(
                charges, struct(step.day AS day, {value_sql} AS value, {previous_sql}.value AS previous, {fee_sql} AS fee)))"""
    return (
        signed_sums.groupBy("portfolio_id")
        .agg(steps)
        .selectExpr("portfolio_id", f"inline({fold_sql})")
        .filter("day >= 0")
    )
