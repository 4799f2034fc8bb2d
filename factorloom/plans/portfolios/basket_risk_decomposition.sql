-- uses: portfolio_factor_exposure, simple_returns
WITH pairs AS (
    SELECT r.ts_code, r.trade_date, standardized_value AS v, standardized_momentum AS m, standardized_low_vol AS l,
        simple_return AS r
    FROM simple_returns r JOIN composite_scores s ON s.ts_code = r.ts_code AND s.trade_date = previous_date
    WHERE v + m + l + simple_return IS NOT NULL
), fits AS (
    FROM (${daily_regressions}) WHERE intercept IS NOT NULL
), residuals AS (
    SELECT ts_code, trade_date, r - intercept - v * value_premium - m * momentum_premium - l * low_vol_premium AS e
    FROM pairs JOIN fits USING (trade_date)
), lines AS (
    SELECT b.*, avg(e * e) AS mean_square
    FROM basket_lines b
    LEFT JOIN residuals r ON r.ts_code = b.ts_code AND r.trade_date BETWEEN b.trade_date - 89 AND b.trade_date
    GROUP BY ALL
), own AS (
    SELECT portfolio_id, trade_date, coalesce(sum(weight * weight * mean_square), 0) AS variance,
        coalesce(sum(abs(weight)) FILTER (mean_square IS NULL), 0) AS unmodelled_weight
    FROM lines
    GROUP BY ALL
), common AS (
    SELECT portfolio_id, b.trade_date, count(intercept) AS days,
        var_samp(covered_weight * intercept + value_exposure * value_premium
            + momentum_exposure * momentum_premium + low_vol_exposure * low_vol_premium) AS variance
    FROM portfolio_factor_exposure b LEFT JOIN fits f ON f.trade_date BETWEEN b.trade_date - 89 AND b.trade_date
    GROUP BY ALL
)
SELECT portfolio_id, trade_date, days, if(days >= 20, common.variance, NULL) AS factor_variance,
    if(days >= 20, own.variance, NULL) AS specific_variance, unmodelled_weight,
    sqrt(252 * (factor_variance + specific_variance)) AS predicted_vol
FROM common JOIN own USING (portfolio_id, trade_date)
