-- The two ends of every portfolio's curve, and the returns between them.
-- uses: evaluate_target_portfolios
WITH ends AS (
    SELECT portfolio_id, min(trade_date) AS start_date, max(trade_date) AS end_date,
        arg_min(nav, trade_date) AS initial_value, arg_max(nav, trade_date) AS final_value, avg(nav) AS mean_value,
        arg_min(benchmark_close, trade_date) AS first_close, arg_max(benchmark_close, trade_date) AS last_close
    FROM evaluate_target_portfolios
    GROUP BY portfolio_id
)
SELECT * EXCLUDE (first_close, last_close),
    if(initial_value > 0 AND first_close > 0, (final_value / initial_value - 1) * 100, NULL) AS return_pct,
    if(initial_value > 0 AND first_close > 0, (last_close / first_close - 1) * 100, NULL) AS benchmark_return_pct,
    return_pct - benchmark_return_pct AS excess_return_pct
FROM ends
