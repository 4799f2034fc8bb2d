-- uses: evaluate_target_portfolios
WITH days AS (
    SELECT *, lag(nav, 1, nav) OVER w AS nav_before, lag(benchmark_close, 1, benchmark_close) OVER w AS close_before
    FROM evaluate_target_portfolios
    WINDOW w AS (PARTITION BY portfolio_id ORDER BY trade_date)
), months AS (
    SELECT portfolio_id, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS days,
        arg_max(nav, trade_date) AS end_value, arg_max(benchmark_close, trade_date) AS end_close,
        arg_min(nav_before, trade_date) AS base_value, arg_min(close_before, trade_date) AS base_close
    FROM days
    GROUP BY 1, 2
)
SELECT portfolio_id, month_start, days, end_value,
    if(base_value > 0, (end_value / base_value - 1) * 100, NULL) AS return_pct,
    if(base_close > 0, (end_close / base_close - 1) * 100, NULL) AS benchmark_return_pct,
    return_pct - benchmark_return_pct AS excess_return_pct
FROM months
