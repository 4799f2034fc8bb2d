-- Every curve row with its running peak, and its returns where both previous values are positive.
-- uses: evaluate_target_portfolios
SELECT portfolio_id, trade_date, nav, max(nav) OVER w AS peak, lag(nav > 0 AND benchmark_close > 0) OVER w AS counts,
    if(counts, nav / lag(nav) OVER w - 1, NULL) AS r,
    if(counts, benchmark_close / lag(benchmark_close) OVER w - 1, NULL) AS b
FROM evaluate_target_portfolios
WINDOW w AS (PARTITION BY portfolio_id ORDER BY trade_date)
