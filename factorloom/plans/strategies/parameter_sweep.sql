-- uses: score_ranks
WITH variants AS (
    SELECT top_n, unnest([3, 7, 14, 30]) AS step_days FROM (SELECT unnest([5, 10, 20, 50]) AS top_n)
), portfolio_targets AS (
    SELECT top_n * 100 + step_days AS portfolio_id, 0 AS row_id, top_n, step_days, ts_code, trade_date,
        1 / top_n AS weight
    FROM variants
    JOIN score_ranks ON place <= top_n
    WHERE (trade_date - (SELECT min(trade_date) FROM score_ranks)) % step_days = 0
), counts AS (
    SELECT portfolio_id, top_n, step_days, count(*) AS holdings, count(DISTINCT trade_date) AS signal_dates
    FROM portfolio_targets
    GROUP BY ALL
)
SELECT top_n, step_days, holdings, signal_dates, start_date, final_value, return_pct, benchmark_return_pct,
    excess_return_pct
FROM counts LEFT JOIN (${total_returns}) USING (portfolio_id)
