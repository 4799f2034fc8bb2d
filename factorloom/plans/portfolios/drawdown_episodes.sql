-- uses: evaluate_target_portfolios
WITH days AS (
    SELECT portfolio_id, trade_date, round(nav, 2) AS cents, max(round(nav, 2)) OVER w AS peak,
        row_number() OVER w AS day,
        lag(trade_date) OVER w AS day_before, lead(trade_date) OVER w AS day_after
    FROM evaluate_target_portfolios
    WINDOW w AS (PARTITION BY portfolio_id ORDER BY trade_date)
), under_water AS (
    SELECT *, day - row_number() OVER (PARTITION BY portfolio_id ORDER BY day) AS run FROM days WHERE cents < peak
)
SELECT portfolio_id, min(day_before) AS peak_date, first(trade_date ORDER BY cents, trade_date) AS trough_date,
    last(day_after ORDER BY day) AS recovery_date, 1 - min(cents) / max(peak) AS depth, count(*) AS days_under
FROM under_water
GROUP BY portfolio_id, run
HAVING depth >= 0.05
