-- uses: executions
WITH stocks AS (
    SELECT portfolio_id, count(DISTINCT t.ts_code) AS targeted_stocks, count(DISTINCT p.ts_code) AS priced_stocks,
        count(p.ts_code) AS price_rows
    FROM (SELECT DISTINCT portfolio_id, ts_code FROM basket_lines) t LEFT JOIN prices p ON p.ts_code = t.ts_code
    GROUP BY portfolio_id
)
SELECT *,
    (SELECT min(trade_date) FROM portfolio_calendars WHERE portfolio_id = s.portfolio_id) AS start_date,
    (SELECT max(trade_date) FROM portfolio_calendars WHERE portfolio_id = s.portfolio_id) AS end_date,
    (SELECT count(*) FROM portfolio_calendars WHERE portfolio_id = s.portfolio_id) AS curve_days,
    (SELECT count(DISTINCT trade_date) FROM basket_lines WHERE portfolio_id = s.portfolio_id) AS signals,
    (SELECT count(*) FROM executions WHERE portfolio_id = s.portfolio_id) AS executed_signals
FROM stocks s
