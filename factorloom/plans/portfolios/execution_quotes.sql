-- The price, at every execution, of each priced stock in the new or the previous basket, and its weight in both.
-- uses: executions
WITH lines AS (
    SELECT e.portfolio_id, period, ts_code, weight
    FROM executions e JOIN basket_lines l ON l.portfolio_id = e.portfolio_id AND l.trade_date = signal_date
), involved AS (
    SELECT *
    FROM lines
    FULL JOIN (SELECT portfolio_id, period + 1 AS period, ts_code, weight AS old_weight FROM lines)
        USING (portfolio_id, period, ts_code)
    JOIN executions USING (portfolio_id, period)
), quoted AS (
    SELECT i.*, NOT coalesce(p.trade_date = execution_date AND p.open > 0, false) AS stale_price,
        if(stale_price, p.close, p.open) AS price
    FROM involved i ASOF JOIN prices p ON p.ts_code = i.ts_code AND p.trade_date <= execution_date
)
SELECT *, lag(price) OVER (PARTITION BY portfolio_id, ts_code ORDER BY period) AS old_price FROM quoted
