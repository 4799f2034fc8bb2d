-- uses: basket_lines, upsert_daily_bars
WITH standing AS (
    SELECT portfolio_id, d.trade_date, max(b.trade_date) AS signal_date
    FROM (SELECT DISTINCT portfolio_id, trade_date FROM basket_lines) b
    JOIN (SELECT DISTINCT trade_date FROM upsert_daily_bars) d ON b.trade_date < d.trade_date
    GROUP BY 1, 2
)
SELECT s.*, count(*) AS quoted_stocks, sum(weight * pct_change) AS move_pct
FROM standing s
JOIN basket_lines l ON l.portfolio_id = s.portfolio_id AND l.trade_date = s.signal_date
JOIN upsert_daily_bars q ON q.ts_code = l.ts_code AND q.trade_date = s.trade_date
WHERE weight <> 0 AND pct_change IS NOT NULL
GROUP BY ALL
