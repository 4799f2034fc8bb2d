-- uses: build_portfolio
WITH steps AS (
    SELECT 'fetched' AS step, ts_code, trade_date FROM bar_fetches
    UNION ALL SELECT 'current', ts_code, trade_date FROM upsert_daily_bars
    UNION ALL SELECT 'paired', ts_code, trade_date
    FROM upsert_daily_bars JOIN upsert_valuation USING (ts_code, trade_date)
    UNION ALL SELECT 'clean', ts_code, trade_date FROM clean_panel
    UNION ALL SELECT 'factors', ts_code, trade_date FROM factor_table
    UNION ALL SELECT 'holdings', ts_code, trade_date FROM build_portfolio
)
SELECT step, count(*) AS row_count, count(DISTINCT trade_date) AS dates, count(DISTINCT ts_code) AS stocks,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM steps
GROUP BY step
