-- Each industry's daily return, weighted by the market values of the stocks' previous rows.
-- uses: clean_panel
WITH steps AS (
    SELECT ts_code, trade_date, close, lag(close) OVER w AS earlier, lag(market_cap) OVER w AS weight
    FROM clean_panel
    WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
)
SELECT industry, trade_date, count(*) AS stocks, count(*) FILTER (close > earlier) AS advancers,
    weighted_avg(close / earlier - 1, weight) AS index_return, sum(weight) AS market_value
FROM steps JOIN stock_profile USING (ts_code)
WHERE close > 0 AND earlier > 0 AND weight > 0 AND industry IS NOT NULL
GROUP BY industry, trade_date
