-- uses: build_portfolio
WITH stock_daily AS (
    FROM stock_daily WHERE fetched_at < trade_date + INTERVAL '1 day 9 hours 30 minutes'
), valuation AS (
    FROM valuation WHERE fetched_at < trade_date + INTERVAL '1 day 9 hours 30 minutes'
), on_time AS (
    ${build_portfolio}
)
SELECT trade_date, ts_code,
    CASE WHEN h.weight IS NULL THEN 'on_time_only' WHEN o.weight IS NULL THEN 'hindsight_only' ELSE 'both' END AS status
FROM on_time o FULL JOIN build_portfolio h USING (trade_date, ts_code)
