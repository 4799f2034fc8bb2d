-- uses: prices, benchmark_closes
WITH calendar AS (
    SELECT trade_date FROM prices UNION SELECT trade_date FROM benchmark_closes
), wanted AS (
    SELECT ts_code, trade_date
    FROM (SELECT ts_code, min(trade_date) AS listed FROM prices GROUP BY ts_code)
    JOIN calendar ON trade_date >= listed
)
SELECT w.ts_code, w.trade_date, p.close AS mark, p.trade_date AS price_date,
    (w.trade_date - p.trade_date)::INT AS stale_days
FROM wanted w ASOF JOIN prices p ON p.ts_code = w.ts_code AND p.trade_date <= w.trade_date
