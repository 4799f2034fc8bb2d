-- uses: bar_fetches
SELECT ts_code, trade_date, close, volume, fetched_at, row_id
FROM bar_fetches
WHERE close > 0
QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC, fetched_at DESC, row_id DESC) = 1
