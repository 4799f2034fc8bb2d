-- uses: execution_quotes
SELECT portfolio_id, signal_date, ts_code, execution_date, weight, price AS execution_price, stale_price
FROM execution_quotes
WHERE weight IS NOT NULL
