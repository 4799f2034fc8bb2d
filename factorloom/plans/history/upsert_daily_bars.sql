-- uses: bar_fetches
SELECT * EXCLUDE (stored_code)
FROM bar_fetches
QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY fetched_at DESC, row_id DESC) = 1
