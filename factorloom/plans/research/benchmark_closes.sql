-- The benchmark's current closes that are known.
SELECT trade_date, close
FROM index_daily
WHERE index_symbol = 'sh000300'
QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY fetched_at DESC, row_id DESC) = 1 AND isfinite(close)
