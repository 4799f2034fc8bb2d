-- uses: bar_fetches
WITH fetches AS (
    SELECT DISTINCT *, (open, close, high, low, volume, amount, amplitude, pct_change, change, turnover) AS measures
    FROM bar_fetches
), compared AS (
    SELECT *, lag(row_id) OVER w IS NULL OR measures IS DISTINCT FROM lag(measures) OVER w AS is_new
    FROM fetches
    WINDOW w AS (PARTITION BY ts_code, trade_date ORDER BY fetched_at, row_id)
), numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY ts_code, trade_date ORDER BY fetched_at, row_id))::INT AS version
    FROM compared
)
SELECT ts_code, trade_date, version, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY ts_code, trade_date ORDER BY version) AS valid_to,
    count(*) AS fetches, min(close) AS close, min(volume) AS volume
FROM numbered
GROUP BY ts_code, trade_date, version
