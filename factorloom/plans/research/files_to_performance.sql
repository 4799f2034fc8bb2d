-- uses: ingest_daily_bars, ingest_valuation, ingest_index_daily
WITH stock_daily AS (
    SELECT *, 0 AS row_id, TIMESTAMP '2025-07-01' AS fetched_at FROM ingest_daily_bars
), valuation AS (
    SELECT *, 0 AS row_id, TIMESTAMP '2025-07-01' AS fetched_at FROM ingest_valuation
), index_daily AS (
    SELECT *, 'sh000300' AS index_symbol, 0 AS row_id, TIMESTAMP '2025-07-01' AS fetched_at FROM ingest_index_daily
)
FROM (${performance_summary})
