-- uses: ingest_daily_bars, ingest_valuation
WITH stock_daily AS (
    SELECT *, 0 AS row_id, TIMESTAMP '2025-07-01' AS fetched_at FROM ingest_daily_bars
), valuation AS (
    SELECT *, 0 AS row_id, TIMESTAMP '2025-07-01' AS fetched_at FROM ingest_valuation
)
FROM (${build_portfolio})
