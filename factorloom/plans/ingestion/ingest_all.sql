-- uses: ingest_daily_bars, ingest_valuation, ingest_index_daily
SELECT 'index_constituents' AS table_name, count(*) AS row_count, count(DISTINCT code) AS stocks,
    min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM ingest_constituents
UNION ALL SELECT 'stock_daily', count(*), count(DISTINCT ts_code), min(trade_date), max(trade_date)
FROM ingest_daily_bars
UNION ALL SELECT 'valuation', count(*), count(DISTINCT ts_code), min(trade_date), max(trade_date) FROM ingest_valuation
UNION ALL SELECT 'benchmark', count(*), NULL, min(trade_date), max(trade_date) FROM ingest_index_daily
