-- uses: ingest_daily_bars, ingest_valuation, ingest_quarantine
WITH expected AS (
    SELECT code AS ts_code, unnest(['bars', 'valuation']) AS feed FROM ingest_constituents
), arrived AS (
    SELECT file_code AS ts_code, feed, count(*) AS n,
        count(*) FILTER (file_id IN (SELECT file_id FROM ingest_quarantine WHERE line_no = 0)) AS failed
    FROM landed_lines WHERE line_no = 1 GROUP BY 1, 2
), loaded AS (
    SELECT ts_code, feed, count(*) AS lines, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM (
        SELECT ts_code, 'bars' AS feed, trade_date FROM ingest_daily_bars
        UNION ALL SELECT ts_code, 'valuation', trade_date FROM ingest_valuation
    )
    GROUP BY 1, 2
)
SELECT ts_code, feed, coalesce(n, 0) AS files, coalesce(failed, 0) AS failed_files, coalesce(lines, 0) AS loaded_rows,
    first_date, last_date,
    CASE WHEN lines > 0 THEN 'loaded' WHEN n IS NULL THEN 'missing' WHEN failed = n THEN 'failed'
        ELSE 'empty' END AS status
FROM expected LEFT JOIN arrived USING (ts_code, feed) LEFT JOIN loaded USING (ts_code, feed)
