-- uses: landed_values, ingest_quarantine
WITH readable AS (
    SELECT file_id, trade_date, if(feed = 'bars', lpad(code, greatest(length(code), 6)::INT, '0'), file_code) AS code
    FROM landed_values
    WHERE feed <> 'bars' OR code <> ''
)
SELECT file_id, feed, file_code AS ts_code, failure, count(trade_date) AS readable_lines,
    min(trade_date) AS first_date, max(trade_date) AS last_date, min(code) AS first_code, max(code) AS last_code
FROM (SELECT file_id, feed, file_code FROM landed_lines WHERE line_no = 1)
LEFT JOIN (SELECT file_id, reason AS failure FROM ingest_quarantine WHERE line_no = 0) USING (file_id)
LEFT JOIN readable USING (file_id)
GROUP BY ALL
