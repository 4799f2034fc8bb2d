-- uses: landed_lines
WITH rejected AS (
    SELECT file_id, feed,
        CASE WHEN bool_and(raw_line = '') THEN 'empty_file'
            WHEN bool_and(date_at IS NULL OR (feed = 'bars' AND code_at IS NULL)) THEN 'bad_header' END AS reason
    FROM landed_lines
    GROUP BY file_id, feed
    HAVING reason IS NOT NULL
)
SELECT file_id, 0 AS line_no, feed, reason, NULL::VARCHAR AS raw_line FROM rejected
UNION ALL
SELECT file_id, line_no, feed,
    CASE WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN trade_date IS NULL THEN 'bad_date'
        WHEN feed = 'bars' AND code = '' THEN 'no_code' END AS reason,
    raw_line
FROM landed_lines
WHERE line_no > 1 AND raw_line <> '' AND reason IS NOT NULL AND file_id NOT IN (SELECT file_id FROM rejected)
