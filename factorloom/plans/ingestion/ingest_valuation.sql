-- uses: landed_values, ingest_constituents
SELECT file_code AS ts_code, trade_date,
    numbers[list_position(header, 'pe_ttm')] AS pe_ttm, numbers[list_position(header, 'pb')] AS pb
FROM landed_values
WHERE feed = 'valuation' AND file_code IN (SELECT code FROM ingest_constituents)
    AND trade_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY file_code, trade_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
