-- uses: stream_landed_files, ingest_constituents
SELECT * EXCLUDE (file_id)
FROM stream_landed_files
WHERE ts_code IN (SELECT code FROM ingest_constituents) AND trade_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
