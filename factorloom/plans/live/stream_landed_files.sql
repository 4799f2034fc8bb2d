-- uses: scan_bar_files
SELECT s.* EXCLUDE (file_id, line_no), s.file_id
FROM scan_bar_files s
JOIN provider_files f ON f.file_id = s.file_id
QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY fetched_at DESC, s.file_id DESC, line_no DESC) = 1
