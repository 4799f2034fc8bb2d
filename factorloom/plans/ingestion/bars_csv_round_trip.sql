-- uses: bar_fetches
SELECT stored_code AS ts_code, * EXCLUDE (ts_code, stored_code, row_id, fetched_at) FROM bar_fetches
