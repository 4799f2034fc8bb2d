-- uses: bar_fetches, ratio_fetches
SELECT ts_code, trade_date, b.row_id AS bar_row_id, r.row_id AS valuation_row_id, close, volume, pe_ttm, pb
FROM bar_fetches b JOIN ratio_fetches r USING (ts_code, trade_date)
