-- uses: clean_panel
SELECT ts_code, trade_date,
    CASE WHEN b.row_id IS NULL THEN 'no_bar'
        WHEN r.fetched_at IS NULL THEN 'no_valuation'
        WHEN b.close IS NULL THEN 'no_close'
        WHEN b.volume IS NULL THEN 'no_volume'
        WHEN f.pe_ttm IS NULL THEN 'pe_unknown'
        WHEN f.pe_ttm <= 0 OR f.pe_ttm >= 100 THEN 'pe_out_of_range'
        WHEN f.pb IS NULL THEN 'pb_unknown'
        ELSE 'pb_out_of_range' END AS reason,
    b.close, r.pe_ttm, r.pb
FROM upsert_daily_bars b
FULL JOIN upsert_valuation r USING (ts_code, trade_date)
LEFT JOIN impute_daily_median f USING (ts_code, trade_date)
ANTI JOIN clean_panel USING (ts_code, trade_date)
