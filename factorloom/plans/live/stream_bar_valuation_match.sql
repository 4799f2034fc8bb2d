-- uses: bar_fetches, ratio_fetches
SELECT b.row_id AS bar_row_id, r.row_id AS valuation_row_id, b.ts_code, b.trade_date, close, pe_ttm, pb
FROM (SELECT DISTINCT * FROM bar_fetches) b
LEFT JOIN (SELECT DISTINCT * FROM ratio_fetches) r
    ON r.ts_code = b.ts_code AND r.trade_date = b.trade_date
        AND abs(epoch_us(r.fetched_at) - epoch_us(b.fetched_at)) <= 86400000000
