-- uses: ingest_daily_bars, ingest_valuation
WITH stock_daily AS (
    SELECT *, 0 AS row_id, TIMESTAMP '2025-07-01' AS fetched_at FROM ingest_daily_bars
), valuation AS (
    SELECT *, 0 AS row_id, TIMESTAMP '2025-07-01' AS fetched_at FROM ingest_valuation
), winners AS (
    SELECT feed, if(feed = 'bars', lpad(code, greatest(length(code), 6)::INT, '0'), file_code) AS ts_code, trade_date,
        if(feed = 'bars',
            ['日期', '股票代码', '开盘', '收盘', '最高', '最低', '成交量', '成交额', '振幅', '涨跌幅', '涨跌额', '换手率'],
            ['trade_date', 'pe_ttm', 'pb']) || ['', 'ts_code'] AS declared, header, fields
    FROM landed_values
    WHERE feed = 'valuation' OR feed = 'bars' AND code <> ''
    QUALIFY row_number() OVER (
        PARTITION BY feed, ts_code, trade_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
), extras AS (
    SELECT feed, ts_code, trade_date, map_from_entries([
        (name, fields[list_position(header, name)]) FOR name IN list_sort(list_distinct(header))
        IF NOT list_contains(declared, name) AND fields[list_position(header, name)] <> '']) AS extras
    FROM winners
)
SELECT ts_code, trade_date, close, pe_ttm, pb, market_cap, b.extras AS bar_extras, r.extras AS ratio_extras
FROM (${clean_panel})
JOIN (FROM extras WHERE feed = 'bars') b USING (ts_code, trade_date)
JOIN (FROM extras WHERE feed = 'valuation') r USING (ts_code, trade_date)
