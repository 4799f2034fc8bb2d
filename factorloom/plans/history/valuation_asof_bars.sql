-- uses: upsert_daily_bars, upsert_valuation
SELECT b.ts_code, b.trade_date, e.pe_ttm, e.trade_date AS pe_date, k.pb, k.trade_date AS pb_date
FROM upsert_daily_bars b
ASOF LEFT JOIN (FROM upsert_valuation WHERE pe_ttm IS NOT NULL) e
    ON e.ts_code = b.ts_code AND e.trade_date <= b.trade_date
ASOF LEFT JOIN (FROM upsert_valuation WHERE pb IS NOT NULL) k ON k.ts_code = b.ts_code AND k.trade_date <= b.trade_date
