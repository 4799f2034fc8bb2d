-- uses: upsert_daily_bars, upsert_valuation
WITH complete AS (
    SELECT ts_code, trade_date, pe_ttm AS own_pe, pb AS own_pb,
        median(pe_ttm) OVER (PARTITION BY trade_date) AS pe_median,
        median(pb) OVER (PARTITION BY trade_date) AS pb_median
    FROM upsert_daily_bars JOIN upsert_valuation USING (ts_code, trade_date)
    WHERE close IS NOT NULL AND volume IS NOT NULL
)
SELECT ts_code, trade_date, coalesce(own_pe, pe_median) AS pe_ttm, coalesce(own_pb, pb_median) AS pb, pe_median,
    pb_median,
    own_pe IS NULL AND pe_median IS NOT NULL AS pe_filled, own_pb IS NULL AND pb_median IS NOT NULL AS pb_filled
FROM complete
