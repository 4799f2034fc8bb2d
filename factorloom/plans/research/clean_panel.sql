-- uses: impute_daily_median
SELECT b.* EXCLUDE (row_id, fetched_at), pe_ttm, pb, close * volume / nullif(turnover, 0) * 100 AS market_cap
FROM upsert_daily_bars b JOIN impute_daily_median USING (ts_code, trade_date)
WHERE pe_ttm > 0 AND pe_ttm < 100 AND pb > 0 AND pb < 20
