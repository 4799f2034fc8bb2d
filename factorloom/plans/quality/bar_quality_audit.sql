-- uses: upsert_daily_bars
SELECT ts_code, trade_date, 'incomplete' AS rule, row_id FROM upsert_daily_bars
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
UNION ALL SELECT ts_code, trade_date, 'nonpositive_price', row_id FROM upsert_daily_bars
WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL SELECT ts_code, trade_date, 'bad_range', row_id FROM upsert_daily_bars
WHERE low > high OR open > high OR close > high OR open < low OR close < low
UNION ALL SELECT ts_code, trade_date, 'negative_quantity', row_id FROM upsert_daily_bars
WHERE volume < 0 OR amount < 0 OR turnover < 0
UNION ALL SELECT ts_code, trade_date, 'zero_turnover', row_id FROM upsert_daily_bars
WHERE turnover = 0 AND volume > 0
