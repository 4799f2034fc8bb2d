-- uses: composite_scores, rebalance_dates
SELECT f.*, composite_score
FROM factor_table f JOIN composite_scores USING (trade_date, ts_code) JOIN rebalance_dates USING (trade_date)
