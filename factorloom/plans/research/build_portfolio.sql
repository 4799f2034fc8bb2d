-- uses: score_ranks, rebalance_dates
SELECT ts_code, trade_date, 0.2::DOUBLE AS weight
FROM score_ranks JOIN rebalance_dates USING (trade_date) WHERE place <= 5
