-- uses: walk_forward_factor_weights, rebalance_dates
SELECT trade_date, ts_code,
    if(month_start IS NULL, v + m + l, v * value_weight + m * momentum_weight + l * low_vol_weight) AS score,
    0.2::DOUBLE AS weight, month_start IS NOT NULL AS learned
FROM learning_examples
JOIN rebalance_dates USING (trade_date)
LEFT JOIN walk_forward_factor_weights ON month_start = date_trunc('month', trade_date)
QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY score DESC, ts_code) <= 5
