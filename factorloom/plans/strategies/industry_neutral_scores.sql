-- uses: factor_table
WITH candidates AS (SELECT *, industry AS peer_group FROM factor_table LEFT JOIN stock_profile USING (ts_code))
SELECT trade_date, ts_code, industry, peers, z_value AS neutral_value, z_momentum AS neutral_momentum,
    z_low_vol AS neutral_low_vol, score AS neutral_score
FROM (${peer_scores})
