-- uses: factor_table
WITH candidates AS (SELECT *, 0 AS peer_group FROM factor_table)
SELECT trade_date, ts_code, z_value AS standardized_value, z_momentum AS standardized_momentum,
    z_low_vol AS standardized_low_vol, score AS composite_score
FROM (${peer_scores})
