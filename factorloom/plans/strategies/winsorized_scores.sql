-- uses: factor_table
WITH tails AS (
    SELECT trade_date,
        percentile_cont([0.01, 0.99]) WITHIN GROUP (ORDER BY value) AS v,
        percentile_cont([0.01, 0.99]) WITHIN GROUP (ORDER BY momentum) AS m,
        percentile_cont([0.01, 0.99]) WITHIN GROUP (ORDER BY low_vol) AS l
    FROM factor_table
    GROUP BY trade_date
), candidates AS (
    SELECT trade_date, ts_code, 0 AS peer_group, least(greatest(value, v[1]), v[2]) AS value,
        least(greatest(momentum, m[1]), m[2]) AS momentum, least(greatest(low_vol, l[1]), l[2]) AS low_vol
    FROM factor_table JOIN tails USING (trade_date)
)
SELECT trade_date, ts_code, value AS clipped_value, momentum AS clipped_momentum, low_vol AS clipped_low_vol,
    score AS robust_score
FROM (${peer_scores})
