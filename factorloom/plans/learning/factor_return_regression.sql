-- uses: composite_scores
WITH pairs AS (
    SELECT trade_date, standardized_value AS v, standardized_momentum AS m, standardized_low_vol AS l, forward_5 AS r
    FROM composite_scores JOIN simple_returns USING (ts_code, trade_date)
    WHERE v + m + l + r IS NOT NULL
)
FROM (${daily_regressions})
