-- Every scored row with its limited z-scores, its limited five-row return, and the date on which that was known.
-- uses: composite_scores
SELECT trade_date, ts_code,
    least(greatest(coalesce(standardized_value, 0), -3), 3) AS v,
    least(greatest(coalesce(standardized_momentum, 0), -3), 3) AS m,
    least(greatest(coalesce(standardized_low_vol, 0), -3), 3) AS l,
    if(forward_5 IS NULL, NULL, least(greatest(forward_5, -0.25), 0.25)) AS target, forward_5_date
FROM composite_scores JOIN simple_returns USING (ts_code, trade_date)
