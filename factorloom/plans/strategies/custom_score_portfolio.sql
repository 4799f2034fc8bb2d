-- uses: composite_scores, rebalance_dates
WITH scored AS (
    SELECT trade_date, ts_code,
        0.4 * standardized_value + 0.3 * standardized_momentum + 0.2 * standardized_low_vol + 0.1 * if(
            min(1 / pb) OVER w = max(1 / pb) OVER w, 0, (1 / pb - avg(1 / pb) OVER w) / stddev_samp(1 / pb) OVER w
        ) AS score
    FROM composite_scores JOIN clean_panel USING (ts_code, trade_date) JOIN rebalance_dates USING (trade_date)
    WINDOW w AS (PARTITION BY trade_date)
)
SELECT *, 0.2::DOUBLE AS weight
FROM scored
WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY score DESC, ts_code) <= 5
