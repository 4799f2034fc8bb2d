-- Z-scores and their sum for a table named candidates, within each of its dates and peer groups.
SELECT *, coalesce(z_value, 0) + coalesce(z_momentum, 0) + coalesce(z_low_vol, 0) AS score
FROM (
    SELECT *, count(*) OVER w AS peers,
        CASE WHEN peers = 1 THEN NULL WHEN min(value) OVER w = max(value) OVER w THEN 0
            ELSE (value - avg(value) OVER w) / stddev_samp(value) OVER w END AS z_value,
        CASE WHEN peers = 1 THEN NULL WHEN min(momentum) OVER w = max(momentum) OVER w THEN 0
            ELSE (momentum - avg(momentum) OVER w) / stddev_samp(momentum) OVER w END AS z_momentum,
        CASE WHEN peers = 1 THEN NULL WHEN min(low_vol) OVER w = max(low_vol) OVER w THEN 0
            ELSE (low_vol - avg(low_vol) OVER w) / stddev_samp(low_vol) OVER w END AS z_low_vol
    FROM candidates
    WINDOW w AS (PARTITION BY trade_date, peer_group)
)
