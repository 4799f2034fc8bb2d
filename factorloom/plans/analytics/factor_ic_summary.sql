-- uses: factor_rank_ic
SELECT factor, horizon, count(*) AS dates, avg(rank_ic) AS mean_ic, stddev_samp(rank_ic) AS std_ic,
    if(std_ic >= 1e-12, mean_ic / std_ic, NULL) AS ic_ratio, avg((rank_ic > 1e-9)::INT) AS hit_rate
FROM factor_rank_ic
WHERE rank_ic IS NOT NULL
GROUP BY factor, horizon
