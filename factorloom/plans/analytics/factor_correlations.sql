-- uses: rebalance_dates
WITH exposures AS (
    FROM (UNPIVOT factor_table ON value, momentum, low_vol INTO NAME factor VALUE x)
    JOIN rebalance_dates USING (trade_date)
)
SELECT a.trade_date, a.period - b.period AS periods_back, a.factor AS factor_a, b.factor AS factor_b,
    count(*) AS stocks,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM (SELECT *, unnest([period, period - 1]) AS compared FROM exposures) a
JOIN exposures b ON a.ts_code = b.ts_code AND b.period = compared
GROUP BY 1, 2, 3, 4
HAVING stocks >= 3
