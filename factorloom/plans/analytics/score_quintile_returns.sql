-- uses: score_ranks
WITH placed AS (
    SELECT trade_date, composite_score, forward_5, avg(forward_5) OVER w AS market_return,
        (1 + 5 * (place - 1) // count(*) OVER w)::INT AS quintile
    FROM score_ranks JOIN simple_returns USING (ts_code, trade_date)
    WINDOW w AS (PARTITION BY trade_date)
    QUALIFY count(*) OVER w >= 5
)
SELECT trade_date, quintile, count(*) AS stocks, avg(composite_score) AS mean_score, count(forward_5) AS with_return,
    avg(forward_5) AS mean_return, avg(forward_5) - max(market_return) AS excess_return
FROM placed
GROUP BY trade_date, quintile
