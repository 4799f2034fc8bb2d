-- uses: factor_table
WITH exposures AS (
    UNPIVOT factor_table ON value, momentum, low_vol INTO NAME factor VALUE exposure
), outcomes AS (
    SELECT ts_code, trade_date, unnest([1, 5, 10, 20]) AS horizon,
        unnest([forward_1, forward_5, forward_10, forward_20]) AS outcome
    FROM simple_returns
), pairs AS (
    SELECT trade_date, factor, horizon, round(exposure, 10) AS x, round(outcome, 10) AS y
    FROM exposures JOIN outcomes USING (ts_code, trade_date)
    WHERE outcome IS NOT NULL
), ranks AS (
    -- The rank from below less the rank from above is a linear function of the mean rank of a tie.
    SELECT trade_date, factor, horizon,
        rank() OVER (w ORDER BY x) - rank() OVER (w ORDER BY x DESC) AS x_rank,
        rank() OVER (w ORDER BY y) - rank() OVER (w ORDER BY y DESC) AS y_rank
    FROM pairs
    WINDOW w AS (PARTITION BY trade_date, factor, horizon)
)
SELECT trade_date, factor, horizon, count(*) AS stocks,
    if(max(x_rank) > 0 AND max(y_rank) > 0, corr(x_rank, y_rank), NULL) AS rank_ic
FROM ranks
GROUP BY 1, 2, 3
HAVING stocks >= 3
