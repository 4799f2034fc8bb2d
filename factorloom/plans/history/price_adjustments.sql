-- uses: bar_fetches
WITH rescaled AS (
    SELECT *, lag(close) OVER w AS old_close
    FROM (SELECT DISTINCT * FROM bar_fetches)
    WINDOW w AS (PARTITION BY ts_code, trade_date ORDER BY fetched_at, row_id)
    QUALIFY volume = lag(volume) OVER w AND amount = lag(amount) OVER w AND close > 0 AND old_close > 0
        AND (close > old_close AND high > lag(high) OVER w OR close < old_close AND high < lag(high) OVER w)
)
SELECT ts_code, fetched_at::DATE AS adjusted_on, count(*) AS bars, min(trade_date) AS first_date,
    max(trade_date) AS last_date, sum(close) / sum(old_close) AS price_factor,
    if(count(*) >= 3, 'adjustment', 'uncertain') AS kind
FROM rescaled
GROUP BY 1, 2
