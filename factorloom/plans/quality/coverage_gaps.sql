-- uses: bar_fetches
WITH days AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day
    FROM (SELECT DISTINCT trade_date FROM index_daily WHERE index_symbol = 'sh000300')
), lives AS (
    SELECT ts_code, min(trade_date) AS listed, max(trade_date) AS ended FROM bar_fetches GROUP BY ts_code
), lacking AS (
    SELECT ts_code, trade_date, day - row_number() OVER (PARTITION BY ts_code ORDER BY day) AS run
    FROM lives
    JOIN days ON trade_date BETWEEN listed AND ended
    ANTI JOIN bar_fetches USING (ts_code, trade_date)
)
SELECT ts_code, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM lacking
GROUP BY ts_code, run
