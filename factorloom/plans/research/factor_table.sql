-- uses: factor_inputs
SELECT trade_date, ts_code, value, momentum, 0 - list_stddev_samp(list(simple_return) OVER w) AS low_vol
FROM factor_inputs
WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date ROWS 9 PRECEDING)
QUALIFY momentum IS NOT NULL AND count(simple_return) OVER w = 10
