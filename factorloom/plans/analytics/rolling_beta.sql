-- uses: simple_returns, benchmark_closes
WITH steps AS (
    SELECT ts_code, s.trade_date, simple_return AS r, ending.close / beginning.close - 1 AS b
    FROM simple_returns s
    ASOF JOIN benchmark_closes ending ON ending.trade_date <= s.trade_date
    ASOF JOIN benchmark_closes beginning ON beginning.trade_date <= s.previous_date
    WHERE simple_return IS NOT NULL AND ending.close > 0 AND beginning.close > 0
), fits AS (
    SELECT ts_code, trade_date, if(min(b) OVER w < max(b) OVER w, regr_slope(r, b) OVER w, NULL) AS beta,
        avg(r) OVER w - beta * avg(b) OVER w AS alpha, list({'r': r, 'b': b}) OVER w AS points
    FROM steps
    WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date ROWS 59 PRECEDING)
    QUALIFY count(*) OVER w = 60
)
SELECT ts_code, trade_date, beta, alpha,
    sqrt(list_sum([(p.r - alpha - beta * p.b) ^ 2 FOR p IN points]) / 58) AS residual_vol
FROM fits
