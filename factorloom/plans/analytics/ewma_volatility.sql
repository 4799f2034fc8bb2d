-- uses: simple_returns
SELECT ts_code, trade_date,
    sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS ewma_vol,
    len(squares) AS observations
FROM (
    SELECT *, list(simple_return ^ 2) OVER (PARTITION BY ts_code ORDER BY trade_date) AS squares
    FROM simple_returns
    WHERE simple_return IS NOT NULL
)
