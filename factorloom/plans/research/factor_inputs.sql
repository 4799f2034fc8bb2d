-- Value, momentum and return of every clean row, before any row is dropped for an undefined factor.
-- uses: simple_returns
WITH ratios AS (
    SELECT *, close / nullif(lag(close, 10) OVER (PARTITION BY ts_code ORDER BY trade_date), 0) AS ratio
    FROM clean_panel
)
SELECT trade_date, ts_code, 1 / pe_ttm AS value, ln(if(ratio > 0, ratio, NULL)) AS momentum, simple_return
FROM ratios JOIN simple_returns USING (ts_code, trade_date)
