-- uses: factor_table
WITH stock_daily AS (
    FROM stock_daily WHERE fetched_at < TIMESTAMP '2025-05-01'
), valuation AS (
    FROM valuation WHERE fetched_at < TIMESTAMP '2025-05-01'
), earlier AS (
    ${factor_table}
)
SELECT ts_code, trade_date,
    CASE WHEN e.value IS NULL THEN 'inserted' WHEN f.value IS NULL THEN 'deleted' ELSE 'updated' END AS action,
    f.value, f.momentum, f.low_vol
FROM earlier e FULL JOIN factor_table f USING (ts_code, trade_date)
WHERE action <> 'updated'
    OR greatest(abs(f.value - e.value), abs(f.momentum - e.momentum), abs(f.low_vol - e.low_vol)) > 1e-9
