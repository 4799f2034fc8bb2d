-- uses: simple_returns
WITH usable AS (
    SELECT ts_code, trade_date, industry, simple_return AS r
    FROM simple_returns JOIN stock_profile USING (ts_code)
    WHERE simple_return BETWEEN -0.25 AND 0.25
)
SELECT a.ts_code AS code_a, b.ts_code AS code_b, industry, count(*) AS common_days, corr(a.r, b.r) AS correlation
FROM usable a JOIN usable b USING (industry, trade_date)
WHERE a.ts_code < b.ts_code
GROUP BY 1, 2, 3
HAVING common_days >= 120 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND correlation >= 0.7
