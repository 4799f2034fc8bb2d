-- Each portfolio's dates: those of the benchmark and of its stocks, once all of them have begun.
-- uses: basket_lines, prices, benchmark_closes
WITH feeds AS (
    SELECT portfolio_id, ts_code, trade_date
    FROM (SELECT DISTINCT portfolio_id, ts_code FROM basket_lines) JOIN prices USING (ts_code)
    UNION ALL
    SELECT portfolio_id, NULL, unnest((SELECT list(trade_date) FROM benchmark_closes))
    FROM (SELECT DISTINCT portfolio_id FROM basket_lines)
), starts AS (
    SELECT portfolio_id, max(begins) AS start_date
    FROM (SELECT portfolio_id, min(trade_date) AS begins FROM feeds GROUP BY portfolio_id, ts_code)
    GROUP BY portfolio_id
), dates AS (
    SELECT DISTINCT portfolio_id, trade_date FROM feeds JOIN starts USING (portfolio_id) WHERE trade_date >= start_date
)
SELECT d.*, b.close AS benchmark_close,
    lead(d.trade_date) OVER (PARTITION BY portfolio_id ORDER BY d.trade_date) AS next_date
FROM dates d ASOF JOIN benchmark_closes b ON b.trade_date <= d.trade_date
