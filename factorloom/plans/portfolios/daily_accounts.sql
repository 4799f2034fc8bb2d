-- Every calendar date with the ledger entry in force, and a row for each position or a single one without any.
-- uses: cash_ledger
WITH days AS (
    SELECT c.portfolio_id, trade_date, benchmark_close, coalesce(period, 0) AS period
    FROM portfolio_calendars c
    ASOF LEFT JOIN executions e ON e.portfolio_id = c.portfolio_id AND execution_date <= trade_date
), positions AS (
    SELECT days.*, rate, cash, fees, ts_code, signal_date, value * weight / price AS shares
    FROM days
    JOIN cash_ledger USING (portfolio_id, period)
    LEFT JOIN (FROM execution_quotes WHERE weight <> 0) USING (portfolio_id, period)
)
SELECT o.*, p.close AS mark,
    cash + coalesce(sum(shares * p.close) OVER (PARTITION BY portfolio_id, rate, o.trade_date), 0) AS nav
FROM positions o ASOF LEFT JOIN prices p ON p.ts_code = o.ts_code AND p.trade_date <= o.trade_date
