-- uses: executions
SELECT c.portfolio_id, trade_date, benchmark_close, signal_date
FROM portfolio_calendars c LEFT JOIN executions e ON e.portfolio_id = c.portfolio_id AND execution_date = trade_date
