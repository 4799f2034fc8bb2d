-- uses: evaluate_portfolio
WITH outputs AS (
    SELECT 'clean_panel' AS stage, ts_code, trade_date FROM clean_panel
    UNION ALL SELECT 'factor_table', ts_code, trade_date FROM factor_table
    UNION ALL SELECT 'rebalance_dates', NULL, trade_date FROM rebalance_dates
    UNION ALL SELECT 'build_portfolio', ts_code, trade_date FROM build_portfolio
    UNION ALL SELECT 'evaluate_portfolio', NULL, trade_date FROM evaluate_portfolio
    UNION ALL SELECT 'evaluate_portfolio', NULL, NULL
)
SELECT stage, count(trade_date) AS row_count, count(DISTINCT trade_date) AS dates,
    nullif(count(DISTINCT ts_code), 0) AS stocks, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM outputs
GROUP BY stage
