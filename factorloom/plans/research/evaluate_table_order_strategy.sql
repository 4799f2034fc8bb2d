-- uses: volatility_scope_holdings, evaluate_portfolio
WITH portfolio_targets AS (
    SELECT ts_code, trade_date, 0.2::DOUBLE AS weight, 0 AS portfolio_id, 0 AS row_id
    FROM volatility_scope_holdings
    WHERE status <> 'stock_only'
)
SELECT c.* EXCLUDE (portfolio_id), usual.nav AS per_stock_nav
FROM (${evaluate_target_portfolios}) c LEFT JOIN evaluate_portfolio usual USING (trade_date)
