-- uses: build_portfolio
WITH portfolio_targets AS (SELECT *, 0 AS portfolio_id, 0 AS row_id FROM build_portfolio)
SELECT * EXCLUDE (portfolio_id) FROM (${evaluate_target_portfolios})
