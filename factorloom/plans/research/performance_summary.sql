-- uses: build_portfolio
WITH portfolio_targets AS (SELECT *, 0 AS portfolio_id, 0 AS row_id FROM build_portfolio)
SELECT * EXCLUDE (portfolio_id, mean_value),
    format('{:,.2f}', initial_value) AS initial_text, format('{:,.2f}', final_value) AS final_text,
    format('{:.2f}%', return_pct) AS return_text, format('{:.2f}%', benchmark_return_pct) AS benchmark_text,
    format('{:.2f}%', excess_return_pct) AS excess_text
FROM (${total_returns})
