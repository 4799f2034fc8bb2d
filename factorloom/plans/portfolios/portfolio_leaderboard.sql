-- uses: total_returns, rebalance_trades
SELECT r.* EXCLUDE (initial_value, mean_value), coalesce(traded, 0) AS traded_value,
    if(mean_value > 0, traded_value / (2 * mean_value), NULL) AS turnover,
    if(excess_return_pct IS NULL, NULL, rank() OVER (ORDER BY round(excess_return_pct, 4) DESC NULLS LAST)) AS place
FROM total_returns r
LEFT JOIN (SELECT portfolio_id, sum(abs(trade_value)) AS traded FROM rebalance_trades GROUP BY 1) USING (portfolio_id)
