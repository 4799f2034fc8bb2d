-- uses: rebalance_trades
SELECT t.ts_code, execution_date AS trade_date, count(*) AS portfolios,
    coalesce(sum(trade_value) FILTER (trade_value > 0), 0) AS bought,
    coalesce(sum(-trade_value) FILTER (trade_value < 0), 0) AS sold,
    sum(trade_value) AS net_value, abs(net_value) / max(amount) AS participation
FROM rebalance_trades t
LEFT JOIN upsert_daily_bars c ON c.ts_code = t.ts_code AND c.trade_date = execution_date AND amount > 0
GROUP BY 1, 2
