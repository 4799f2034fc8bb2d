-- uses: daily_accounts
SELECT portfolio_id, trade_date, ts_code, signal_date, shares, mark, shares * mark AS market_value,
    shares * mark / nullif(nav, 0) AS drifted_weight
FROM daily_accounts
WHERE rate = 0 AND ts_code IS NOT NULL
