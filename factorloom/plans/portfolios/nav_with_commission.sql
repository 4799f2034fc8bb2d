-- uses: daily_accounts
SELECT portfolio_id, trade_date, max(nav) FILTER (rate = 0) AS gross_nav, max(nav) FILTER (rate > 0) AS net_nav,
    max(fees) AS fees_paid
FROM daily_accounts
GROUP BY portfolio_id, trade_date
