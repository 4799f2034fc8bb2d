-- uses: cash_ledger
SELECT portfolio_id, e.signal_date, e.execution_date, period, value AS start_value,
    value * coalesce(sum(weight), 0) AS invested_value,
    lead(1 + coalesce(sum(old_weight * (price / old_price - 1)), 0))
        OVER (PARTITION BY portfolio_id ORDER BY period) AS growth
FROM executions e
JOIN cash_ledger USING (portfolio_id, period)
LEFT JOIN execution_quotes USING (portfolio_id, period)
WHERE rate = 0
GROUP BY 1, 2, 3, 4, 5
