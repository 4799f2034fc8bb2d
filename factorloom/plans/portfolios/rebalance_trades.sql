-- uses: cash_ledger
WITH worth AS (
    SELECT *, lag(value) OVER (PARTITION BY portfolio_id ORDER BY period) AS old_value FROM cash_ledger WHERE rate = 0
)
SELECT portfolio_id, execution_date, ts_code,
    CASE WHEN weight <> 0 AND old_weight <> 0 THEN 'resize' WHEN weight <> 0 THEN 'enter' ELSE 'exit' END AS action,
    price AS execution_price, coalesce(old_value * old_weight / old_price * price, 0) AS current_value,
    coalesce(value * weight, 0) AS target_value, target_value - current_value AS trade_value
FROM execution_quotes JOIN worth USING (portfolio_id, period)
WHERE weight <> 0 OR old_weight <> 0
