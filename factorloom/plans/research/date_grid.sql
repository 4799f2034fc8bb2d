-- uses: factor_table
WITH grid AS (
    SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 3 DAYS))::DATE AS trade_date
    FROM factor_table
)
SELECT trade_date, count(ts_code) AS candidates, strftime(trade_date, '%Y-%m-%d') AS date_text
FROM grid LEFT JOIN factor_table USING (trade_date)
GROUP BY trade_date
