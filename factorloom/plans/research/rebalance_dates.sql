-- uses: factor_table
WITH dates AS (
    SELECT trade_date, count(*) AS candidates, min(trade_date) OVER () AS first_date,
        max(trade_date) OVER () AS last_date
    FROM factor_table
    GROUP BY trade_date
)
SELECT trade_date, (row_number() OVER (ORDER BY trade_date))::INT AS period, candidates, first_date, last_date
FROM dates
WHERE (trade_date - first_date) % 3 = 0
