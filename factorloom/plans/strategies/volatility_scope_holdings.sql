-- uses: build_portfolio, table_order_factors
WITH candidates AS (
    SELECT *, 0 AS peer_group FROM table_order_factors QUALIFY (trade_date - min(trade_date) OVER ()) % 3 = 0
), by_table AS (
    FROM (${peer_scores}) QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY score DESC, ts_code) <= 5
)
SELECT trade_date, ts_code,
    CASE WHEN weight IS NULL THEN 'table_only' WHEN score IS NULL THEN 'stock_only' ELSE 'both' END AS status
FROM by_table FULL JOIN build_portfolio USING (trade_date, ts_code)
