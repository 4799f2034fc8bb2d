-- uses: basket_lines
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS basket FROM basket_lines
), held AS (
    SELECT *, basket - row_number() OVER (PARTITION BY portfolio_id, ts_code ORDER BY basket) AS run
    FROM numbered WHERE weight <> 0
), runs AS (
    SELECT portfolio_id, ts_code, max(basket) + 1 AS basket, max(trade_date) AS previous_date,
        arg_max(weight, trade_date) AS previous_weight, min(trade_date) AS held_since
    FROM held
    GROUP BY portfolio_id, ts_code, run
)
SELECT portfolio_id, trade_date, ts_code, previous_date, previous_weight, held_since
FROM runs JOIN (SELECT DISTINCT portfolio_id, basket, trade_date FROM numbered) USING (portfolio_id, basket)
