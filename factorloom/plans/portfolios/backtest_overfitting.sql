-- uses: curve_steps
WITH dates AS (
    SELECT trade_date, 16 * (row_number() OVER (ORDER BY trade_date) - 1) // count(*) OVER () AS block
    FROM (SELECT DISTINCT trade_date FROM curve_steps WHERE counts)
), totals AS (
    SELECT portfolio_id, block, sum(r - b) AS total, count(*) AS n
    FROM curve_steps JOIN dates USING (trade_date)
    WHERE counts
    GROUP BY ALL
), halves AS (
    SELECT *, (split_id >> block) & 1 = 1 AS trains
    FROM totals, (SELECT range::INT AS split_id FROM range(65536) WHERE bit_count(range) = 8)
), means AS (
    SELECT split_id, portfolio_id, sum(total) FILTER (trains) / sum(n) FILTER (trains) AS train_excess,
        sum(total) FILTER (NOT trains) / sum(n) FILTER (NOT trains) AS test_excess
    FROM halves
    GROUP BY ALL
    HAVING sum(n) FILTER (trains) >= 20 AND sum(n) FILTER (NOT trains) >= 20
)
SELECT split_id, count(*) OVER (PARTITION BY split_id) AS candidates, portfolio_id AS winner_id, train_excess,
    test_excess, rank() OVER (PARTITION BY split_id ORDER BY round(test_excess, 10) DESC) AS test_place,
    test_place > (candidates + 1) / 2 AS overfit
FROM means
QUALIFY row_number() OVER (PARTITION BY split_id ORDER BY round(train_excess, 10) DESC, portfolio_id) = 1
