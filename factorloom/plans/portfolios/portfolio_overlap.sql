-- uses: basket_lines
WITH sets AS (SELECT portfolio_id, list(DISTINCT ts_code) AS codes FROM basket_lines WHERE weight > 0 GROUP BY 1)
SELECT a.portfolio_id AS portfolio_a, b.portfolio_id AS portfolio_b,
    len(list_intersect(a.codes, b.codes)) AS shared_stocks,
    len(a.codes) + len(b.codes) - shared_stocks AS all_stocks, shared_stocks / all_stocks AS overlap
FROM sets a JOIN sets b ON a.portfolio_id < b.portfolio_id
WHERE overlap >= 0.5
