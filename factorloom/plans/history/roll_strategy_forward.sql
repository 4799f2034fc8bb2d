-- uses: merge_landed_bars, upsert_valuation, build_portfolio
WITH stock_daily AS (
    SELECT * EXCLUDE (action), 0 AS row_id, TIMESTAMP '2025-07-01' AS fetched_at FROM merge_landed_bars
), valuation AS (
    SELECT ts_code, trade_date, pe_ttm, pb, fetched_at, 0 AS row_id FROM upsert_valuation
    UNION ALL
    SELECT file_code, trade_date, numbers[list_position(header, 'pe_ttm')], numbers[list_position(header, 'pb')],
        fetched_at, row_number() OVER (ORDER BY file_id, line_no)
    FROM landed_values
    WHERE feed = 'valuation'
), picks AS (
    FROM (${score_ranks}) QUALIFY place <= 5 AND (trade_date - min(trade_date) OVER ()) % 3 = 0
)
SELECT trade_date, ts_code,
    CASE WHEN place IS NULL THEN 'removed' WHEN old.weight IS NULL THEN 'added' ELSE 'kept' END AS action,
    composite_score AS score, if(place IS NULL, NULL, 0.2::DOUBLE) AS weight
FROM picks FULL JOIN build_portfolio old USING (trade_date, ts_code)
