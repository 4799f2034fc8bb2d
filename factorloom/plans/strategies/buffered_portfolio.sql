-- uses: score_ranks, rebalance_dates
WITH RECURSIVE ranked AS (
    FROM score_ranks JOIN rebalance_dates USING (trade_date)
), held AS (
    SELECT period, trade_date, ts_code, place, trade_date AS held_since FROM ranked WHERE period = 1 AND place <= 5
    UNION ALL
    SELECT r.period, r.trade_date, r.ts_code, r.place, coalesce(h.held_since, r.trade_date)
    FROM ranked r LEFT JOIN held h ON h.ts_code = r.ts_code AND r.place <= 10
    WHERE r.period = (SELECT max(period) + 1 FROM held)
    QUALIFY row_number() OVER (ORDER BY h.ts_code IS NULL, r.place) <= 5
)
SELECT trade_date, ts_code, place AS score_rank, 0.2::DOUBLE AS weight, held_since FROM held
