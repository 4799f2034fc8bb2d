-- uses: rebalance_dates, latest_member_lists
WITH candidates AS (
    SELECT f.*, index_code AS peer_group
    FROM factor_table f JOIN rebalance_dates USING (trade_date) JOIN latest_member_lists ON code = ts_code
)
SELECT peer_group AS index_code, trade_date, ts_code, score, 0.2::DOUBLE AS weight
FROM (${peer_scores})
QUALIFY row_number() OVER (PARTITION BY peer_group, trade_date ORDER BY score DESC, ts_code) <= 5
