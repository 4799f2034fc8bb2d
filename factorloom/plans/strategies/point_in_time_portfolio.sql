-- uses: rebalance_dates, ingest_constituents
WITH lists AS (
    FROM member_lists WHERE index_code = '000300'
), dates AS (
    SELECT trade_date, max(snapshot_date) AS snapshot_date
    FROM rebalance_dates JOIN lists ON snapshot_date <= trade_date
    GROUP BY trade_date
), candidates AS (
    SELECT f.*, snapshot_date, 0 AS peer_group
    FROM dates JOIN lists USING (snapshot_date)
    JOIN factor_table f ON f.trade_date = dates.trade_date AND ts_code = code
)
SELECT trade_date, ts_code, snapshot_date, score, 0.2::DOUBLE AS weight,
    ts_code IN (SELECT code FROM ingest_constituents) AS still_member
FROM (${peer_scores})
QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY score DESC, ts_code) <= 5
