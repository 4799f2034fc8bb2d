-- The winning line of every portfolio, date and padded code, with an unknown weight as 0.
WITH lines AS (
    SELECT row_id, portfolio_id, trade_date, lpad(ts_code, greatest(length(ts_code), 6)::INT, '0') AS ts_code,
        if(isfinite(weight), weight, 0) AS weight
    FROM portfolio_targets
)
SELECT * EXCLUDE (row_id) FROM lines QUALIFY row_id = max(row_id) OVER (PARTITION BY portfolio_id, trade_date, ts_code)
