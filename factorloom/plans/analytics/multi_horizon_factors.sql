-- uses: simple_returns
WITH spans AS (
    SELECT ts_code, trade_date, horizon, close / nullif(lag(close, horizon) OVER w, 0) AS ratio,
        if(count(simple_return) OVER recent = horizon, 0 - stddev_samp(simple_return) OVER recent, NULL) AS low_vol
    FROM (SELECT *, unnest([5, 10, 20, 60, 120]) AS horizon
        FROM clean_panel JOIN simple_returns USING (ts_code, trade_date))
    WINDOW w AS (PARTITION BY ts_code, horizon ORDER BY trade_date), recent AS (w ROWS horizon - 1 PRECEDING)
    QUALIFY row_number() OVER w > horizon
)
SELECT ts_code, trade_date, horizon, ln(if(ratio > 0, ratio, NULL)) AS momentum, low_vol FROM spans
