-- uses: clean_panel
SELECT ts_code, trade_date, lag(trade_date) OVER w AS previous_date,
    close / nullif(lag(close) OVER w, 0) - 1 AS simple_return,
    if(close > 0 AND lead(close, 1) OVER w > 0, lead(close, 1) OVER w / close - 1, NULL) AS forward_1,
    if(close > 0 AND lead(close, 5) OVER w > 0, lead(close, 5) OVER w / close - 1, NULL) AS forward_5,
    if(close > 0 AND lead(close, 10) OVER w > 0, lead(close, 10) OVER w / close - 1, NULL) AS forward_10,
    if(close > 0 AND lead(close, 20) OVER w > 0, lead(close, 20) OVER w / close - 1, NULL) AS forward_20,
    lead(trade_date, 5) OVER w AS forward_5_date
FROM clean_panel
WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
