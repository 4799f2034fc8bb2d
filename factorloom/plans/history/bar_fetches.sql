-- Every fetched bar, with its code padded and its unknown numbers as null.
SELECT lpad(ts_code, greatest(length(ts_code), 6)::INT, '0') AS ts_code, ts_code AS stored_code, trade_date,
    if(isfinite(open), open, NULL) AS open,
    if(isfinite(close), close, NULL) AS close,
    if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low,
    volume,
    if(isfinite(amount), amount, NULL) AS amount,
    if(isfinite(amplitude), amplitude, NULL) AS amplitude,
    if(isfinite(pct_change), pct_change, NULL) AS pct_change,
    if(isfinite(change), change, NULL) AS change,
    if(isfinite(turnover), turnover, NULL) AS turnover,
    row_id, fetched_at
FROM stock_daily
