-- Every fetch of ratios, with its code padded and its unknown numbers as null.
SELECT lpad(ts_code, greatest(length(ts_code), 6)::INT, '0') AS ts_code, trade_date,
    if(isfinite(pe_ttm), pe_ttm, NULL) AS pe_ttm, if(isfinite(pb), pb, NULL) AS pb, row_id, fetched_at
FROM valuation
