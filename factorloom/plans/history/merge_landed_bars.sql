-- uses: upsert_daily_bars, stream_landed_files
WITH stored AS (
    SELECT ts_code, trade_date, fetched_at AS stored_at,
        struct_pack(open, close, high, low, volume, amount, amplitude, pct_change, change, turnover) AS held
    FROM upsert_daily_bars
), incoming AS (
    SELECT ts_code, trade_date, fetched_at AS landed_at,
        struct_pack(open, close, high, low, volume, amount, amplitude, pct_change, change, turnover) AS landed
    FROM stream_landed_files JOIN provider_files USING (file_id)
), compared AS (
    SELECT *, CASE WHEN stored_at IS NULL THEN 'inserted'
        WHEN landed_at >= stored_at AND landed IS DISTINCT FROM held THEN 'updated' ELSE 'kept' END AS action
    FROM stored FULL JOIN incoming USING (ts_code, trade_date)
)
SELECT ts_code, trade_date, unnest(if(action = 'kept', held, landed)), action FROM compared
