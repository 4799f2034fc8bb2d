-- uses: ratio_fetches
WITH ends AS (
    SELECT ts_code, trade_date, pe_ttm, pb, fetched_at,
        first_value(pe_ttm) OVER fetches AS first_pe_ttm, first_value(pb) OVER fetches AS first_pb
    FROM ratio_fetches
    WINDOW fetches AS (PARTITION BY ts_code, trade_date ORDER BY fetched_at, row_id)
    QUALIFY lead(row_id) OVER fetches IS NULL
)
SELECT *, pe_ttm IS DISTINCT FROM first_pe_ttm OR pb IS DISTINCT FROM first_pb AS restated FROM ends
