-- uses: bar_fetches
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS deliveries, count(DISTINCT row_id) AS fetches,
    count(DISTINCT ts_code) AS stocks,
    count(DISTINCT row_id) FILTER (fetched_at::DATE > trade_date) AS late_fetches,
    count(DISTINCT row_id) FILTER (close IS NULL OR volume IS NULL) AS incomplete_fetches
FROM bar_fetches
GROUP BY 1
