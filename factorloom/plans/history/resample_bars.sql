-- uses: upsert_daily_bars
SELECT ts_code, frequency, date_trunc(frequency, trade_date)::DATE AS period_start, count(*) AS days,
    max(trade_date) AS last_date, first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low, last(close ORDER BY trade_date) AS close,
    sum(volume)::BIGINT AS volume, sum(amount) AS amount
FROM (SELECT *, unnest(['week', 'month']) AS frequency FROM upsert_daily_bars)
WHERE close IS NOT NULL AND volume IS NOT NULL
GROUP BY 1, 2, 3
