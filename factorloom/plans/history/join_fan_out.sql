-- uses: bar_fetches, ratio_fetches
WITH dates AS (
    SELECT ts_code, trade_date, bars, ratios, bars * ratios AS pairs
    FROM (SELECT ts_code, trade_date, count(*) AS bars FROM bar_fetches GROUP BY ALL)
    FULL JOIN (SELECT ts_code, trade_date, count(*) AS ratios FROM ratio_fetches GROUP BY ALL)
        USING (ts_code, trade_date)
)
SELECT ts_code, count(pairs) AS paired_dates, count(*) - count(ratios) AS dates_without_ratios,
    count(*) - count(bars) AS dates_without_bar, coalesce(sum(pairs), 0)::BIGINT AS joined_rows,
    coalesce(max(pairs), 0) AS worst_pairs,
    first(trade_date ORDER BY pairs DESC, trade_date) FILTER (pairs > 0) AS worst_date
FROM dates
GROUP BY ts_code
