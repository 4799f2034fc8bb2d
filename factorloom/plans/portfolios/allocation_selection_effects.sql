-- uses: holdings_asof, industry_returns
WITH market AS (
    SELECT trade_date, industry, index_return, market_value / sum(market_value) OVER w AS share,
        sum(index_return * market_value) OVER w / sum(market_value) OVER w AS market_return
    FROM industry_returns
    WINDOW w AS (PARTITION BY trade_date)
), held AS (
    SELECT portfolio_id, next_date AS trade_date, industry,
        sum(drifted_weight) AS weight, sum(drifted_weight * (p.close / mark - 1)) AS earned
    FROM holdings_asof h
    JOIN (FROM portfolio_calendars WHERE next_date IS NOT NULL) USING (portfolio_id, trade_date)
    LEFT JOIN stock_profile USING (ts_code)
    ASOF JOIN prices p ON p.ts_code = h.ts_code AND p.trade_date <= next_date
    GROUP BY portfolio_id, next_date, industry
), days AS (
    SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS days
    FROM (SELECT DISTINCT portfolio_id, trade_date FROM held)
    LEFT JOIN (SELECT trade_date, any_value(market_return) AS market_return FROM market GROUP BY ALL) USING (trade_date)
), cells AS (
    SELECT portfolio_id, industry, days, coalesce(weight, 0) AS w, coalesce(earned, 0) AS r, coalesce(share, 0) AS b,
        coalesce(market_return, 0) AS m, coalesce(index_return, m) AS i
    FROM held
    FULL JOIN (SELECT portfolio_id, trade_date, industry, share, index_return FROM days JOIN market USING (trade_date))
        USING (portfolio_id, trade_date, industry)
    JOIN days USING (portfolio_id, trade_date)
)
SELECT portfolio_id, industry, sum(w - b) / any_value(days) AS active_weight, sum((w - b) * (i - m)) AS allocation,
    sum(r - w * i) AS selection
FROM cells
GROUP BY ALL
