-- uses: rebalance_trades, holdings_asof
WITH traded AS (
    SELECT portfolio_id, ts_code, count(*) FILTER (action = 'enter') AS entries, sum(trade_value) AS paid
    FROM rebalance_trades
    GROUP BY ALL
), held AS (
    SELECT portfolio_id, ts_code, market_value
    FROM holdings_asof JOIN portfolio_calendars USING (portfolio_id, trade_date)
    WHERE next_date IS NULL
)
SELECT portfolio_id, ts_code, industry, entries, coalesce(market_value, 0) AS final_value, final_value - paid AS profit
FROM traded LEFT JOIN held USING (portfolio_id, ts_code) LEFT JOIN stock_profile USING (ts_code)
